import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kerbside.functions.frames import create_local_dataframe
from kerbside.llm import queries
from kerbside.llm.kneser_ney import NGRAM_ORDER, KneserNey, character_grams
from kerbside.llm.language import fit_language_models, identify_language
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    collect_sorted_by_id,
    generate_text,
    read_stored_rows,
    make_texts_df,
    with_conflicting_columns,
    write_documents,
)


def pack_ngrams(ngrams):
    return np.array(
        [int.from_bytes(ngram.encode("utf-16-be")) for ngram in ngrams], np.uint64
    )


def reference_probability(counts, ngram):
    if not ngram:
        return 2.0**-16
    lower_order_prob = reference_probability(
        Counter(other[1:] for other in counts), ngram[1:]
    )
    context_counts = [
        count for other, count in counts.items() if other[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    n1, n2 = (list(counts.values()).count(n) for n in (1, 2))
    discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (i, generate_text(60, i, lang), lang, None)
        for i, lang in enumerate([*SYLLABLES] * 200)
    ]
    edge_case_rows = [rows[0], (None, "kari", "aa", ""), (-1, None, "aa", "")]
    edge_case_rows += [(-2, "zzz", None, ""), (-3, "1", "dd", "")]
    return with_conflicting_columns(
        create_local_dataframe(spark, rows + edge_case_rows, DOCUMENTS_SCHEMA), "gram"
    )


def test_ngrams_do_not_cross_text_boundaries():
    ngrams = character_grams(pa.array(["Ab, 12 É!", "", "-", "c"]))
    expected = ["   a", "  ab", " ab ", "ab é", "b é ", "   c", "  c "]
    assert ngrams.distinct[ngrams.codes].tolist() == pack_ngrams(expected).tolist()
    assert ngrams.offsets.tolist() == [0, 5, 5, 5, 7]


def test_probabilities_match_reference_and_sum_to_one():
    text = generate_text(300)
    counts = Counter(
        text[i : i + NGRAM_ORDER] for i in range(len(text) - NGRAM_ORDER + 1)
    )
    model = KneserNey.from_counts(pack_ngrams(counts), np.array(list(counts.values())))
    query_ngrams = ["kari", "xari", "xxri", "kark", "karq", "qqqq"]
    expected = [reference_probability(counts, ngram) for ngram in query_ngrams]
    assert model.probabilities(pack_ngrams(query_ngrams)) == pytest.approx(
        expected, rel=1e-5
    )
    for context in pack_ngrams(["kar\0", "xxs\0"]):
        continuations = context + np.arange(2**16, dtype=np.uint64)
        assert model.probabilities(continuations).sum() == pytest.approx(1)


@pytest.mark.parametrize("max_grams", [10**6, 700])
def test_accepts_known_languages_and_rejects_unknown_languages(spark, docs, max_grams):
    known_samples = [
        (generate_text(num_words, "new", lang), lang)
        for lang in SYLLABLES
        for num_words in (4, 50, 40_000)
    ]
    unknown_texts = [
        "Съешь же ещё этих мягких французских булок",
        "qwxz jjvp xkcd wqpf " * 5,
        "𠀀𠀁𠀂𠀃",
    ]
    non_alpha_texts = [None, "", "12 + 3 😀", "\u0301"]
    test_df = make_texts_df(
        spark, [*(text for text, _ in known_samples), *unknown_texts, *non_alpha_texts]
    )
    test_df = with_conflicting_columns(test_df, "score", "rejected")
    rows = collect_sorted_by_id(
        identify_language(test_df, fit_language_models(docs, max_grams=max_grams))
    )
    assert [(row.lang_pred, row.rejected) for row in rows[:9]] == [
        (lang, False) for _, lang in known_samples
    ]
    assert all(row.rejected and row.lang_pred in SYLLABLES for row in rows[9:12])
    assert {(row.lang_pred, row.score, row.rejected) for row in rows[12:]} == {
        ("und", 0, True)
    }
    assert all(1 / 3 <= row.score <= 1 for row in rows[:12])


def test_sharding_preserves_minority_language_model(spark):
    diverse_text = "".join(chr(0x9000 + i * i % 997) for i in range(1500))
    rows = [
        (i, f"{generate_text(2000, i)} {diverse_text}", "aa", "") for i in range(20)
    ]
    train_df = create_local_dataframe(
        spark, [*rows, (20, generate_text(40, 0, "bb"), "bb", "")], DOCUMENTS_SCHEMA
    )
    sharded, unsharded = (
        fit_language_models(train_df, max_grams=limit) for limit in (300, 10**6)
    )
    assert list(sharded.models) == ["aa", "bb"]

    texts = [generate_text(30, "new"), generate_text(30, "new", "bb"), diverse_text, ""]
    ngrams = character_grams(pa.array([*texts, "qwxz"])).distinct
    for lang, model in unsharded.models.items():
        assert np.array_equal(
            sharded.models[lang].probabilities(ngrams), model.probabilities(ngrams)
        )
    test_df = make_texts_df(spark, texts)
    predictions = collect_sorted_by_id(identify_language(test_df, sharded))
    assert [row.lang_pred for row in predictions] == ["aa", "bb", "aa", "und"]
    assert predictions == collect_sorted_by_id(identify_language(test_df, unsharded))


def test_ties_break_alphabetically_and_empty_training_set_rejects_nothing(spark):
    tied_docs = create_local_dataframe(
        spark, [(1, "same", "y", ""), (2, "same", "x", "")], DOCUMENTS_SCHEMA
    )
    for train_df, expected in (
        (tied_docs, ("x", 0.5, False)),
        (tied_docs.limit(0), ("und", 0, False)),
    ):
        predictions = identify_language(tied_docs, fit_language_models(train_df))
        assert set(predictions.select("lang_pred", "score", "rejected").collect()) == {
            expected
        }


def test_held_out_documents_are_identified_without_label_leakage(
    spark, medium_dir, tmp_path
):
    rows = read_stored_rows(medium_dir)
    held_out = [zlib.crc32(str(i).encode()) % 3 == 1 for i in range(len(rows))]
    labels = [
        "wrong" if is_held_out else row["lang"]
        for row, is_held_out in zip(rows, held_out)
    ]
    data_dir = write_documents(tmp_path, [row["text"] for row in rows], lang=labels)
    predictions = collect_sorted_by_id(queries.predicted_languages(spark, data_dir))
    assert [row.held_out for row in predictions] == held_out
    correct = [
        pred.lang_pred == row["lang"] and not pred.rejected
        for pred, row in zip(predictions, rows)
        if pred.held_out
    ]
    assert sum(correct) >= 0.98 * len(correct)


def test_empty_table_returns_no_predictions(spark, tmp_path):
    assert (
        queries.predicted_languages(spark, write_documents(tmp_path, [])).collect()
        == []
    )


def test_all_documents_contribute_to_model_and_rejection_threshold(spark):
    def fit_models(texts):
        rows = [(i, text, "aa", "") for i, text in enumerate(texts)]
        return fit_language_models(
            create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA)
        )

    texts = [generate_text(60, i) for i in range(60)]
    baseline = fit_models(texts)
    ngrams = character_grams(pa.array(texts))
    reference_model = KneserNey.from_counts(ngrams.distinct, np.bincount(ngrams.codes))
    actual = baseline.models["aa"].probabilities(ngrams.distinct)
    assert np.array_equal(actual, reference_model.probabilities(ngrams.distinct))

    for i in range(3):
        with_outlier = fit_models([*texts[:i], "qwxz jjvp xkcd " * 30, *texts[i + 1 :]])
        assert with_outlier.limits["aa"][1] > 2 * baseline.limits["aa"][1]
