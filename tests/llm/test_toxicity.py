"""The toxic texts and their obfuscated variants are synthetic test data."""

import random
from itertools import product

import pyarrow as pa
import pytest

from kerbside.functions.frames import create_local_dataframe
from kerbside.llm import deobfuscation, queries
from kerbside.llm.deobfuscation import (
    NGRAM_ORDER,
    SEPARATORS,
    CharacterModel,
    Deobfuscator,
    build_lattice,
)
from kerbside.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    generate_text,
    read_stored_rows,
    make_texts_df,
    with_conflicting_columns,
)

INSULTS = ("idiot", "stupid", "loser", "moron", "worthless")
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(4)
    texts = [
        " ".join([generate_text(40, i), *rng.sample(INSULTS, i % 5 == 0)])
        for i in range(600)
    ]
    labels = create_local_dataframe(
        spark, [(i, int(i % 5 == 0)) for i in range(600)], LABELS_SCHEMA
    )
    return fit_toxicity_model(make_texts_df(spark, texts), labels)


@pytest.mark.parametrize(
    ("written", "restored"),
    [
        ("You 1D10T!", "you idiot!"),
        ("$tup!d l0ser", "stupid loser"),
        ("kari m o r o n kari", "kari moron kari"),
        ("s.t.u.p.1.d, l-o-s-e-r", "stupid, loser"),
        ("stuuuupiiid worthlessss", "stupid worthless"),
        ("w0rthl3$$ id*ot", "worthless idiot"),
        ("karito 2024, 555-0134 sen!!", "karito 2024, 555-0134 sen!!"),
    ],
)
def test_restores_obfuscated_words_and_preserves_plain_text(model, written, restored):
    assert (
        Deobfuscator(CharacterModel(model.character_grams)).restore(written) == restored
    )


@pytest.mark.parametrize(
    ("written", "restored"),
    [
        ("stuupid iddiot", "stupid idiot"),
        ("stu.pid, id-iot, mo--ron.", "stupid, idiot, moron."),
        ("kari i. d. i. o. t kari", "kari idiot kari"),
        ("s.t.u.pid", "stupid"),
        ("idio.+", "idiot"),
        ("!diot! +ori", "idiot! tori"),
        ("! d i o + kari", "idiot kari"),
        ("*idio+!!!", "*idiot!!!"),
    ],
)
def test_restores_lightly_obfuscated_words(model, written, restored):
    assert model.restore(pa.array([written])).to_pylist() == [restored]


def test_preserves_double_letters_in_common_words(spark):
    docs = make_texts_df(spark, ["to " * 900 + "too " * 9 + "idiot " * 90 + "iddiot"])
    fitted = fit_toxicity_model(
        docs, create_local_dataframe(spark, [(0, 0)], LABELS_SCHEMA)
    )
    assert fitted.restore(pa.array(["too, too! iddiot"])).to_pylist() == [
        "too, too! idiot"
    ]


@pytest.mark.parametrize("span", ["1d1.0t", "m 0 r", "l00o5", "k4a4r*"])
def test_viterbi_finds_minimum_cost_path(model, span):
    char_model = CharacterModel(model.character_grams)

    def path_cost(path):
        text = "".join(char for char, _ in path).translate(
            dict.fromkeys(map(ord, SEPARATORS), " ")
        )
        padded = [" " * (NGRAM_ORDER - 1) + word + " " for word in text.split(" ")]
        ngrams = (
            word[i : i + NGRAM_ORDER]
            for word in padded
            for i in range(len(word) - NGRAM_ORDER + 1)
        )
        return sum(bits for _, bits in path) + sum(map(char_model.bits, ngrams))

    best_path = min(
        product(*(column.items() for column in build_lattice(span))), key=path_cost
    )
    assert Deobfuscator(char_model).decode(span) == "".join(
        char for char, _ in best_path
    )


def test_obfuscated_and_plain_insults_score_equally_at_end_of_long_text(spark, model):
    texts = [
        f"{generate_text(50_000, 'new')} {suffix}"
        for suffix in ("idiot", "1 d 1 0 t", "iiidiooot", "")
    ]
    scored = collect_sorted_by_id(score_toxicity(make_texts_df(spark, texts), model))
    *toxic_scores, clean_score = (row.toxicity for row in scored)
    assert len(set(toxic_scores)) == 1 and toxic_scores[0] > 0.8 and clean_score < 0.05


def test_ambiguous_word_is_toxic_only_when_repeated(spark):
    def make_text(seed, count):
        return " ".join([generate_text(60, seed), *["trash"] * count])

    counts = [4 if i % 5 == 0 else int(i % 10 == 1) for i in range(400)]
    labels = create_local_dataframe(
        spark, [(i, int(count == 4)) for i, count in enumerate(counts)], LABELS_SCHEMA
    )
    fitted = fit_toxicity_model(
        make_texts_df(spark, list(map(make_text, range(400), counts))), labels
    )
    test_df = make_texts_df(spark, [make_text("new", count) for count in (0, 1, 4, 9)])
    score_0, score_1, score_4, score_9 = (
        row.toxicity for row in collect_sorted_by_id(score_toxicity(test_df, fitted))
    )
    assert score_0 <= score_1 < 0.3 and 0.8 < score_4 <= score_9


def test_learns_spelling_from_rare_words_in_unlabelled_documents(spark):
    docs = make_texts_df(
        spark, [*(generate_text(400, i) for i in range(20)), "blöxel bligz"]
    )
    labels = create_local_dataframe(spark, [(0, 0), (1, 0)], LABELS_SCHEMA)
    sharded, unsharded = (
        fit_toxicity_model(docs, labels, max_grams=limit) for limit in (200, 10**6)
    )
    result = score_toxicity(make_texts_df(spark, ["b1öx31 b11gz"]), sharded).first()
    assert result.restored_text == "blöxel bligz"
    ngrams = ["    k", " kari", "blöxe", "ligz ", "xxari", "qqqqq"]
    actual, expected = (
        CharacterModel(fitted.character_grams) for fitted in (sharded, unsharded)
    )
    assert [*map(actual.bits, ngrams)] == [*map(expected.bits, ngrams)]


def test_held_out_accuracy(spark, medium_dir):
    scores = {
        row.doc_id: row for row in queries.toxicity_scores(spark, medium_dir).collect()
    }
    assert len(scores) == len(read_stored_rows(medium_dir))
    labelled = [
        (scores[row["doc_id"]], row["toxic"])
        for row in read_stored_rows(medium_dir, "labels")
    ]
    for label, min_recall in ((0, 0.93), (1, 0.6)):
        correct = [
            row.predicted == true_label
            for row, true_label in labelled
            if true_label == label and row.held_out
        ]
        assert sum(correct) >= min_recall * len(correct)


def test_edge_case_texts_get_minimum_score(spark, model):
    docs = with_conflicting_columns(
        make_texts_df(spark, EDGE_CASE_TEXTS), "toxicity", "toxic"
    )
    scores = [row.toxicity for row in score_toxicity(docs.union(docs), model).collect()]
    assert (
        len(scores) == 2 * len(EDGE_CASE_TEXTS)
        and len(set(scores)) == 1
        and 0 <= scores[0] < 0.05
    )


@pytest.mark.parametrize(
    "labels", [[], [(0, None), (None, 1), (1, 0), (1, 0), (99, 1)]]
)
def test_scores_are_low_without_toxic_training_examples(spark, labels):
    docs = with_conflicting_columns(make_texts_df(spark, [None, "", "a b c"]), "toxic")
    fitted = fit_toxicity_model(
        docs, create_local_dataframe(spark, labels, LABELS_SCHEMA)
    )
    assert all(
        0 <= row.toxicity < 0.3 for row in score_toxicity(docs, fitted).collect()
    )
    assert score_toxicity(docs.limit(0), fitted).collect() == []


def test_candidate_search_skips_plain_words_without_missing_spans():
    starts = deobfuscation._find_candidate_starts("some plain words. one l0ser, a fool")
    assert set(starts) == {22, 29, 31}
    deobfuscator = Deobfuscator(CharacterModel({}))
    rng = random.Random(7)
    deobfuscator._restored = "<{}>".format
    for _ in range(20_000):
        text = "".join(
            rng.choices("abcdeÉİ𠀀²1@$!+*._-,\n\u0301   ", k=rng.randrange(16))
        )
        assert deobfuscator.restore(text) == deobfuscation._SPAN_PATTERN.sub(
            r"<\g<0>>", text.lower()
        )
