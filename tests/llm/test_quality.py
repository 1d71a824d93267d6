import random
import re
from collections import Counter

from pyspark.sql.functions import assert_true, isnull

from kerbside.llm import queries
from kerbside.llm.quality import (
    QualityRule,
    CascadeStep,
    apply_cascade,
    order_rules,
    plan_cascade,
)
from tests.comparing import physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    generate_text,
    read_stored_rows,
    make_texts_df,
    with_conflicting_columns,
    write_documents,
)


def brute_force_measures(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_quality_metrics_match_brute_force(spark, small_dir, tmp_path):
    rng = random.Random(6)
    extra_texts = [
        "a " * 8,
        "a " * 9,
        "a\n \na\n \na\r\n",
        "a " * 100_000,
        generate_text(50_000) + generate_text(9),
    ]
    extra_texts += [
        "".join(rng.choices(["a ", "b ", "\n"], k=length)) for length in range(5, 90)
    ]
    texts = (
        [row["text"] for row in read_stored_rows(small_dir)]
        + EDGE_CASE_TEXTS
        + extra_texts
    )
    verdicts = queries.quality_verdicts(spark, write_documents(tmp_path, texts))
    assert not re.search("Python|Exchange", physical_plan(verdicts))
    rows = collect_sorted_by_id(verdicts)
    assert [row[1:7] for row in rows] == [
        brute_force_measures(text or "") for text in texts
    ]
    assert not any(row.kept and row.base_failed for row in rows)


def test_style_rules_agree_with_quality_labels(spark, medium_dir):
    verdicts = {
        row.doc_id: row for row in queries.quality_verdicts(spark, medium_dir).collect()
    }
    labelled = [
        (verdicts[row["doc_id"]], row["quality"])
        for row in read_stored_rows(medium_dir, "labels")
    ]
    for quality, min_recall in ((1, 0.99), (0, 0.9)):
        correct = [
            row.kept == label
            for row, label in labelled
            if label == quality and not row.base_failed
        ]
        assert sum(correct) >= min_recall * len(correct)


def test_rules_are_ordered_by_marginal_rejection_rate_per_cost():
    rules = [QualityRule(name, isnull) for name in ("dear", "echo", "cheap", "idle")]
    cost_seconds = {"dear": 10, "echo": 1.5, "cheap": 1, "idle": 0.5}
    outcome_counts = {
        frozenset({"cheap", "echo", "dear"}): 30,
        frozenset({"dear"}): 35,
        frozenset(): 35,
    }
    steps = order_rules(rules, cost_seconds, outcome_counts)
    assert [(step.rule.name, step.rejection) for step in steps] == [
        ("cheap", 0.3),
        ("dear", 0.5),
        ("idle", 0),
        ("echo", 0),
    ]


def test_cascade_short_circuits_after_first_rejection(spark):
    rules = [
        QualityRule("first", lambda text: text.content == "bad"),
        QualityRule(
            "second", lambda text: assert_true(text.content != "bad").isNotNull()
        ),
    ]
    steps = [CascadeStep(rule, 1, 1) for rule in rules]
    verdicts = apply_cascade(make_texts_df(spark, ["bad", "good"]), steps)
    assert [row[2:] for row in collect_sorted_by_id(verdicts)] == [
        ("first", False),
        (None, True),
    ]


def test_verdicts_are_independent_of_rule_order(spark):
    clean_text = generate_text(200)
    low_quality_texts = [
        clean_text.upper(),
        clean_text.replace(" ", " | "),
        clean_text + "\nmenu" * 9,
    ]
    low_quality_texts.append("1234567 " * 9 + generate_text(20))
    docs = make_texts_df(spark, [clean_text, *low_quality_texts, *EDGE_CASE_TEXTS])
    docs = with_conflicting_columns(docs.union(docs), "kept", "failed")
    steps = plan_cascade(docs)
    for ordered_steps in (steps, steps[::-1]):
        assert [
            row.doc_id
            for row in apply_cascade(docs, ordered_steps).collect()
            if row.kept
        ] == [0, 0]


def test_empty_table_returns_no_verdicts(spark, tmp_path):
    assert (
        queries.quality_verdicts(spark, write_documents(tmp_path, [])).collect() == []
    )
