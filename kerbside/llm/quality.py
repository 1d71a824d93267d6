"""Rules that reject low-quality texts, evaluated as a short-circuit cascade.

Each rule's cost and rejections are profiled on a sample. The rules are then ordered by rejections
per unit of cost, counting only texts that pass the earlier rules, and combined into one ``CASE``
expression that stops at the first failure. The order affects performance, never whether a text is
kept. Only row-level built-in functions are used, so no shuffle is needed.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from kerbside.functions.frames import build_struct
from kerbside.llm.frames import (
    WORD_PATTERN,
    bind,
    sample_by_id,
    text_or_empty,
    with_struct_fields,
)

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
SYMBOL_PATTERN = r"[#*$%&|<>]"

_MIN_RULE_SECONDS = 1e-3


class Text(NamedTuple):
    """Column expressions for a non-null text and its metrics, used as input to rules."""

    content: Column
    n_words: Column
    word_chars: Column
    n_symbols: Column
    n_dup_lines: Column
    n_repeat_words: Column

    @classmethod
    def of(cls, content: Column, words: Column) -> "Text":
        return cls(
            content,
            size(words).cast("long"),
            length(concat_ws("", words)).cast("long"),
            count_characters(content, SYMBOL_PATTERN),
            count_duplicates(extract_nonblank_lines(content)),
            count_repeated_words(words),
        )

    @classmethod
    def in_column(cls, text_col: str, measured: bool) -> "Text":
        """Use existing metric columns if ``measured``; otherwise compute metrics in each rule."""
        content = text_or_empty(text_col)
        if measured:
            return cls(content, *map(col, METRIC_NAMES))
        return cls.of(content, extract_words(content))

    def exceeds(self, count: Column, fraction: float) -> Column:
        """Check whether ``count`` exceeds the given fraction of the text's character length."""
        return count > fraction * length(self.content)


METRIC_NAMES = Text._fields[1:]


class QualityRule(NamedTuple):
    """A named rule whose ``fails`` predicate is true for rejected texts."""

    name: str
    fails: Callable[[Text], Column]


class CascadeStep(NamedTuple):
    """A rule, its runtime on the sample, and its rejection rate among the texts that reach it."""

    rule: QualityRule
    seconds: float
    rejection: float


def extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def count_characters(text: Column, character_class: str) -> Column:
    """Count the characters that match a regex character class."""
    remaining = regexp_replace(text, f"{character_class}+", "")
    return (length(text) - length(remaining)).cast("long")


def extract_nonblank_lines(text: Column) -> Column:
    """Return the lines that contain at least one word."""
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def count_duplicates(items: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return bind(items, lambda arr: size(arr) - size(array_distinct(arr))).cast("long")


def window_hashes(words: Column, width: int) -> Column:
    """Hash each window of ``width`` words (a power of two) to 64 bits by combining its halves."""
    if width == 1:
        return words

    def combine_halves(halves: Column) -> Column:
        right = F.slice(halves, width // 2 + 1, size(halves))
        left = F.slice(halves, 1, greatest(size(halves) - width // 2, lit(0)))
        return zip_with(left, right, lambda first, second: xxhash64(first, second))

    return bind(window_hashes(words, width // 2), combine_halves)


def count_repeated_words(words: Column) -> Column:
    """Count the words covered by any n-gram of ``WINDOW_WORDS`` that occurs more than once."""

    def find_duplicate_starts(windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            previous = get(windows, i - 1)
            following = get(windows, i + 1)
            return (window["hash"] == previous["hash"]) | (
                window["hash"] == following["hash"]
            )

        return sort_array(F.filter(windows, is_duplicate)["start"])

    def count_covered(starts: Column) -> Column:
        word_counts = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(WINDOW_WORDS)),
        )
        return aggregate(word_counts, lit(0), lambda total, count: total + count)

    def count_from_hashes(hashes: Column) -> Column:
        windows = sort_array(
            transform(hashes, lambda h, i: build_struct(hash=h, start=i))
        )
        return when(
            count_duplicates(hashes) > 0,
            bind(bind(windows, find_duplicate_starts), count_covered),
        )

    return coalesce(
        bind(window_hashes(words, WINDOW_WORDS), count_from_hashes), lit(0)
    ).cast("long")


def _has_repeated_passages(text: Text) -> Column:
    return 100 * text.n_repeat_words > MAX_REPEATED_PERCENT * text.n_words


def _has_repeated_lines(text: Text) -> Column:
    return (text.n_dup_lines > 0) & (
        text.n_dup_lines > 0.5 * size(extract_nonblank_lines(text.content))
    )


def _has_consecutive_repeats(text: Text) -> Column:
    n_repeats = regexp_count(text.content, lit(r" (\S++)(?= \1(?!\S))"))
    return n_repeats > 0.3 * text.n_words


CONTENT_RULES = (
    QualityRule("too_short", lambda text: text.n_words < MIN_WORDS),
    QualityRule("repeated_passages", _has_repeated_passages),
)
STYLE_RULES = (
    QualityRule(
        "word_lengths",
        lambda text: ~try_divide(text.word_chars, text.n_words).between(2, 15),
    ),
    QualityRule("stutter", _has_consecutive_repeats),
    QualityRule("repeated_lines", _has_repeated_lines),
    QualityRule("symbols", lambda text: text.exceeds(text.n_symbols, 0.04)),
    QualityRule(
        "capitals",
        lambda text: text.exceeds(count_characters(text.content, r"\p{Lu}"), 0.3),
    ),
    QualityRule(
        "digits",
        lambda text: text.exceeds(count_characters(text.content, "[0-9]"), 0.35),
    ),
)


def with_text_metrics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    The metrics cover the full text and are all 0 for null or empty text.
    """
    content = text_or_empty(text_col)

    def build_metrics(words: Column) -> Column:
        return build_struct(**dict(zip(METRIC_NAMES, Text.of(content, words)[1:])))

    return with_struct_fields(docs, bind(extract_words(content), build_metrics))


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = (*CONTENT_RULES, *STYLE_RULES),
    id_col: str = "doc_id",
    text_col: str = "text",
    measured: bool = False,
    sample_size: int = 2000,
) -> list[CascadeStep]:
    """Order the rules by profiling runtime and rejections on at most ``sample_size`` documents.

    Set ``measured`` if the cascade will run on the output of :func:`with_text_metrics`.
    """
    text = Text.in_column("text", measured)
    sample = sample_by_id(docs, id_col, sample_size).select(col(text_col).alias("text"))
    sample = (
        (with_text_metrics(sample) if measured else sample).limit(sample_size).cache()
    )

    def time_condition(condition: Column) -> float:
        start_time = time.perf_counter()
        sample.agg(count_if(condition)).collect()
        return time.perf_counter() - start_time

    try:
        failed = array_compact(
            array(*(when(fails(text), name) for name, fails in rules))
        )
        failure_counts = sample.groupBy(failed.alias("failed")).count().collect()
        overhead = min(time_condition(text.content == "") for _ in range(2))
        timings = {
            name: time_condition(fails(text)) - overhead for name, fails in rules
        }
    finally:
        sample.unpersist()
    return order_rules(
        rules, timings, {frozenset(names): count for names, count in failure_counts}
    )


def order_rules(
    rules: Sequence[QualityRule],
    timings: Mapping[str, float],
    failure_counts: Mapping[frozenset[str], int],
) -> list[CascadeStep]:
    """Greedily order the rules by rejections per second among the texts not yet rejected.

    ``failure_counts`` maps each set of rule names to the number of texts that fail exactly that set.
    """

    def build_step(rule: QualityRule) -> CascadeStep:
        n_rejected = sum(
            count for names, count in failure_counts.items() if rule.name in names
        )
        cost = max(timings[rule.name], _MIN_RULE_SECONDS)
        return CascadeStep(
            rule, cost, n_rejected / max(1, sum(failure_counts.values()))
        )

    if not rules:
        return []
    best = max(
        map(build_step, rules),
        key=lambda step: (step.rejection / step.seconds, -step.seconds),
    )
    remaining = {
        names: count
        for names, count in failure_counts.items()
        if best.rule.name not in names
    }
    return [
        best,
        *order_rules([rule for rule in rules if rule != best.rule], timings, remaining),
    ]


def apply_cascade(
    docs: DataFrame,
    steps: Sequence[CascadeStep],
    text_col: str = "text",
    measured: bool = False,
) -> DataFrame:
    """Add ``rejected_by`` (the first rule that the full text fails) and a ``kept`` flag.

    Null text is treated as empty, and a rule that evaluates to null counts as a pass.
    """
    text = Text.in_column(text_col, measured)
    first_failure = when(lit(False), "")
    for step in steps:
        first_failure = first_failure.when(step.rule.fails(text), step.rule.name)
    result = bind(
        first_failure, lambda name: build_struct(rejected_by=name, kept=name.isNull())
    )
    return with_struct_fields(docs, result)
