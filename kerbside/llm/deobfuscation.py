"""Restore words obfuscated with leetspeak, spacing or repeated letters.

Obfuscation is modelled as a noisy channel. Each character in a candidate span can be kept,
replaced with a similar-looking letter or deleted, each at a cost. These options form a lattice, and
Viterbi decoding finds the path with the lowest combined edit and character language model cost.

Every word with more than one path is decoded, except numbers and known unobfuscated words. A space
ends a word unless it separates single characters.
"""

import math
import re
import sys
from functools import cache, lru_cache
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    count,
    explode,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    sqrt,
    substring,
    xxhash64,
)
from xxhash import xxh64_intdigest

from kerbside.llm.hash_arrays import Lookup, build_lookups
from kerbside.runtime import scratch_folder, write_table

NGRAM_ORDER = 5

# Maps digits and symbols to the letters they commonly replace.
CHAR_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "+": "t",
    "*": "aeiou",
}
SEPARATORS = " ._*-"

_SUBSTITUTION_COST_BITS = 2.0
_SPACING_COST_BITS = 0.5
_REPETITION_COST_BITS = 1.0
_UNSEEN_PROBABILITY = 1e-3
_BEAM_THRESHOLD_BITS = 24.0
_MAX_WORD_LENGTH = 40
_KNOWN_WORD_MIN_COUNT = 5
_KNOWN_WORD_MIN_FRACTION = 1e-6
_SPARK_HASH_SEED = 42

# Leetspeak symbols that may also be ordinary punctuation at the start or end of a word.
_PUNCTUATION = "!+*"

_WORD_CHAR_PATTERN = r"(?:[^\W_]|[@$])"
_PUNCTUATION_PATTERN = f"[{re.escape(_PUNCTUATION)}]"
_SEPARATOR_PATTERN = f"[{re.escape(SEPARATORS + _PUNCTUATION)}]"
_JOINER_PATTERN = f"[{re.escape(SEPARATORS.strip() + _PUNCTUATION)}]"
_SINGLE_CHAR_PATTERN = rf"{_WORD_CHAR_PATTERN}(?!{_WORD_CHAR_PATTERN})"
_SPAN_PATTERN = re.compile(
    rf"""(?<![^\W_])(?<![@$])
    (?! (?:([^\W\d_])(?!\1)){{2,}}+ (?!{_JOINER_PATTERN}*{_PUNCTUATION_PATTERN}|{_JOINER_PATTERN}*+{_WORD_CHAR_PATTERN}) )  # Only one path.
    (?: (?<!{_PUNCTUATION_PATTERN}){_PUNCTUATION_PATTERN}++ (?:[{re.escape(SEPARATORS)}]++(?={_SINGLE_CHAR_PATTERN}) | {_JOINER_PATTERN}*+) )?
    {_WORD_CHAR_PATTERN}++
    (?: {_JOINER_PATTERN}++{_WORD_CHAR_PATTERN}++ | (?<!{_WORD_CHAR_PATTERN}{{2}}){_SEPARATOR_PATTERN}++{_SINGLE_CHAR_PATTERN} )*+
    (?: (?<!{_WORD_CHAR_PATTERN}{{2}}){_SEPARATOR_PATTERN}*{_PUNCTUATION_PATTERN}(?!{_PUNCTUATION_PATTERN}*+{_WORD_CHAR_PATTERN}) | {_JOINER_PATTERN}*{_PUNCTUATION_PATTERN} )?""",
    re.VERBOSE,
)
_NUMBER_PATTERN = re.compile(r"(?!(?:\d[\W_]++){2,}\d$)[\W_]*+\d[\W\d_]*+")

# Ordered character classes: _IS_MARK and above can start a span; the last two are word characters.
_IS_OTHER, _IS_JOINT, _IS_MARK, _IS_SYMBOL, _IS_LETTER = range(5)


class CharacterModel:
    """Character n-gram model of space-terminated words, with Witten-Bell smoothing."""

    def __init__(self, ngram_lookups: dict[str, Lookup]):
        self._grams = ngram_lookups
        self._shorter = lru_cache(maxsize=1 << 16)(self._probability)
        self._context = lru_cache(maxsize=1 << 16)(self._followers)

    def bits(self, ngram: str) -> float:
        """Return the negative log2 probability of an n-gram's last character given its context."""
        return -math.log2(self._probability(ngram))

    def _probability(self, ngram: str) -> float:
        if not ngram or not self._grams:
            return _UNSEEN_PROBABILITY
        backoff_prob = self._shorter(ngram[1:])
        num_distinct, total = self._context(ngram[:-1])
        return (
            (self._number("count", ngram) + num_distinct * backoff_prob)
            / (total + num_distinct)
            if num_distinct
            else backoff_prob
        )

    def _followers(self, context: str) -> tuple[float, float]:
        """Return the distinct and total counts of characters observed after a context."""
        num_distinct = self._number("kinds", context)
        return num_distinct, num_distinct and self._number("total", context)

    def _number(self, stat_name: str, ngram: str) -> float:
        return self._grams[stat_name].get_one(
            xxh64_intdigest(ngram.encode(), _SPARK_HASH_SEED), 0
        )


def count_words(texts: DataFrame) -> DataFrame:
    """Count the occurrences of each alphabetic word in the ``text`` column."""
    word_pattern = (
        rf"(?<![\p{{L}}\d@$])\p{{L}}{{1,{_MAX_WORD_LENGTH}}}+(?![\p{{L}}\d@$])"
    )
    words = texts.select(
        explode(regexp_extract_all("text", lit(word_pattern), 0)).alias("word")
    )
    return words.groupBy("word").count()


def plain_words(word_counts: DataFrame) -> frozenset[str]:
    """Return words with double letters, such as 'too', that are too frequent to be obfuscations."""
    (total,) = word_counts.agg(F.sum("count")).first()
    frequent_words = (
        word_counts.select(lower("word").alias("word"), "count")
        .filter(col("word").rlike(r"(.)\1") & ~col("word").rlike(r"(.)\1\1"))
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
        .filter(
            col("count")
            >= max(_KNOWN_WORD_MIN_COUNT, _KNOWN_WORD_MIN_FRACTION * (total or 0))
        )
    )
    return frozenset(word for word, _ in frequent_words.collect())


def count_character_ngrams(
    word_counts: DataFrame, max_ngrams: int
) -> dict[str, Lookup]:
    """Build lookups of n-gram ``count`` and context ``total`` and ``kinds``, keyed by 64-bit hash.

    Words are weighted by the square root of their frequency so that common words do not dominate.
    Above ``max_ngrams`` entries, lookups are stored in shards of that size instead of in memory.
    """
    padded = concat(lit(" " * (NGRAM_ORDER - 1)), lower("word"), lit(" "))
    starts = sequence(lit(1), length("word") - NGRAM_ORDER + 1)
    counts = (
        word_counts.select(padded.alias("word"), ceil(sqrt("count")).alias("count"))
        .withColumn("start", explode(starts))
        .groupBy(substring("word", col("start"), NGRAM_ORDER).alias("gram"))
        .agg(F.sum("count").alias("count"))
    )
    suffixes = array(
        *(substring("gram", start, NGRAM_ORDER) for start in range(1, NGRAM_ORDER + 1))
    )
    counts = counts.select(explode(suffixes).alias("gram"), "count")
    with scratch_folder(word_counts.sparkSession, "grams") as scratch_dir:
        counts = write_table(
            counts.groupBy("gram").agg(F.sum("count").alias("count")), scratch_dir
        )
        context_key = xxhash64(left("gram", length("gram") - 1)).alias("key")
        context_stats = (
            counts.groupBy(context_key)
            .agg(F.sum("count").alias("total"), count("*").alias("kinds"))
            .unpivot("key", ["total", "kinds"], "name", "value")
        )
        ngram_stats = counts.select(xxhash64("gram"), lit("count"), "count")
        return build_lookups(context_stats.union(ngram_stats), max_ngrams)


class Deobfuscator:
    """Lowercases texts and restores obfuscated words, caching the result for each span."""

    def __init__(
        self, model: CharacterModel, known_words: frozenset[str] = frozenset()
    ):
        self._plain = known_words
        self._bits = lru_cache(maxsize=1 << 17)(model.bits)
        self._restored = lru_cache(maxsize=1 << 17)(self._restore_span)

    def restore(self, text: str) -> str:
        text, parts, last_end = text.lower(), [], 0
        for start in _find_candidate_starts(text):
            if start >= last_end and (span := _SPAN_PATTERN.match(text, start)):
                parts += text[last_end:start], self._restored(span[0])
                last_end = span.end()
        return "".join(parts) + text[last_end:]

    def decode(self, span: str) -> str:
        """Return the lowest-cost decoding of a span."""
        return self._cheapest(span)[1]

    def _restore_span(self, span: str) -> str:
        """Restore a span, decoding surrounding punctuation as letters only if that costs less."""
        if _NUMBER_PATTERN.fullmatch(span):
            return span
        word_start = len(span) - len(span.lstrip(SEPARATORS + _PUNCTUATION))
        word_end = len(span.rstrip(SEPARATORS + _PUNCTUATION))
        if word_end - word_start == len(span):
            return span if span in self._plain else self.decode(span)
        # A punctuation run may encode letters in full, or only in the characters next to the word.
        starts = {0, *range(max(0, word_start - 2), word_start + 1)}
        stops = {len(span), *range(word_end, min(len(span), word_end + 2) + 1)}
        candidates = []
        for start, stop in product(starts, stops):
            cost, word = self._cheapest(span[start:stop])
            candidates.append((cost, span[:start] + word + span[stop:]))
        return min(candidates)[1]

    def _cheapest(self, span: str) -> tuple[float, str]:
        """Return the cost and text of the Viterbi path. Each state is a word's n-gram context."""
        lattice = (
            [{char: 0.0} for char in span]
            if span in self._plain
            else build_lattice(span)
        )
        start_state = " " * (NGRAM_ORDER - 1)
        ngram_cost = self._bits
        paths = {start_state: (0.0, None)}
        best_cost = 0.0
        for candidates in (*lattice, {" ": 0.0}):
            beam_cutoff = best_cost + _BEAM_THRESHOLD_BITS
            best_cost = math.inf
            next_paths = {}
            for context, (cost, path) in paths.items():
                if cost > beam_cutoff:
                    continue
                for char in candidates:
                    total_cost = cost + candidates[char]
                    state = context
                    if char not in SEPARATORS:
                        ngram = context + char
                        total_cost = total_cost + ngram_cost(ngram)
                        state = ngram[1:]
                    elif char:
                        total_cost = total_cost + ngram_cost(context + " ")
                        state = start_state
                    if state not in next_paths or total_cost < next_paths[state][0]:
                        next_paths[state] = (total_cost, (char, path))
                        if total_cost < best_cost:
                            best_cost = total_cost
            paths = next_paths
        chars, (_, path) = [], paths[start_state][1]
        while path:
            char, path = path
            chars.append(char)
        return paths[start_state][0], "".join(reversed(chars))


def build_lattice(span: str) -> list[dict[str, float]]:
    """Return each character's candidate decodings and their costs in bits; '' means deletion."""
    return [
        _get_char_candidates(char, char == prev_char)
        for prev_char, char in zip(f"\0{span}", span)
    ]


@lru_cache(maxsize=1 << 12)
def _get_char_candidates(char: str, is_repeated: bool) -> dict[str, float]:
    candidates = {char: 0.0} | dict.fromkeys(
        CHAR_SUBSTITUTIONS.get(char, ""), _SUBSTITUTION_COST_BITS
    )
    if char in SEPARATORS:
        candidates[""] = _SPACING_COST_BITS
    elif is_repeated:
        candidates[""] = _REPETITION_COST_BITS
    return candidates


def _find_candidate_starts(text: str) -> list[int]:
    """Return all span start offsets in order, possibly with duplicates and a few false positives.

    Skips standalone words of two or more letters with no double letters. These make up most of a
    text, and a vectorized prefilter excludes them much faster than running the regex on each.
    """
    code_points = np.frombuffer(
        f"\n{text}\n".encode("utf-32-le", "surrogatepass"), np.uint32
    )
    padded_classes = _build_char_class_table().take(code_points)
    char_classes = padded_classes[1:-1]
    is_word_char = padded_classes >= _IS_SYMBOL
    follows_word_char = is_word_char[:-2]
    is_suspicious = is_word_char[1:-1] & (
        (code_points[1:-1] == code_points[2:]) | ~(follows_word_char | is_word_char[2:])
    )
    is_suspicious |= (char_classes == _IS_MARK) | (char_classes == _IS_SYMBOL)
    is_suspicious |= (
        (char_classes == _IS_JOINT)
        & follows_word_char
        & (padded_classes[2:] != _IS_OTHER)
    )
    starts = np.flatnonzero((char_classes >= _IS_MARK) & ~follows_word_char)
    return starts[
        starts.searchsorted(np.flatnonzero(is_suspicious), "right") - 1
    ].tolist()


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class, using the span subpatterns."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    char_classes = np.full(len(code_points), _IS_OTHER, np.uint8)
    patterns = {
        _IS_JOINT: _JOINER_PATTERN,
        _IS_MARK: _PUNCTUATION_PATTERN,
        _IS_SYMBOL: _WORD_CHAR_PATTERN,
        _IS_LETTER: r"[^\W\d_]",
    }
    for char_class, pattern in patterns.items():
        for match in re.finditer(f"{pattern}++", characters):
            char_classes[match.start() : match.end()] = char_class
    return char_classes
