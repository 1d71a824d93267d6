"""Detect secrets in text using known regex patterns and a randomness score.

Two first-order character-level Markov models are trained on labelled strings: one on random
strings and one on ordinary words and identifiers. A long token is flagged if its log-likelihood
ratio between the two models is high. Training and scanning use only built-in Spark functions, and
scanning requires no shuffle.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    explode,
    get,
    initcap,
    length,
    lit,
    lower,
    position,
    regexp_extract_all,
    rtrim,
    sha2,
    size,
    sort_array,
    split,
    transform,
    translate,
    try_divide,
    unhex,
    upper,
    when,
    zeroifnull,
    zip_with,
)

from kerbside.functions.frames import explode_structs, build_struct
from kerbside.llm.frames import (
    bind,
    sample_by_id,
    array_literal,
    text_or_empty,
    with_struct_fields,
)

ALPHABET = string.ascii_letters + string.digits + "+/_-"
RANDOM_KIND = "random"

_NUM_SYMBOLS = len(ALPHABET) + 1
_UNITS_PER_BIT = 100
_MATCH_ARRAY_TYPE = "array<struct<start: int, end: int, value: string>>"


class SecretPattern(NamedTuple):
    """A regex for one kind of secret.

    ``group`` captures the secret value, which must be at the end of the match and have at least
    ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Credential assignments, cloud access keys, and long hexadecimal strings.
KNOWN_SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)
_RANDOM_TOKEN_PATTERN = SecretPattern(RANDOM_KIND, r"[A-Za-z0-9+/_-]{16,}")


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random vs. ordinary) for each character bigram, in centibits."""

    log_ratios: tuple[int, ...]

    def bits_per_character(self, token: Column) -> Column:
        """Return the token's log-likelihood ratio (random vs. ordinary) divided by its length."""
        lookup = array_literal(self.log_ratios)
        zero = lit(0).cast("long")
        total = aggregate(
            _encode_bigrams(token), zero, lambda acc, bigram: acc + lookup[bigram]
        )
        return try_divide(total, length(token) * float(_UNITS_PER_BIT))


def fit_randomness_model(samples: DataFrame, smoothing: float = 0.5) -> RandomnessModel:
    """Fit both Markov models on ``token`` and ``is_random``, ignoring rows where either is null.

    If either class has no samples, all log ratios are zero and only known patterns are detected.
    """
    bigrams = samples.filter(
        (length("token") > 0) & col("is_random").isNotNull()
    ).select("is_random", explode(_encode_bigrams(col("token"))).alias("step"))
    counts, totals = Counter(), Counter()
    for is_random, bigram, count in (
        bigrams.groupBy("is_random", "step").count().collect()
    ):
        counts[is_random, bigram] = count
        totals[is_random, bigram // _NUM_SYMBOLS] += count
    if len({is_random for is_random, _ in totals}) < 2:
        return RandomnessModel((0,) * _NUM_SYMBOLS**2)

    def log_prob(is_random: bool, bigram: int) -> float:
        smoothed_total = (
            totals[is_random, bigram // _NUM_SYMBOLS] + smoothing * _NUM_SYMBOLS
        )
        return math.log2((counts[is_random, bigram] + smoothing) / smoothed_total)

    ratios = (
        log_prob(True, bigram) - log_prob(False, bigram)
        for bigram in range(_NUM_SYMBOLS**2)
    )
    return RandomnessModel(tuple(round(_UNITS_PER_BIT * ratio) for ratio in ratios))


def generate_training_tokens(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_documents: int = 500,
) -> DataFrame:
    """Generate synthetic training samples for a corpus without labelled data.

    Negative samples are word trigrams from at most ``max_documents`` documents, joined in common
    identifier styles so that long words in the corpus's languages do not cause false positives.
    Positive (random) samples are hashes of those trigrams in common key encodings.
    """
    trigrams = regexp_extract_all(
        text_col, lit(r"\b[A-Za-z]{1,30}(?: [A-Za-z]{1,30}){2}\b"), 0
    )
    phrases = sample_by_id(docs, id_col, max_documents).select(
        explode(trigrams).alias("words")
    )
    words = col("words")
    digest = sha2(words, 256)
    base64 = rtrim(F.base64(unhex(digest)), lit("="))
    base62 = translate(base64, "+/", "")
    negatives = (
        translate(words, " ", ""),
        translate(words, " ", "_"),
        translate(words, " ", "/"),
        translate(initcap(words), " ", ""),
        translate(upper(words), " ", "_"),
        concat_ws("-", translate(words, " ", "-"), crc32(words) % 3000),
    )
    positives = (
        digest,
        base64,
        translate(base64, "+/", "-_"),
        upper(base62),
        lower(base62),
    )
    return phrases.distinct().select(
        explode_structs(
            build_struct(token=token, is_random=is_random)
            for is_random, tokens in ((False, negatives), (True, positives))
            for token in tokens
        )
    )


def scan_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    text_col: str = "text",
    min_bits: float = 1.5,
) -> DataFrame:
    """Add a ``secrets`` array of (``kind``, ``start``, ``end``, ``value``) structs.

    Secrets are sorted by start, then kind. Offsets are zero-based code point positions with an
    exclusive end. An assignment's span includes the name before its value. Matches of each known
    pattern are leftmost and non-overlapping. A token is reported as ``random`` if it has at least
    16 characters, contains a letter, scores at least ``min_bits`` per character and is not itself
    the value of a known pattern. Texts are scanned in full; null or empty text has no secrets.
    """
    text = text_or_empty(text_col)

    def is_random_token(token: Column) -> Column:
        value = token["value"]
        return value.rlike("[A-Za-z]") & (model.bits_per_character(value) >= min_bits)

    def add_rank(matches: Column, rank: int) -> Column:
        return transform(
            matches,
            lambda m: build_struct(start=m.start, rank=rank, end=m.end, value=m.value),
        )

    def add_random_tokens(known_matches: Column) -> Column:
        value_spans = transform(
            known_matches,
            lambda m: build_struct(
                start=m.end - length(m.value), end=m.end, value=m.value
            ),
        )
        tokens = _array_except_by_sort(
            F.filter(_find_matches(text, _RANDOM_TOKEN_PATTERN), is_random_token),
            value_spans,
        )
        return sort_array(
            concat(known_matches, add_rank(tokens, len(KNOWN_SECRET_PATTERNS)))
        )

    known_matches = (
        add_rank(_find_matches(text, pattern), rank)
        for rank, pattern in enumerate(KNOWN_SECRET_PATTERNS)
    )
    kinds = lit(
        [pattern.kind for pattern in (*KNOWN_SECRET_PATTERNS, _RANDOM_TOKEN_PATTERN)]
    )
    secrets = transform(
        bind(concat(*known_matches), add_random_tokens),
        lambda m: build_struct(
            kind=kinds[m.rank], start=m.start, end=m.end, value=m.value
        ),
    )
    return with_struct_fields(docs, build_struct(secrets=secrets))


def _array_except_by_sort(left: Column, right: Column) -> Column:
    """Compute ``array_except`` by sorting, since Spark compares every pair for struct elements."""

    def tag_side(array: Column, is_left: bool) -> Column:
        return transform(array, lambda item: build_struct(item=item, is_own=is_left))

    def keep_left_only(merged: Column) -> Column:
        return F.filter(
            merged, lambda x, i: x.is_own & ~x.item.eqNullSafe(get(merged, i - 1).item)
        ).item

    return bind(
        sort_array(concat(tag_side(left, True), tag_side(right, False))), keep_left_only
    )


def _encode_bigrams(token: Column) -> Column:
    """Encode each character bigram as an integer. Symbol 0 doubles as the start-of-token marker."""
    symbols = transform(split(token, ""), lambda char: position(char, lit(ALPHABET)))
    return bind(
        symbols,
        lambda arr: transform(
            arr,
            lambda symbol, i: coalesce(get(arr, i - 1), lit(0)) * _NUM_SYMBOLS + symbol,
        ),
    )


def _find_matches(text: Column, secret_pattern: SecretPattern) -> Column:
    """Find matches of one pattern, deriving offsets from cumulative match and gap lengths."""
    regex = lit(secret_pattern.pattern)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, secret_pattern.pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        values = (
            regexp_extract_all(text, regex, secret_pattern.group)
            if secret_pattern.group
            else matches
        )
        spans = zip_with(
            _prefix_sums(lengths),
            zip_with(
                matches,
                values,
                lambda match, value: build_struct(size=length(match), value=value),
            ),
            lambda end, match: build_struct(
                start=end - match.size, end=end, value=match.value
            ),
        )
        valid_spans = F.filter(
            spans, lambda m: length(m.value) >= secret_pattern.min_length
        )
        return when(size(matches) > 0, valid_spans).otherwise(
            F.array().cast(_MATCH_ARRAY_TYPE)
        )

    return bind(regexp_extract_all(text, regex, 0), locate_matches)


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums by stride doubling, since repeated array appends take quadratic time."""

    def add_at_stride(sums: Column, stride: Column) -> Column:
        updated = transform(sums, lambda x, i: x + zeroifnull(get(sums, i - stride)))
        return when(stride < size(sums), updated).otherwise(sums)

    return aggregate(
        array_literal(2**power for power in range(31)), numbers, add_at_stride
    )
