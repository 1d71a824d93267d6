"""A character-level interpolated Kneser-Ney model, stored in sorted hash arrays.

Each n-gram is packed into a 64-bit integer at 16 bits per character, with the last character in the
lowest bits. A right shift gives its context, and a bit mask gives its lower-order suffix.
"""

import sys
import unicodedata
from functools import cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    shiftrightunsigned,
    when,
)

from kerbside.llm.batches import lengths_to_offsets
from kerbside.llm.hash_arrays import HashArray, Lookup, build_lookups
from kerbside.runtime import scratch_folder, write_table

NGRAM_ORDER = 4

_BITS_PER_SYMBOL = 16
_SPACE = ord(" ")
_SURROGATES = range(0xD800, 0xE000)
_DEFAULT_DISCOUNT = 0.75


class NGramBatch(NamedTuple):
    """Dictionary-encoded n-grams. Those of text i are ``distinct[codes[offsets[i]:...]]``."""

    distinct: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray


class KneserNey(NamedTuple):
    """Discounted n-gram probabilities and context backoff weights per order, unigrams first."""

    shares: tuple[Lookup, ...]
    backoffs: tuple[Lookup, ...]

    @classmethod
    def from_counts(cls, ngrams: np.ndarray, counts: np.ndarray) -> "KneserNey":
        """Estimate a model from the highest-order counts. Lower orders use continuation counts."""
        discounted_probs, backoffs = [], []
        for order in range(NGRAM_ORDER, 0, -1):
            n1, n2 = np.sum(counts == 1), np.sum(counts == 2)
            discount = n1 / (n1 + 2 * n2) if n1 and n2 else _DEFAULT_DISCOUNT
            contexts, context_idx = np.unique(
                ngrams >> _BITS_PER_SYMBOL, return_inverse=True
            )
            totals = np.bincount(context_idx, counts)
            discounted_probs.insert(
                0, HashArray.of(ngrams, (counts - discount) / totals[context_idx])
            )
            backoffs.insert(
                0, HashArray.of(contexts, discount * np.bincount(context_idx) / totals)
            )
            ngrams, counts = np.unique(
                _ngram_suffixes(ngrams, order - 1), return_counts=True
            )
        return cls(tuple(discounted_probs), tuple(backoffs))

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last character given its context."""
        probs = np.full(len(ngrams), 2.0**-_BITS_PER_SYMBOL)
        for order, (discounted_probs, backoffs) in enumerate(
            zip(self.shares, self.backoffs), 1
        ):
            suffixes = _ngram_suffixes(ngrams, order)
            probs = (
                discounted_probs.get(suffixes, 0)
                + backoffs.get(suffixes >> _BITS_PER_SYMBOL, 1) * probs
            )
        return probs


def estimate_models(counts: DataFrame, max_grams: int) -> dict[str, KneserNey]:
    """Estimate a model per language from materialized ``lang``, ``gram`` and ``count`` rows.

    Up to ``max_grams`` rows are processed in memory. Above that, Spark estimates the same models
    and stores them in shards. The result is keyed and sorted by language name.
    """
    sizes = dict(sorted(counts.groupBy("lang").agg(count("*")).collect()))
    if sum(sizes.values()) <= max_grams:
        table, models = counts.toArrow(), {}
        for lang in sizes:
            lang_counts = table.filter(pc.equal(table["lang"], lang))
            ngrams = lang_counts["gram"].to_numpy().view(np.uint64)
            models[lang] = KneserNey.from_counts(
                ngrams, lang_counts["count"].to_numpy()
            )
        return models

    with scratch_folder(counts.sparkSession, "grams") as folder:
        lookups = build_lookups(
            _estimate_model_entries(
                write_table(_add_lower_order_ngrams(counts), folder)
            ),
            max_grams,
        )

    def get_lookups(kind: str, lang: str) -> tuple[Lookup, ...]:
        return tuple(
            lookups[f"{kind} {order} {lang}"] for order in range(1, NGRAM_ORDER + 1)
        )

    return {
        lang: KneserNey(get_lookups("share", lang), get_lookups("backoff", lang))
        for lang in sizes
    }


def character_grams(texts: pa.Array) -> NGramBatch:
    """Extract one n-gram per lowercased letter or combining mark, plus one per end of word."""
    padding = " " * (NGRAM_ORDER - 1)
    joined = "".join(f"{padding}{text} " for text in texts.to_pylist())
    symbols = _build_symbol_table()[
        np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    ]
    starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + NGRAM_ORDER)[:-1]

    is_letter = symbols != _SPACE
    is_predicted = is_letter | np.roll(is_letter, 1)
    keep_mask = is_predicted.copy()
    keep_mask[starts[:, None] + np.arange(NGRAM_ORDER - 1)] = True
    symbols = symbols[keep_mask]

    ngrams = np.zeros(len(symbols) - NGRAM_ORDER + 1, np.uint64)
    for shift in range(NGRAM_ORDER):
        ngrams <<= _BITS_PER_SYMBOL
        ngrams |= symbols[shift : shift + len(ngrams)]
    encoded = pa.array(
        ngrams[is_predicted[keep_mask][NGRAM_ORDER - 1 :]]
    ).dictionary_encode()
    lengths = np.add.reduceat(is_predicted, starts, dtype=np.int64)
    return NGramBatch(
        encoded.dictionary.to_numpy(),
        encoded.indices.to_numpy(),
        lengths_to_offsets(lengths),
    )


def _add_lower_order_ngrams(counts: DataFrame) -> DataFrame:
    """Add lower-order n-grams with their continuation counts (distinct preceding characters)."""
    levels = [counts.withColumn("order", lit(NGRAM_ORDER))]
    for order in range(NGRAM_ORDER - 1, 0, -1):
        suffix = (
            col("gram").bitwiseAND((1 << _BITS_PER_SYMBOL * order) - 1).alias("gram")
        )
        levels.append(
            levels[-1].groupBy("lang", suffix).count().withColumn("order", lit(order))
        )
    return reduce(lambda acc, df: acc.unionByName(df), levels)


def _estimate_model_entries(ngrams: DataFrame) -> DataFrame:
    """Compute the lookup entries for all discounted probabilities and backoff weights.

    A context has at most one n-gram per symbol, which bounds the size of each window partition.
    """
    n1, n2 = (count_if(col("count") == frequency) for frequency in (1, 2))
    discount = when((n1 > 0) & (n2 > 0), n1 / (n1 + 2 * n2))
    discounts = ngrams.groupBy("lang", "order").agg(
        discount.otherwise(_DEFAULT_DISCOUNT).alias("discount")
    )
    ngrams = ngrams.join(broadcast(discounts), ["lang", "order"])
    ngrams = ngrams.withColumn("context", shiftrightunsigned("gram", _BITS_PER_SYMBOL))
    context_total = F.sum("count").over(Window.partitionBy("lang", "order", "context"))
    discounted_probs = ngrams.select(
        concat_ws(" ", lit("share"), "order", "lang"),
        "gram",
        (col("count") - col("discount")) / context_total,
    )
    backoffs = ngrams.groupBy(
        concat_ws(" ", lit("backoff"), "order", "lang"), "context"
    ).agg(F.max("discount") * count("*") / F.sum("count"))
    return discounted_probs.union(backoffs).toDF("name", "key", "value")


def _ngram_suffixes(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & np.uint64((1 << _BITS_PER_SYMBOL * length) - 1)


@cache
def _build_symbol_table() -> np.ndarray:
    """Map each code point to a 16-bit symbol. Letters beyond 16 bits share the surrogate range."""

    def encode_char(char: str) -> int:
        if unicodedata.category(char)[0] not in "LM":
            return _SPACE
        code = ord(char.lower()[0])
        return (
            code
            if code < 1 << _BITS_PER_SYMBOL
            else _SURROGATES[code % len(_SURROGATES)]
        )

    return np.fromiter(map(encode_char, map(chr, range(sys.maxunicode + 1))), np.uint16)
