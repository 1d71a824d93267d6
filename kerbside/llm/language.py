"""Language identification with one character-level Kneser-Ney model per language.

Each text is assigned the language whose model gives the lowest per-character cross-entropy. It is
rejected if that value is higher than for nearly all held-out texts in the language, which indicates
an unknown language or gibberish.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    greatest,
    lit,
    percentile,
    sqrt,
    try_divide,
    when,
)

from kerbside.functions.frames import union_all
from kerbside.llm.batches import (
    annotate_texts,
    configure_text_processing,
    iter_text_slices,
)
from kerbside.llm.frames import deterministic_uniform
from kerbside.llm.kneser_ney import KneserNey, character_grams, estimate_models
from kerbside.runtime import checkpoint

UNDETERMINED = "und"

_PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, n_grams long"
)
_MIN_DOCUMENTS_TO_CALIBRATE = 30
# Above this length, cross-entropy within a language varies with topic rather than sampling noise.
_STABLE_ENTROPY_LENGTH = 200
_MIN_TOLERANCE = 15.0
# Exact percentiles keep a count per distinct value, so rounding bounds their memory use.
_ENTROPY_DECIMALS = 3
_EXCESS_DECIMALS = 2


@dataclass(frozen=True)
class LanguageModels:
    """Each language's model and, once calibrated, its median cross-entropy and tolerance."""

    models: dict[str, KneserNey]
    limits: dict[str, tuple[float, float]]


def fit_language_models(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    false_rejection_rate: float = 0.001,
    max_grams: int = 2_000_000,
) -> LanguageModels:
    """Train one model per language on the rows with a non-null text and language.

    All such rows are used both to count n-grams and to calibrate rejection thresholds by two-fold
    cross-validation. A language's threshold rejects at most ``false_rejection_rate`` of its own
    texts. Languages with too few documents to calibrate get no threshold. N-grams are never
    pruned: ``max_grams`` only limits the broadcast size. Larger models are stored in the shared
    folder as shards of that size, which tasks memory-map, and produce the same scores.
    """
    configure_text_processing(docs.sparkSession)
    labelled = docs.select(id_col, text_col, col(lang_col).cast("string"))
    labelled = labelled.toDF("id", "text", "lang").filter(col("lang").isNotNull())
    doc_counts = labelled.groupBy("lang").count().collect()
    calibration_langs = [
        lang for lang, count in doc_counts if count >= _MIN_DOCUMENTS_TO_CALIBRATE
    ]
    labelled = labelled.filter(col("text").isNotNull()).select(
        "lang", (deterministic_uniform("id", "half") < 0.5).alias("half"), "text"
    )
    counts = checkpoint(
        labelled.mapInArrow(
            _count_ngrams, "lang string, gram long, count long, in_half long"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"), F.sum("in_half").alias("in_half"))
    )

    def fit_models(count: Column) -> dict[str, KneserNey]:
        nonzero_counts = counts.select("lang", "gram", count.alias("count")).filter(
            "count > 0"
        )
        return estimate_models(nonzero_counts, max_grams)

    def score_held_out(is_held_out: Column, train_count: Column) -> DataFrame:
        held_out = labelled.filter(is_held_out & col("lang").isin(calibration_langs))
        return identify_language(held_out, LanguageModels(fit_models(train_count), {}))

    limits = {}
    if calibration_langs:
        scored_folds = [
            score_held_out(col("half"), col("count") - col("in_half")),
            score_held_out(~col("half"), col("in_half")),
        ]
        limits = _calibrate(union_all(scored_folds), false_rejection_rate)
    return LanguageModels(fit_models(col("count")), limits)


def identify_language(
    docs: DataFrame, language_models: LanguageModels, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``cross_entropy``, ``n_grams`` and ``rejected``.

    The full text is scored. ``cross_entropy`` is in bits per n-gram, and ``score`` is the predicted
    language's per-n-gram likelihood, normalized over all languages. Ties are broken alphabetically.
    Texts that are null, empty or contain no letters are labelled ``und`` with score 0 and rejected.
    If no models were trained, all other texts are also labelled ``und`` but are not rejected.
    """
    models_bc = docs.sparkSession.sparkContext.broadcast(language_models.models)
    scored = annotate_texts(
        docs,
        text_col,
        lambda texts: _predict_languages(texts, models_bc.value),
        _PREDICTION_SCHEMA,
    )
    rejected = when(col("n_grams") == 0, True)
    for lang, (median, tolerance) in language_models.limits.items():
        rejected = rejected.when(
            col("lang_pred") == lang, _excess_entropy(lit(median)) > tolerance
        )
    return scored.withColumn("rejected", rejected.otherwise(False))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            lang_batch = batch.filter(pc.equal(batch["lang"], lang))
            texts = lang_batch["text"]
            in_fold = lang_batch["half"].to_numpy(zero_copy_only=False)
            for text_slice in iter_text_slices(texts):
                ngrams = character_grams(texts[text_slice])
                fold_codes = ngrams.codes[
                    np.repeat(in_fold[text_slice], np.diff(ngrams.offsets))
                ]
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(ngrams.distinct)),
                        "gram": ngrams.distinct.view(np.int64),
                        "count": np.bincount(ngrams.codes),
                        "in_half": np.bincount(
                            fold_codes, minlength=len(ngrams.distinct)
                        ),
                    }
                )


def _predict_languages(texts: pa.Array, models: dict[str, KneserNey]) -> dict:
    ngrams = character_grams(texts)
    has_letter = np.array([any(map(str.isalpha, text)) for text in texts.to_pylist()])
    lengths = np.diff(ngrams.offsets)
    entropies = np.zeros((max(1, len(models)), len(texts)))
    for lang_entropies, model in zip(entropies, models.values()):
        surprisal = -np.log2(model.probabilities(ngrams.distinct))
        total_bits = np.add.reduceat(
            surprisal.take(ngrams.codes), ngrams.offsets[:-1][lengths > 0]
        )
        lang_entropies[lengths > 0] = total_bits / lengths[lengths > 0]
    min_entropy = entropies.min(axis=0)
    has_prediction = has_letter & bool(models)
    labels = np.array([*models, UNDETERMINED], object)
    return {
        "lang_pred": labels[np.where(has_prediction, entropies.argmin(axis=0), -1)],
        "score": has_prediction / np.exp2(min_entropy - entropies).sum(axis=0),
        "cross_entropy": pa.array(min_entropy, mask=~has_prediction),
        "n_grams": lengths * has_letter,
    }


def _excess_entropy(median: Column) -> Column:
    """Return the cross-entropy above the median, scaled for the higher variance of short texts."""
    scale = sqrt(try_divide(lit(1), "n_grams") + 1 / _STABLE_ENTROPY_LENGTH)
    return (col("cross_entropy") - median) / scale


def _calibrate(
    scored: DataFrame, false_rejection_rate: float
) -> dict[str, tuple[float, float]]:
    """Compute each language's median cross-entropy and rejection tolerance.

    Identical scores count once so that large groups of duplicates do not skew the baseline.
    """
    scored = scored.filter("lang = lang_pred AND n_grams > 0")
    scored = checkpoint(scored.select("lang", "cross_entropy", "n_grams").distinct())
    median = F.median(F.round("cross_entropy", _ENTROPY_DECIMALS)).alias("usual")
    excess = (
        ceil(_excess_entropy(col("usual")) * 10**_EXCESS_DECIMALS)
        / 10**_EXCESS_DECIMALS
    )
    tolerance = percentile(excess, 1 - false_rejection_rate)
    limits = (
        scored.join(broadcast(scored.groupBy("lang").agg(median)), "lang")
        .groupBy("lang", "usual")
        .agg(greatest(tolerance, lit(_MIN_TOLERANCE)))
    )
    return {
        lang: (median, tolerance)
        for lang, median, tolerance in sorted(limits.collect())
    }
