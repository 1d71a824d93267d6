"""Toxicity scoring that is robust to obfuscated spelling.

Texts are first restored by :mod:`kerbside.llm.deobfuscation`. An L1-regularized logistic regression
over restored words and stems selects a lexicon, with each term weighted by its log lift in toxic
texts. A text's lexicon matches are aggregated into total, recurrence and density features for a
second regression. All weights are non-negative, so a text with no matches gets the lowest score.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, ln, xxhash64, zeroifnull

from kerbside.llm.batches import (
    TokenizedTexts,
    annotate_texts,
    replace_punctuation_with_spaces,
    lengths_to_offsets,
    split_batches,
    split_words,
)
from kerbside.llm.deobfuscation import (
    CharacterModel,
    Deobfuscator,
    count_character_ngrams,
    count_words,
    plain_words,
)
from kerbside.llm.frames import sample_by_id, broadcast_if_small, text_or_empty
from kerbside.llm.hash_arrays import Lookup
from kerbside.runtime import checkpoint, scratch_folder, write_table

STEM_LENGTHS = (4, 5, 6, 7)

_MIN_LIFT = 3
_NUM_SWEEPS = 60
_PRIOR_EXAMPLES = 2
_RIDGE_PENALTY = 0.1
# Added to the word count when computing density, so that one match cannot dominate a short text.
_PADDING_WORDS = 100
_FEATURE_NAMES = ("total", "recurrence", "density")


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted spelling model, weighted lexicon and final regression coefficients."""

    character_grams: dict[str, Lookup]
    plain_words: frozenset[str] = frozenset()
    terms: tuple[str, ...] = ()
    weights: tuple[float, ...] = ()
    bias: float = 0.0
    slopes: tuple[float, ...] = (0.0,) * len(_FEATURE_NAMES)

    @cached_property
    def _restorer(self) -> Deobfuscator:
        return Deobfuscator(CharacterModel(self.character_grams), self.plain_words)

    def restore(self, texts: pa.Array) -> pa.Array:
        return pa.array(map(self._restorer.restore, texts.to_pylist()), pa.string())

    def score(self, restored_texts: pa.Array) -> np.ndarray:
        features = _extract_features(restored_texts, self.terms, self.weights)
        return _sigmoid(self.bias + (features * self.slopes).sum(axis=1))


class _TermOccurrences(NamedTuple):
    """Distinct (text row, term index) pairs, where ``codes`` indexes into ``terms``."""

    terms: pa.Array
    rows: np.ndarray
    codes: np.ndarray


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_examples: int = 30_000,
    max_terms: int = 2000,
    max_grams: int = 150_000,
    l1_penalty: float = 1.0,
) -> ToxicityModel:
    """Fit the spelling model on all documents and the classifier on up to ``max_examples`` labels.

    The character model keeps every n-gram. ``max_grams`` only limits the broadcast size: a larger
    model is written to shared storage as shards that tasks memory-map.

    Rows with a null id or label are ignored. Duplicate texts are merged into one example, which is
    toxic if any duplicate is. The lexicon is selected from the ``max_terms`` terms most associated
    with toxic examples. ``l1_penalty`` applies in full to a barely significant term and decreases
    as significance grows. If there are no toxic examples, all scores are low.
    """
    spark = docs.sparkSession
    with scratch_folder(spark, "words") as words_dir:
        word_counts = write_table(
            count_words(docs.select(text_or_empty(text_col).alias("text"))), words_dir
        )
        spelling_model = ToxicityModel(
            count_character_ngrams(word_counts, max_grams), plain_words(word_counts)
        )
    labels = (
        labels.select(id_col, col(label_col).cast("boolean"))
        .toDF("id", "toxic")
        .dropna()
    )
    labels = checkpoint(sample_by_id(labels, "id", max_examples))
    examples = (
        docs.select(col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
        .join(broadcast_if_small(labels), "id")
        .groupBy("text")
        .agg(bool_or("toxic").alias("toxic"))
    )
    with scratch_folder(spark, "examples") as raw_dir, scratch_folder(
        spark, "restored"
    ) as restored_dir:
        examples = write_table(examples, raw_dir)
        examples = score_toxicity(examples, spelling_model).select(
            xxhash64("text").alias("example"), "restored_text", "toxic"
        )
        examples = write_table(examples, restored_dir)
        lexicon = _fit_lexicon(examples, max_terms, l1_penalty)
        terms = tuple(lexicon)
        weights = tuple(lexicon.values())

        def featurize_batch(texts: pa.Array) -> dict:
            return dict(zip(_FEATURE_NAMES, _extract_features(texts, terms, weights).T))

        feature_schema = ", ".join(f"{name} double" for name in _FEATURE_NAMES)
        featurized = annotate_texts(
            examples, "restored_text", featurize_batch, feature_schema
        ).drop("restored_text")
        featurized = featurized.toArrow().sort_by("example")
    features = np.column_stack([featurized[name].to_numpy() for name in _FEATURE_NAMES])
    bias, *slopes = _calibrate(features, featurized["toxic"].to_numpy()).tolist()
    return replace(
        spelling_model, terms=terms, weights=weights, bias=bias, slopes=tuple(slopes)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add the lowercased ``restored_text`` and its ``toxicity`` score (0 to 1) to each row.

    Texts are scored in full, and identical texts get the same score. Null or empty text gets the
    lowest score. If density has a non-zero weight, the same matches score lower in a longer text.
    """
    model_copy = replace(model)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model_copy)

    def score_batch(texts: pa.Array) -> dict:
        restored_texts = broadcast_model.value.restore(texts)
        return {
            "restored_text": restored_texts,
            "toxicity": broadcast_model.value.score(restored_texts),
        }

    return annotate_texts(
        docs, text_col, score_batch, "restored_text string, toxicity double"
    )


def _map_words_to_terms(
    texts: pa.Array, terms: pa.Array | None
) -> tuple[TokenizedTexts, pa.Array, np.ndarray]:
    """Return the words, the terms, and the term index (or -1) of each distinct word's forms."""
    words = split_words(replace_punctuation_with_spaces(texts))
    trimmed = pc.utf8_trim(words.vocabulary, "«»„“”‘’¡¿…–—")
    stems = (pc.utf8_slice_codeunits(trimmed, 0, length) for length in STEM_LENGTHS)
    forms = pa.concat_arrays(
        [trimmed, *(pc.binary_join_element_wise(s, "-", "") for s in stems)]
    )
    terms = forms.unique() if terms is None else terms
    term_indices = pc.index_in(forms, terms).fill_null(-1).to_numpy()
    has_form = (
        pc.utf8_length(trimmed).to_numpy() > np.array([0, *STEM_LENGTHS])[:, None]
    )
    return words, terms, np.where(has_form, term_indices.reshape(has_form.shape), -1)


def _find_term_occurrences(
    texts: pa.Array, terms: pa.Array | None = None
) -> _TermOccurrences:
    """Find the distinct words and stems in each text, restricted to ``terms`` if given."""
    words, terms, term_indices = _map_words_to_terms(texts, terms)
    codes_by_form = (indices[words.codes] for indices in term_indices)
    pair_keys = [
        words.rows[codes >= 0] * len(terms) + codes[codes >= 0]
        for codes in codes_by_form
    ]
    distinct_keys = pa.array(np.concatenate(pair_keys)).unique().to_numpy()
    return _TermOccurrences(terms, *np.divmod(distinct_keys, max(1, len(terms))))


def _extract_features(
    texts: pa.Array, terms: Sequence[str], weights: Sequence[float]
) -> np.ndarray:
    """Return the square roots of each text's total match weight, recurrence and density.

    Recurrence is the total minus the weight of the strongest match. Each word takes the maximum
    weight of its terms, scaled by the square root of its frequency.
    """
    words, _, term_indices = _map_words_to_terms(texts, pa.array(terms, pa.string()))
    word_weights = np.append(weights, 0.0)[term_indices].max(axis=0)
    is_match = (word_weights > 0)[words.codes]
    pair_keys = words.rows[is_match] * len(word_weights) + words.codes[is_match]
    pair_keys, counts = np.unique(pair_keys, return_counts=True)
    rows, codes = np.divmod(pair_keys, max(1, len(word_weights)))
    scores = word_weights[codes] * np.sqrt(counts)
    # Sum in a fixed order so floating-point rounding does not depend on other texts in the batch.
    order = np.argsort(scores)
    total = np.bincount(rows[order], scores[order], len(texts))
    max_weight = np.zeros(len(texts))
    np.maximum.at(max_weight, rows, word_weights[codes])
    density = total * _PADDING_WORDS / (_PADDING_WORDS + np.diff(words.offsets))
    return np.sqrt(np.column_stack([total, total - max_weight, density]))


def _fit_lexicon(
    examples: DataFrame, max_terms: int, l1_penalty: float
) -> dict[str, float]:
    """Select terms by L1-regularized regression and map each to the log of its smoothed lift."""
    labels = examples.select("example", "toxic").toArrow().sort_by("example")
    is_toxic = labels["toxic"].to_numpy()
    significance = _select_significant_terms(
        examples, int(is_toxic.sum()), len(is_toxic), max_terms
    )
    matrix = _build_term_matrix(examples, list(significance))
    rows = np.searchsorted(labels["example"].to_numpy(), matrix["example"].to_numpy())
    offsets = lengths_to_offsets(
        np.bincount(matrix["term"].to_numpy(), minlength=len(significance))
    )
    rows_by_term = [rows[start:stop] for start, stop in pairwise(offsets)]
    coefs = _fit_logistic_regression(
        rows_by_term,
        is_toxic,
        [l1_penalty / score**2 for score in significance.values()],
    )

    def smoothed_frequency(term_rows: np.ndarray, class_mask: np.ndarray) -> float:
        return (
            class_mask[term_rows].sum() + _PRIOR_EXAMPLES * class_mask.mean()
        ) / class_mask.sum()

    return {
        term: math.log(
            smoothed_frequency(term_rows, is_toxic)
            / smoothed_frequency(term_rows, ~is_toxic)
        )
        for term, term_rows, coef in zip(significance, rows_by_term, coefs)
        if coef
    }


def _select_significant_terms(
    examples: DataFrame, num_toxic: int, num_examples: int, max_terms: int
) -> dict[str, float]:
    """Return terms overrepresented in toxic examples with their significance, highest first.

    Significance is a term's log-likelihood ratio divided by the log of the number of examples.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "restored_text"):
            terms, rows, codes = _find_term_occurrences(batch["restored_text"])
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[rows]
            toxic_counts, clean_counts = (
                np.bincount(codes[mask], None, len(terms))
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch(
                {"term": terms, "toxic": toxic_counts, "clean": clean_counts}
            )

    if not 0 < num_toxic < num_examples:
        return {}
    toxic_count = col("toxic")
    clean_count = col("clean")
    base_rate = num_toxic / num_examples
    toxic_rate = toxic_count / (toxic_count + clean_count)
    log_ratio = toxic_count * ln(toxic_rate / base_rate) + zeroifnull(
        clean_count * ln((1 - toxic_rate) / (1 - base_rate))
    )
    top_terms = (
        examples.mapInArrow(count_terms, "term string, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(
            toxic_count / num_toxic
            > _MIN_LIFT * clean_count / (num_examples - num_toxic)
        )
        .select("term", (log_ratio / math.log(num_examples)).alias("significance"))
        .filter("significance >= 1")
        .orderBy(desc("significance"), "term")
        .limit(max_terms)
    )
    return dict(top_terms.collect())


def _build_term_matrix(examples: DataFrame, terms: list[str]) -> pa.Table:
    """Return a sparse term-document matrix as (term, example) pairs, sorted by term."""

    def find_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "restored_text"):
            _, rows, codes = _find_term_occurrences(
                batch["restored_text"], pa.array(terms, pa.string())
            )
            yield pa.record_batch(
                {"term": codes, "example": batch["example"].take(rows)}
            )

    pairs = examples.mapInArrow(find_pairs, "term long, example long").toArrow()
    return pairs.sort_by([("term", "ascending"), ("example", "ascending")])


def _fit_logistic_regression(
    rows_by_term: list[np.ndarray], is_toxic: np.ndarray, penalties: list[float]
) -> np.ndarray:
    """Fit non-negative, L1-penalized weights by coordinate descent with damped Newton steps.

    The bias has a weak prior corresponding to a 10% toxic rate.
    """

    def newton_step(gradient: float, hessian: float) -> float:
        return max(-1.0, min(1.0, gradient / (hessian + 1e-9)))

    weights = np.zeros(len(rows_by_term))
    bias = 0.0
    scores = np.zeros(len(is_toxic))
    for _ in range(_NUM_SWEEPS):
        probs = _sigmoid(bias + np.append(scores, 0))
        bias += newton_step(is_toxic.sum() + 0.1 - probs.sum(), probs @ (1 - probs))
        for term, rows in enumerate(rows_by_term):
            probs = _sigmoid(bias + scores[rows])
            gradient = is_toxic[rows].sum() - probs.sum() - penalties[term]
            delta = max(-weights[term], newton_step(gradient, probs @ (1 - probs)))
            weights[term] += delta
            scores[rows] += delta
    return weights


def _calibrate(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Return the bias and slopes of the lowest-AIC logistic regression with no negative slopes.

    Recurrence and density are therefore used only if the labels show the total is insufficient.
    """
    design_matrix = np.column_stack([np.ones(len(is_toxic)), features])

    def fit_subset(feature_mask: tuple[int, ...]) -> np.ndarray:
        columns = design_matrix * feature_mask
        coefs = np.zeros(len(feature_mask))
        for _ in range(_NUM_SWEEPS):
            probs = _sigmoid(columns @ coefs)
            hessian = (
                columns.T * probs * (1 - probs)
            ) @ columns + _RIDGE_PENALTY * np.eye(len(feature_mask))
            step = np.linalg.solve(
                hessian, columns.T @ (is_toxic - probs) - _RIDGE_PENALTY * coefs
            )
            coefs += step / max(1.0, np.abs(step).max())
        return coefs

    def compute_aic(coefs: np.ndarray) -> float:
        logits = design_matrix @ coefs
        return np.logaddexp(
            0, np.where(is_toxic, -logits, logits)
        ).sum() + np.count_nonzero(coefs)

    intercept_only = np.zeros(design_matrix.shape[1])
    intercept_only[0] = math.log(
        (is_toxic.sum() + 0.1) / (len(is_toxic) - is_toxic.sum() + 0.9)
    )
    optional_masks = product((0, 1), repeat=2) if features.any() else ()
    fits = [fit_subset((1, 1, *mask)) for mask in optional_masks]
    return min(
        [intercept_only, *(coefs for coefs in fits if coefs[1:].min() >= 0)],
        key=compute_aic,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
