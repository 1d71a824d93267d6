"""Helpers for processing Arrow text batches within a task, in slices of bounded byte size."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbside.llm.frames import text_or_empty, with_struct_fields
from kerbside.runtime import distribute_package

BATCH_BYTES = 2 << 20
SLICE_BYTES = 1 << 20

_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PUNCTUATION_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words in order: word i is ``vocabulary[codes[i]]`` in text ``rows[i]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray


def configure_text_processing(spark: SparkSession) -> None:
    """Distribute the package and cap the session's Arrow batch size at ``BATCH_BYTES``.

    Several copies of each batch are held off-heap, and Spark's default limit is many times larger.
    """
    distribute_package(spark)
    if spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch() > BATCH_BYTES:
        spark.conf.set(_ARROW_BATCH_CONFIG_KEY, BATCH_BYTES)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concatenate_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of the given ranges into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield slices whose weights sum to at most ``max_weight``; an oversized item gets its own."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts that are small enough to expand into numeric arrays."""
    return slice_by_weight(pc.binary_length(texts).to_numpy(), max_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], text_col: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a task's batches by applying :func:`iter_text_slices` to ``text_col``."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in iter_text_slices(batch[text_col], max_bytes)
        )
        _release_unused_memory()


def _release_unused_memory() -> None:
    """Release unused Arrow pool memory, which reused workers would otherwise hold across tasks."""
    pa.default_memory_pool().release_unused()


def replace_punctuation_with_spaces(texts: pa.Array) -> pa.Array:
    """Replace every non-alphanumeric ASCII character with a space."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    translated = [text.translate(_PUNCTUATION_TO_SPACE) for text in encoded]
    return pa.array(translated, pa.binary()).view(pa.string())


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_word = codes != pc.index(encoded.dictionary, "").as_py()
    rows = pc.list_parent_indices(tokens).to_numpy()[is_word]
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return TokenizedTexts(encoded.dictionary, codes[is_word], rows, offsets)


def annotate_texts(
    df: DataFrame, text_col: str, annotator: Callable[[pa.Array], dict], schema_ddl: str
) -> DataFrame:
    """Add the ``schema_ddl`` columns, which ``annotator`` returns as a dict for each text slice.

    Only the text column is sent to Python workers, with nulls replaced by empty strings.
    """
    configure_text_processing(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    @arrow_udf(schema)
    def annotate_batch(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(annotator(texts[row_slice]), arrow_schema)
            for row_slice in iter_text_slices(texts)
        ]
        _release_unused_memory()
        return pa.concat_batches(batches).to_struct_array()

    return with_struct_fields(df, annotate_batch(text_or_empty(text_col)))
