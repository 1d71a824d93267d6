"""Tokenize documents and split them into chunks that fit a training sequence."""

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from kerbside.errors import ConfigurationError
from kerbside.llm.batches import (
    BATCH_BYTES,
    lengths_to_offsets,
    configure_text_processing,
    split_batches,
    split_words,
    iter_text_slices,
)
from kerbside.llm.frames import deduplicate_by_id, text_or_empty

TOKEN_ID_DTYPE = np.dtype("<u4")

_PIECE_SCHEMA = "piece int, start long, length long, ids binary"
_MAX_CACHE_BYTES = 20 << 20
_WORD_BATCH_SIZE = 256
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?#$%&*"))


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``.

    The directory must be available on every node.
    """
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ConfigurationError(
            "set TOKENIZER_DIR to the folder of the tokenizer files"
        )
    return os.path.join(directory, name)


def tokenize(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int,
    end_id: int,
    word_by_word: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per token chunk: document id, ``piece``, ``start``, ``length`` and ``ids``.

    ``end_id`` is appended to every document, so null or empty text yields only that token. Only
    documents longer than ``max_length`` tokens are split, and only the last chunk can be shorter.
    ``start`` is the chunk's token offset within the document, and ``ids`` holds its token ids as
    little-endian unsigned 32-bit integers. Rows with a null id are dropped, and the rest are
    deduplicated by id.

    ``word_by_word`` encodes each distinct word once, which is several times faster. The output is
    identical provided the tokenizer lowercases, drops whitespace, and never emits a token that
    spans whitespace or joins a letter to the punctuation after it.
    """
    configure_text_processing(docs.sparkSession)
    texts = deduplicate_by_id(docs.select(id_col, text_col), id_col, text_col)
    texts = texts.select(id_col, text_or_empty(text_col).alias(text_col))
    eos_bytes = np.array([end_id], TOKEN_ID_DTYPE).tobytes()
    itemsize = TOKEN_ID_DTYPE.itemsize

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = _get_encoder(tokenizer_path)
        encode = encoder.encode_by_words if word_by_word else encoder.encode
        max_bytes = BATCH_BYTES if word_by_word else BATCH_BYTES // 16
        for batch in split_batches(batches, text_col, max_bytes):
            rows, starts, chunks = [], [], []
            for row, ids in enumerate(encode(batch[text_col])):
                ids += eos_bytes
                for start in range(0, len(ids) // itemsize, max_length):
                    rows.append(row)
                    starts.append(start)
                    chunks.append(
                        ids[start * itemsize : (start + max_length) * itemsize]
                    )
            yield pa.record_batch(
                {
                    id_col: batch[id_col].take(rows),
                    "piece": pa.array(
                        [start // max_length for start in starts], pa.int32()
                    ),
                    "start": starts,
                    "length": [len(chunk) // itemsize for chunk in chunks],
                    "ids": chunks,
                }
            )

    schema = StructType([texts.schema[0], *StructType.fromDDL(_PIECE_SCHEMA)])
    return texts.mapInArrow(tokenize_partition, schema)


class _CachingEncoder:
    """A tokenizer wrapper with a bounded cache of encoded words."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()

    def encode(self, texts: pa.Array) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return [
            np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes() for encoding in encodings
        ]

    def encode_by_words(self, texts: pa.Array) -> Iterator[bytes]:
        """Encode texts word by word, splitting in small batches but querying the cache once."""
        word_batches = (
            split_words(_normalize_texts(texts[rows]))
            for rows in iter_text_slices(texts)
        )
        vocabularies, codes, offsets = zip(
            *((w.vocabulary, w.codes, w.offsets) for w in word_batches)
        )
        merged_vocabulary = pa.concat_arrays(vocabularies).dictionary_encode()
        encoded = self._ids_of(merged_vocabulary.dictionary)
        starts = lengths_to_offsets([*map(len, vocabularies)])
        for start, batch_codes, batch_offsets in zip(starts, codes, offsets):
            ids = encoded.take(merged_vocabulary.indices[start:].take(batch_codes))
            ids_per_text = pa.LargeListArray.from_arrays(batch_offsets, ids)
            yield from pc.binary_join(ids_per_text, b"").to_pylist()

    def _ids_of(self, vocabulary: pa.Array) -> pa.Array:
        hit_indices = pc.index_in(self._known["word"], vocabulary)
        cache_hits = self._known.filter(hit_indices.is_valid())
        is_cache_miss = np.ones(len(vocabulary), bool)
        is_cache_miss[hit_indices.drop_null().to_numpy()] = False
        new_entries = self._encode_words(vocabulary.filter(is_cache_miss))
        # Frequent words appear early, so no eviction is needed once the cache is full.
        if self._known.nbytes < _MAX_CACHE_BYTES:
            self._known = pa.concat_tables([self._known, new_entries])
        indices = np.concatenate(
            [hit_indices.drop_null().to_numpy(), np.flatnonzero(is_cache_miss)]
        )
        return (
            pa.concat_tables([cache_hits, new_entries])["ids"]
            .combine_chunks()
            .take(np.argsort(indices))
        )

    def _encode_words(self, words: pa.Array) -> pa.Table:
        ids, token_counts = bytearray(), []
        for batch in batched(words.to_numpy(zero_copy_only=False), _WORD_BATCH_SIZE):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
            token_counts += np.bincount(
                np.array(encoding.word_ids, int), minlength=len(batch)
            ).tolist()
        encoded = _to_binary_array(
            lengths_to_offsets(token_counts) * TOKEN_ID_DTYPE.itemsize, ids
        )
        return pa.table([words, encoded], schema=self._known.schema)


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase ASCII letters and insert a space before punctuation that directly follows one."""
    data = np.frombuffer(
        b"".join(texts.cast(pa.binary()).to_pylist()).lower(), np.uint8
    )
    before_punct = np.flatnonzero(_IS_PUNCTUATION[data[1:]])
    insert_positions = (
        before_punct[
            (data[before_punct] >= ord("a")) & (data[before_punct] <= ord("z"))
        ]
        + 1
    )
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    normalized = np.insert(data, insert_positions, ord(" "))
    return _to_binary_array(
        offsets + np.searchsorted(insert_positions, offsets), normalized
    ).view(pa.string())


def _to_binary_array(offsets: np.ndarray, data: np.ndarray | bytearray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


@lru_cache(maxsize=1)
def _get_encoder(path: str) -> _CachingEncoder:
    return _CachingEncoder(path)
