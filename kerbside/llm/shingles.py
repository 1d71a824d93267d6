"""Convert texts to sets of word shingles, represented as 64-bit hashes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from kerbside.llm.batches import concatenate_ranges, lengths_to_offsets, split_words

_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def iter_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, deduplicated shingle hashes of each text after ASCII lowercasing.

    A text with fewer than ``shingle_size`` words has one shingle; a text with no words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that short texts fill a shingle and no shingle spans two texts.
    word_counts = np.diff(words.offsets)
    offsets = lengths_to_offsets(word_counts + shingle_size)
    padded = np.zeros(offsets[-1] + shingle_size, np.uint64)
    padded[concatenate_ranges(offsets[:-1], word_counts)] = word_hashes[words.codes]
    hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(shingle_size):
        hashes += padded[shift : shift + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 31

    for start, count in zip(offsets.tolist(), word_counts.tolist()):
        shingles = np.sort(
            hashes[start : start + max(count - shingle_size + 1, min(count, 1))].view(
                np.int64
            )
        )
        yield (
            shingles[np.append(True, shingles[1:] != shingles[:-1])]
            if count
            else shingles
        )


def to_arrow_list_array(hash_arrays: list[np.ndarray]) -> pa.Array:
    """Convert NumPy arrays of hashes to an Arrow list array."""
    offsets = lengths_to_offsets([len(hashes) for hashes in hash_arrays]).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, np.concatenate(hash_arrays))
