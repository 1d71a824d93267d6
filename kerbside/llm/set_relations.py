"""Jaccard similarity join within one tile of sets, using the skipping techniques of Wang et al.

See "Leveraging Set Relations in Exact Set Similarity Join", PVLDB 10(9), 2017.

*Index-level skipping.* Each prefix token's posting list is partitioned into blocks by set size,
and each block is sorted by token position. Once a position leaves too few tokens to reach the
required overlap, so do all later positions, and the rest of the block is skipped.

*Answer-level skipping.* A set's overlaps with all other sets are derived incrementally from those
of a highly similar set by looking up only the few tokens in which the two differ.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbside.llm.batches import slice_by_weight, concatenate_ranges, lengths_to_offsets

_ENTRY_BATCH_SIZE = 1 << 19
_INT32_MAX = np.iinfo(np.int32).max


class Tile(NamedTuple):
    """The token sets in one partition of the join, sorted by ascending size.

    ``prefixes`` holds each set's leading tokens in a global order shared by all tiles. ``owned``
    holds the prefix positions of the tokens whose posting lists are assigned to this tile. Sets
    with the same non-zero ``sides`` value are compared in another tile.
    """

    tokens: pa.ListArray
    prefixes: pa.ListArray
    owned: pa.ListArray
    sides: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return pc.list_value_length(self.tokens).to_numpy().astype(np.int64)


def compute_linked_overlaps(tile: Tile, threshold: Fraction) -> np.ndarray:
    """Return a matrix of overlap sizes for the pairs that meet the Jaccard threshold.

    Overlaps are stored at [later set, earlier set]; all other entries are 0. Each pair is reported
    exactly once, by the tile that owns its first common token.
    """
    candidates = _find_candidate_pairs(tile, threshold)
    candidates &= (tile.sides[:, None] != tile.sides) | (tile.sides == 0)
    overlap_matrix = np.zeros(candidates.shape, np.int32)
    pending = candidates.any(axis=1)
    if not pending.any():
        return overlap_matrix
    sizes = tile.sizes
    index = _InvertedIndex(tile.tokens)

    def record_matches(row: int, overlaps: np.ndarray) -> np.ndarray:
        union_sizes = sizes + sizes[row] - overlaps
        is_similar = (
            overlaps * threshold.denominator >= union_sizes * threshold.numerator
        )
        overlap_matrix[row], pending[row] = (
            overlaps * (is_similar & candidates[row]),
            False,
        )
        return is_similar

    for row in range(len(sizes)):
        if pending[row]:
            overlaps = index.hits(index.tokens_of(row))
            for other_row in np.flatnonzero(record_matches(row, overlaps) & pending):
                added = index.difference(other_row, row)
                removed = index.difference(row, other_row)
                record_matches(
                    other_row, overlaps + index.hits(added) - index.hits(removed)
                )
    return overlap_matrix


def _find_candidate_pairs(tile: Tile, threshold: Fraction) -> np.ndarray:
    """Flag pairs whose first common token is owned by this tile and passes the position filter."""
    sizes, num_sets = tile.sizes, len(tile.sides)
    numerator = threshold.numerator
    denominator = threshold.denominator
    prefix_offsets = lengths_to_offsets(pc.list_value_length(tile.prefixes).to_numpy())
    set_ids = pc.list_parent_indices(tile.prefixes).to_numpy()
    positions = np.arange(len(set_ids)) - prefix_offsets[set_ids]
    is_unowned = np.ones(len(set_ids), np.int32)
    owned_set_ids = pc.list_parent_indices(tile.owned).to_numpy()
    is_unowned[prefix_offsets[owned_set_ids] + tile.owned.flatten().to_numpy()] = 0

    stride = sizes[-1] + 1
    token_keys = tile.prefixes.flatten().dictionary_encode().indices.to_numpy() * stride
    block_keys, block_ids = np.unique(token_keys + sizes[set_ids], return_inverse=True)
    order = np.argsort(block_ids * stride + positions)
    index_keys = (block_ids * stride + positions)[order]
    indexed_set_ids = set_ids[order]
    block_starts = np.searchsorted(index_keys, np.arange(len(block_keys)) * stride)

    first_blocks = np.searchsorted(
        block_keys, token_keys - (-sizes[set_ids] * numerator // denominator)
    )
    block_counts = block_ids - first_blocks + 1
    tagged_positions = (2 * positions + is_unowned).astype(np.int32)
    first_common = np.full(num_sets * num_sets, _INT32_MAX, np.int32)
    for batch in slice_by_weight(block_counts, _ENTRY_BATCH_SIZE):
        probes = np.repeat(np.arange(batch.start, batch.stop), block_counts[batch])
        probed_blocks = concatenate_ranges(first_blocks[batch], block_counts[batch])
        probe_size = sizes[set_ids[probes]]
        candidate_size = block_keys[probed_blocks] % stride
        min_overlap = -(
            -(probe_size + candidate_size) * numerator // (numerator + denominator)
        )
        scan_ends = np.searchsorted(
            index_keys, probed_blocks * stride + candidate_size - min_overlap, "right"
        )
        scan_lengths = (scan_ends - block_starts[probed_blocks]) * (
            positions[probes] <= probe_size - min_overlap
        )
        for chunk in slice_by_weight(scan_lengths, _ENTRY_BATCH_SIZE):
            candidate_ids = indexed_set_ids[
                concatenate_ranges(
                    block_starts[probed_blocks[chunk]], scan_lengths[chunk]
                )
            ]
            pair_probes = np.repeat(probes[chunk], scan_lengths[chunk])
            np.minimum.at(
                first_common,
                set_ids[pair_probes] * num_sets + candidate_ids,
                tagged_positions[pair_probes],
            )
    return np.tril(first_common.reshape(num_sets, num_sets) % 2 == 0, -1)


class _InvertedIndex:
    """An index from each token in a tile to the sets that contain it."""

    def __init__(self, tokens: pa.ListArray):
        self._codes = tokens.flatten().dictionary_encode().indices.to_numpy()
        self._set_starts = lengths_to_offsets(pc.list_value_length(tokens).to_numpy())
        self._holders = pc.list_parent_indices(tokens).to_numpy()[
            np.argsort(self._codes)
        ]
        self._lengths = np.bincount(self._codes)
        self._starts = lengths_to_offsets(self._lengths)
        self._is_marked = np.zeros(len(self._lengths), bool)

    def tokens_of(self, row: int) -> np.ndarray:
        return self._codes[self._set_starts[row] : self._set_starts[row + 1]]

    def difference(self, row: int, other_row: int) -> np.ndarray:
        """Return the tokens that are in set ``row`` but not in set ``other_row``."""
        row_tokens = self.tokens_of(row)
        other_tokens = self.tokens_of(other_row)
        self._is_marked[other_tokens] = True
        missing = row_tokens[~self._is_marked[row_tokens]]
        self._is_marked[other_tokens] = False
        return missing

    def hits(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of the given tokens each set contains."""
        postings = concatenate_ranges(self._starts[tokens], self._lengths[tokens])
        return np.bincount(self._holders[postings], minlength=len(self._set_starts) - 1)
