"""Pack document pieces into training sequences using hierarchical best-fit bin packing.

Pieces are hash-partitioned into groups of bounded size, and each group is packed with best-fit
decreasing. Nearly full bins are final. Underfull bins from several groups become the items of the
next packing round, until one group remains. Packing uses only keys and lengths; token ids are not
shuffled until they are joined to the final placements.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from kerbside.errors import ConfigurationError, InputError
from kerbside.llm.frames import temp_column_name
from kerbside.runtime import checkpoint, distribute_package

_PLACEMENT_SCHEMA = "group long, length long, bin long, offset long, underfull boolean"
_BINS_PER_GROUP = 2**32


def best_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin it fits in; return bin ids and offsets."""
    free_sizes: list[int] = []
    bins_by_free_size = defaultdict(list)
    bins, offsets, n_bins = [], [], 0
    for length in lengths:
        best_index = bisect_left(free_sizes, length)
        if best_index == len(free_sizes):
            bin_id = n_bins
            free_size = capacity
            n_bins = n_bins + 1
        else:
            free_size = free_sizes[best_index]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[best_index]
        bins.append(bin_id)
        offsets.append(capacity - free_size)
        if not bins_by_free_size[free_size - length]:
            insort(free_sizes, free_size - length)
        bins_by_free_size[free_size - length].append(bin_id)
    return bins, offsets


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    key_cols: Sequence[str] = ("doc_id", "piece"),
    group_size: int = 50_000,
    fan_in: int = 16,
    fill_threshold: float = 0.99,
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset``, placing pieces contiguously from 0.

    ``key_cols`` must uniquely identify a piece, and ``length`` must be between 1 and ``capacity``,
    as in the output of :func:`kerbside.llm.tokens.tokenize`. Ties are broken by key, so the result
    does not depend on input partitioning. Empty input returns no rows.

    Each task packs about ``group_size`` items at every level: ``fan_in`` groups merge into one,
    and each carries over only its quota of the emptiest bins. Its other bins are final sequences.
    """
    if fan_in < 2:
        raise ConfigurationError("packing must merge at least two groups at a time")
    distribute_package(pieces.sparkSession)
    pieces = checkpoint(pieces)
    has_valid_length = col("length").between(1, capacity)
    n_pieces, n_valid = pieces.agg(count("*"), count_if(has_valid_length)).first()
    if n_valid < n_pieces:
        raise InputError(
            f"{n_pieces - n_valid} pieces are not between 1 and {capacity} tokens long"
        )

    def pack_level(items: DataFrame, items_are_bins: bool) -> DataFrame:
        max_carryover = max(1, group_size // fan_in)
        return checkpoint(
            _pack_groups(items, items_are_bins, capacity, fill_threshold, max_carryover)
        )

    n_groups = max(1, math.ceil(n_pieces / group_size))
    key = struct(*key_cols)
    group = pmod(xxhash64(*key_cols), lit(n_groups))
    levels = [
        pack_level(
            pieces.select(key.alias("item"), group.alias("group"), "length"), False
        )
    ]
    while n_groups > 1:
        n_groups = math.ceil(n_groups / fan_in)
        underfull_bins = (
            levels[-1]
            .filter("underfull")
            .groupBy(col("bin").alias("item"), (col("group") % n_groups).alias("group"))
            .agg(F.sum("length").alias("length"))
        )
        levels.append(pack_level(underfull_bins, True))

    temp_col = temp_column_name()
    placements = _resolve_placements(levels).select(
        struct("item", "bin", "offset").alias(temp_col)
    )
    return (
        pieces.join(placements, key == col(temp_col)["item"])
        .withColumns(
            {"sequence_id": col(temp_col)["bin"], "offset": col(temp_col)["offset"]}
        )
        .drop(temp_col)
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, ``length`` and piece start offsets."""
    parts = sort_array(collect_list(struct("offset", "ids")))
    return packed_pieces.groupBy("sequence_id").agg(
        aggregate(parts["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        F.sum("length").alias("length"),
        parts["offset"].alias("boundaries"),
    )


def _pack_groups(
    items: DataFrame,
    items_are_bins: bool,
    capacity: int,
    fill_threshold: float,
    max_carryover: int,
) -> DataFrame:
    """Run best-fit decreasing on each group. A merged bin reuses the id of its first child bin."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("item", "ascending")])
        lengths = group["length"].to_numpy().astype(np.int64)
        bins, offsets = map(np.array, best_fit(lengths.tolist(), capacity))
        bin_lengths = np.bincount(bins, lengths)
        is_underfull = bin_lengths < fill_threshold * capacity
        is_underfull[np.argsort(bin_lengths, kind="stable")[max_carryover:]] = False
        if items_are_bins:
            bin_ids = group["item"].to_numpy()[offsets == 0]
        else:
            bin_ids = group["group"][0].as_py() * _BINS_PER_GROUP + np.arange(
                len(bin_lengths)
            )
        return pa.table(
            {
                "item": group["item"],
                "group": group["group"],
                "length": lengths,
                "bin": bin_ids[bins],
                "offset": offsets,
                "underfull": is_underfull[bins],
            }
        )

    schema = StructType([items.schema["item"], *StructType.fromDDL(_PLACEMENT_SCHEMA)])
    return items.groupBy("group").applyInArrow(pack_group, schema)


def _resolve_placements(levels: list[DataFrame]) -> DataFrame:
    """Resolve each piece's final bin and offset by joining through the merge levels."""
    placements = levels[-1]
    for level in reversed(levels[:-1]):
        bin_mapping = placements.select("item", "bin", "offset").toDF(
            "bin", "target", "shift"
        )
        placements = level.join(bin_mapping, "bin", "left").select(
            "item",
            coalesce("target", "bin").alias("bin"),
            (col("offset") + coalesce("shift", lit(0))).alias("offset"),
        )
    return placements
