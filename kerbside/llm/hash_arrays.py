"""Numeric lookup tables with 64-bit keys, backed by sorted hash arrays in memory or shared files."""

import re
import shutil
import tempfile
import uuid
from bisect import bisect_left
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from kerbside.functions.frames import create_local_dataframe
from kerbside.runtime import (
    unique_shared_path,
    scratch_folder,
    distribute_package,
    write_table,
)
from kerbside.sources.files import join_path, make_folder

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# A key modulo a large prime depends on all of the key's bits, which keeps shards balanced.
_PRIME = 1_000_003


class HashArray(NamedTuple):
    """A key-value lookup using binary search. The hash is bijective, so keys never collide."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "HashArray":
        hashes = keys * np.uint64(_HASH_MULTIPLIER)
        order = np.argsort(hashes)
        return cls(hashes[order], values[order].astype(np.float32))

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        hashes = keys * np.uint64(_HASH_MULTIPLIER)
        indices = np.searchsorted(self.hashes, hashes) % len(self.hashes)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)

    def get_one(self, key: int, default: float) -> float:
        hashes = self.hashes.data
        key_hash = key * _HASH_MULTIPLIER % 2**64
        index = bisect_left(hashes, key_hash) % len(hashes)
        return self.values.item(index) if hashes[index] == key_hash else default


@dataclass(frozen=True)
class ShardedArray:
    """A hash array sharded into lazily memory-mapped files. Empty shards have no file."""

    shards: int
    locations: dict[int, str]
    _mapped: dict[int, HashArray] = field(
        default_factory=dict, init=False, compare=False
    )

    def __reduce__(self) -> tuple:
        return ShardedArray, (self.shards, self.locations)

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        values = np.full(len(keys), default, np.float32)
        shard_ids = keys.view(np.int64) % _PRIME % self.shards
        order = np.argsort(shard_ids)
        unique_shard_ids, starts = np.unique(shard_ids[order], return_index=True)
        for shard_id, indices in zip(
            unique_shard_ids.tolist(), np.split(order, starts[1:])
        ):
            if shard_id in self.locations:
                values[indices] = self._shard(shard_id).get(keys[indices], default)
        return values

    def get_one(self, key: int, default: float) -> float:
        signed_key = key - (key >> 63 << 64)
        shard_id = signed_key % _PRIME % self.shards
        return (
            self._shard(shard_id).get_one(key, default)
            if shard_id in self.locations
            else default
        )

    def _shard(self, shard_id: int) -> HashArray:
        if shard_id not in self._mapped:
            buffer = _memory_map_file(self.locations[shard_id])
            row_count = len(buffer) // 12
            self._mapped[shard_id] = HashArray(
                np.frombuffer(buffer, np.uint64, row_count),
                np.frombuffer(buffer, np.float32, row_count, offset=8 * row_count),
            )
        return self._mapped[shard_id]


Lookup = HashArray | ShardedArray


def build_lookups(entries: DataFrame, max_rows: int) -> dict[str, Lookup]:
    """Build one lookup per ``name`` from the ``key`` and ``value`` columns.

    Up to ``max_rows`` rows in total are held in memory. Above that, tasks write shards of about
    ``max_rows`` rows to the shared folder, where they must remain while the lookups are in use.
    """
    spark = entries.sparkSession
    entries = entries.select("name", "key", col("value").cast("float"))
    with scratch_folder(spark, "entries") as scratch:
        entries = write_table(entries, scratch)
        sizes = dict(entries.groupBy("name").count().collect())
        if sum(sizes.values()) > max_rows:
            return _write_shards(
                entries, {name: -(-n // max_rows) for name, n in sizes.items()}
            )
        return {
            name: _to_hash_array(entries.filter(col("name") == name).toArrow())
            for name in sizes
        }


def _write_shards(
    entries: DataFrame, shard_counts: dict[str, int]
) -> dict[str, ShardedArray]:
    spark = entries.sparkSession
    distribute_package(spark)
    folder = unique_shared_path(spark, "shards")
    make_folder(spark, folder)

    def write_shard(shard: pa.Table) -> pa.Table:
        # Each task attempt writes its own file, and only completed files are reported.
        location = join_path(folder, uuid.uuid4().hex)
        file_system, path = _resolve_filesystem(location)
        with file_system.open_output_stream(path) as stream:
            for array in _to_hash_array(shard):
                stream.write(array.data)
        return (
            shard.select(["name", "shard"])
            .take([0])
            .append_column("location", [[location]])
        )

    counts = create_local_dataframe(
        spark, list(shard_counts.items()), "name string, shards long"
    )
    manifest = (
        entries.join(broadcast(counts), "name")
        .select("name", "key", "value", expr(f"pmod(key, {_PRIME}) % shards AS shard"))
        .groupBy("name", "shard")
        .applyInArrow(write_shard, "name string, shard long, location string")
    )
    lookups = {name: ShardedArray(count, {}) for name, count in shard_counts.items()}
    for name, shard_id, location in manifest.collect():
        lookups[name].locations[shard_id] = location
    return lookups


def _to_hash_array(entries: pa.Table) -> HashArray:
    return HashArray.of(
        entries["key"].to_numpy().view(np.uint64), entries["value"].to_numpy()
    )


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", location), safe=":/@"))


def _memory_map_file(location: str) -> pa.Buffer:
    """Memory-map a file, first copying it to local disk if it is remote."""
    file_system, path = _resolve_filesystem(location)
    if isinstance(file_system, LocalFileSystem):
        with pa.memory_map(path) as mapped:
            return mapped.read_buffer()
    with file_system.open_input_stream(
        path
    ) as remote, tempfile.NamedTemporaryFile() as local_copy:
        shutil.copyfileobj(remote, local_copy)
        local_copy.flush()
        return _memory_map_file(f"file:{local_copy.name}")
