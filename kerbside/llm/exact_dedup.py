"""Exact deduplication using an extendible hash index on shared storage.

Each text is keyed by its 64-bit hash. The *directory* maps the leading bits of a key to a bucket.
An overflowing bucket is split on the next bit, and the directory doubles when the split exceeds its
depth. Each bucket is a key range processed by one task, which chains texts with the same key and
compares their bytes. Hash collisions therefore never produce false duplicates.

Texts with a unique key need no comparison and are never shuffled. To limit skew, documents with a
hot key are salted into *pages*, and the bucket's task receives one entry per page. Both page size
and page count grow no faster than the square root of the key's document count.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    dense_rank,
    explode,
    expr,
    least,
    lit,
    pmod,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

from kerbside.llm.frames import (
    array_literal,
    filter_by_ids,
    skew_join_counts,
    deduplicate_by_id,
    text_or_empty,
)
from kerbside.runtime import checkpoint, unique_shared_path, scratch_folder, write_table
from kerbside.sources.files import join_path, write_marker

MAX_DEPTH = 20

_LOOK_AHEAD_BITS = 4


class Bucket(NamedTuple):
    """Hash bucket for the keys whose first ``depth`` bits equal ``prefix``."""

    depth: int
    prefix: int

    @property
    def number(self) -> int:
        return 1 << self.depth | self.prefix

    def slots(self, depth: int) -> range:
        """Return this bucket's slots in a directory of the given depth."""
        extra_bits = depth - self.depth
        return range(self.prefix << extra_bits, (self.prefix + 1) << extra_bits)


@dataclass(frozen=True)
class Directory:
    """Buckets covering the whole key space in key order, with at most ``2 ** MAX_DEPTH`` slots."""

    buckets: tuple[Bucket, ...] = (Bucket(0, 0),)

    @property
    def depth(self) -> int:
        return max(bucket.depth for bucket in self.buckets)

    def bucket_of(self, key_col: str) -> Column:
        depth = self.depth
        slots = (bucket.number for bucket in self.buckets for _ in bucket.slots(depth))
        return array_literal(slots)[_leading_bits(key_col, depth)]

    def grown_for(self, keys: DataFrame, capacity: int) -> "Directory":
        """Split buckets until none holds more than ``capacity`` of the distinct ``keys``."""
        depth = min(self.depth + _LOOK_AHEAD_BITS, MAX_DEPTH)
        slot_counts = dict(
            keys.groupBy(_leading_bits("key", depth).alias("slot")).count().collect()
        )

        def exceeds_capacity(bucket: Bucket) -> bool:
            return (
                sum(slot_counts.get(slot, 0) for slot in bucket.slots(depth)) > capacity
            )

        def split(bucket: Bucket) -> Iterator[Bucket]:
            if bucket.depth < depth and exceeds_capacity(bucket):
                yield from split(Bucket(bucket.depth + 1, 2 * bucket.prefix))
                yield from split(Bucket(bucket.depth + 1, 2 * bucket.prefix + 1))
            else:
                yield bucket

        expanded = Directory(
            tuple(child for bucket in self.buckets for child in split(bucket))
        )
        if depth < MAX_DEPTH and any(map(exceeds_capacity, expanded.buckets)):
            return expanded.grown_for(keys, capacity)
        return expanded


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    index_folder: str | None = None,
    bucket_keys: int = 32_768,
    page_rows: int = 256,
    key_mask: int = -1,
) -> DataFrame:
    """Return one row per document with its id, ``keep_id``, ``group_size`` and ``kept``.

    Texts are compared byte for byte regardless of length, and null texts are treated as empty. The
    highest id in each duplicate group is kept. Rows with a null id are dropped, the rest are
    deduplicated by id, and empty input returns no rows.

    The index is written to ``index_folder``, which must be a new location. It contains
    ``directory.json``, the hash chains in ``buckets``, and the other ids that each entry represents
    in ``members``. ``key_mask`` selects which hash bits are used.
    """
    spark = docs.sparkSession
    index_dir = index_folder or unique_shared_path(spark, "hash-index")
    texts = deduplicate_by_id(docs.select(id_col, text_col), id_col, text_col).select(
        col(id_col).alias("id"), text_or_empty(text_col).cast("binary").alias("bytes")
    )
    texts = texts.withColumn("key", xxhash64("bytes").bitwiseAND(key_mask))
    key_stats = checkpoint(
        texts.groupBy("key").agg(F.max("id").alias("id"), count("*").alias("rows"))
    )
    directory = Directory().grown_for(key_stats, bucket_keys)

    with scratch_folder(spark, "hash-pages") as scratch_dir:
        pages = write_table(
            _build_page_entries(texts, key_stats.filter("rows > 1"), page_rows),
            scratch_dir,
        )
        entries = key_stats.filter("rows = 1").unionByName(
            pages.drop("ids"), allowMissingColumns=True
        )
        chains = _resolve_hash_collisions(entries, directory)
        chains.write.parquet(join_path(index_dir, "buckets"), partitionBy="bucket")
        members = pages.select("id", explode("ids").alias("member")).filter(
            "member != id"
        )
        members.write.parquet(join_path(index_dir, "members"))
    write_marker(
        spark, join_path(index_dir, "directory.json"), {"buckets": directory.buckets}
    )

    chains = spark.read.schema(chains.schema).parquet(join_path(index_dir, "buckets"))
    members = spark.read.schema(members.schema).parquet(join_path(index_dir, "members"))
    representatives = chains.select("id", "keep_id", "group_size")
    resolved_members = members.join(
        representatives.filter("group_size > 1"), "id"
    ).drop("id")
    return representatives.union(resolved_members).select(
        col("id").alias(id_col),
        "keep_id",
        "group_size",
        expr("id = keep_id").alias("kept"),
    )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Keep one row per distinct text, with all its columns, using :func:`find_exact_duplicates`."""
    docs = deduplicate_by_id(docs, id_col, text_col)
    duplicates = find_exact_duplicates(docs, id_col, text_col).filter(~col("kept"))
    return filter_by_ids(docs, id_col, duplicates.select(id_col), "anti")


def _leading_bits(key_col: str, num_bits: int) -> Column:
    return (
        shiftrightunsigned(key_col, 64 - num_bits).cast("int") if num_bits else lit(0)
    )


def _build_page_entries(
    texts: DataFrame, duplicate_keys: DataFrame, page_rows: int
) -> DataFrame:
    """Build one entry per duplicate key, page and distinct text, with the ids it represents."""
    num_pages = ceil(least(col("rows") / page_rows, sqrt("rows")))
    return (
        skew_join_counts(
            texts, duplicate_keys.select("key", num_pages.alias("count")), "key"
        )
        .groupBy("key", pmod(xxhash64("id"), col("count")).alias("page"), "bytes")
        .agg(
            F.max("id").alias("id"),
            count("*").alias("rows"),
            collect_list("id").alias("ids"),
        )
        .drop("page")
    )


def _resolve_hash_collisions(entries: DataFrame, directory: Directory) -> DataFrame:
    """Within each bucket, rank the distinct texts per key and aggregate each text across pages."""
    key_window = Window.partitionBy("bucket", "key").orderBy("bytes")
    same_text_window = key_window.rangeBetween(Window.currentRow, Window.currentRow)
    return (
        entries.withColumn("bucket", directory.bucket_of("key"))
        .repartition(len(directory.buckets), "bucket")
        .select(
            "key",
            dense_rank().over(key_window).alias("link"),
            "id",
            F.max("id").over(same_text_window).alias("keep_id"),
            F.sum("rows").over(same_text_window).alias("group_size"),
            "bucket",
        )
    )
