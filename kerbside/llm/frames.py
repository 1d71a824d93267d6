"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    floor,
    lit,
    log2,
    max_by,
    shiftrightunsigned,
    split,
    struct,
    to_json,
    transform,
    xxhash64,
)

from kerbside.functions.frames import with_column_evaluated_once
from kerbside.runtime import checkpoint

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_BROADCAST_ROWS = 250_000

_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with existing columns."""
    return f"_{uuid.uuid4().hex}"


def text_or_empty(text_col: str) -> Column:
    return coalesce(col(text_col), lit(""))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), lambda bound: func(bound))[0]


def array_literal(values: Iterable[int]) -> Column:
    """Build a large integer array from a single literal instead of one expression per element."""
    return split(lit(",".join(map(str, values))), ",").cast("array<int>")


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Expand an expensive struct into columns, replacing existing columns with the same names."""
    temp_col = temp_column_name()
    struct_df = with_column_evaluated_once(df, temp_col, struct_expr)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def deterministic_uniform(id_col: str, seed: int | str) -> Column:
    """Hash the id and seed to a uniform value in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), col(id_col)), 11) / float(2**53)


def sample_by_id(df: DataFrame, id_col: str, max_ids: int) -> DataFrame:
    """Return the rows for a uniform, deterministic sample of at most ``max_ids`` ids."""
    draw = deterministic_uniform(id_col, "sample")
    row_count = df.count()
    if row_count <= max_ids:
        return df
    candidates = df.select(draw.alias("draw")).filter(
        col("draw") < 2 * max_ids / row_count
    )
    (cutoff,) = candidates.orderBy("draw").limit(max_ids).agg(F.max("draw")).first()
    return df.filter(draw <= lit(cutoff))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if its row count is small enough."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def filter_by_ids(docs: DataFrame, id_col: str, ids: DataFrame, how: str) -> DataFrame:
    """Filter ``docs`` with a ``semi`` or ``anti`` join against a single-column DataFrame of ids."""
    key_col = temp_column_name()
    join_keys = broadcast_if_small(checkpoint(ids.toDF(key_col)))
    return docs.join(join_keys, col(id_col) == col(key_col), how)


def deduplicate_by_id(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return one row per id.

    Rows with a null id identify no document and are dropped. For duplicate ids, the row whose text
    sorts last is kept. The check for duplicates shuffles only the ids.
    """
    valid_docs = docs.filter(col(id_col).isNotNull())
    dup_ids = (
        valid_docs.groupBy(col(id_col).alias("id"))
        .count()
        .filter("count > 1")
        .select("id")
    )
    if dup_ids.isEmpty():
        return valid_docs
    row = struct("*")
    deduplicated = (
        filter_by_ids(valid_docs, id_col, dup_ids, "semi")
        .select(col(id_col).alias("id"), col(text_col).alias("text"), row.alias("row"))
        .groupBy("id")
        .agg(max_by("row", struct("text", to_json("row"))).alias("row"))
    )
    return filter_by_ids(valid_docs, id_col, dup_ids, "anti").union(
        deduplicated.select("row.*")
    )


def filter_most_frequent(counts: DataFrame, max_rows: int) -> DataFrame:
    """Filter a materialized DataFrame by a ``count`` cutoff that keeps at most ``max_rows`` rows.

    The cutoff comes from a histogram of a few hundred buckets, which avoids a global sort.
    """
    bucket = floor(8 * log2("count"))
    for bucket_id, n_rows in sorted(
        counts.groupBy(bucket).agg(count("*")).collect(), reverse=True
    ):
        max_rows -= n_rows
        if max_rows < 0:
            return counts.filter(bucket > bucket_id)
    return counts


def skew_join_counts(
    df: DataFrame, counts: DataFrame, on: str | list[str]
) -> DataFrame:
    """Join ``df`` to a narrow, materialized DataFrame of per-key aggregates, including ``count``.

    If there are too many keys to broadcast, only the most frequent are broadcast. The remaining
    rows use a shuffle join, so hot keys do not cause partition skew.
    """
    if counts.count() <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(counts), on)
    hot_keys = broadcast(filter_most_frequent(counts, MAX_BROADCAST_ROWS))
    return df.join(hot_keys, on).union(df.join(hot_keys, on, "anti").join(counts, on))


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each query. Use for steps that materialize their results.

    Otherwise the files accumulate on executor disks until garbage collection happens to run.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, previous_value)
