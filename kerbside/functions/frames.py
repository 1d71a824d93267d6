"""Helpers for building and reshaping DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    explode_outer,
    inline,
    lit,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, via Arrow to keep Python tasks out of its plan."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def build_struct(**fields: Column | str | int | None) -> Column:
    """Build a struct from named fields, treating plain Python values as literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Return a generator expression that emits one row per struct and one column per field."""
    return inline(array(*structs))


def partition_salt(num_buckets: int = 128) -> Column:
    """Return a salt for merging a hot key's sketches in two stages instead of in a single task.

    The salt is constant within a partition, so it does not increase the number of sketches.
    """
    return (spark_partition_id() % num_buckets).alias("salt")


def with_column_evaluated_once(
    df: DataFrame, output_col: str, expr: Column
) -> DataFrame:
    """Add a column that is evaluated exactly once per row.

    Catalyst pushes a filter through a projection by inlining the projected expression at every
    reference in the filter, which could parse the same JSON string dozens of times. Wrapping the
    expression in a generator blocks this predicate pushdown.
    """
    return df.withColumn(output_col, explode_outer(array(expr)))
