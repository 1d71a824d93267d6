"""Spark session tuning that keeps per-task memory bounded as trip volume grows."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Enough for over a million trips, which expand to ten times their Parquet size in a hash table or sort.
TASK_FILE_BYTES = 32 << 20
MAX_OPEN_FILES = 16

_OPEN_FILES_CONFIG_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_UNKNOWN_SIZE = 2**63 - 1


def tune_partition_sizes(trips: DataFrame) -> None:
    """Size partitions so that each task processes at most ``TASK_FILE_BYTES`` of input.

    Call this before a step that holds full trip rows in memory. It lowers the session's split size
    and raises its shuffle partition count as the input file size requires. The settings are not
    restored, because DataFrames are planned lazily.
    """
    if trips.isStreaming:
        return
    spark = trips.sparkSession
    sql_conf = spark._jsparkSession.sessionState().conf()
    num_tasks = math.ceil(_file_bytes(trips) / TASK_FILE_BYTES)
    if num_tasks > 1 and sql_conf.filesMaxPartitionBytes() > TASK_FILE_BYTES:
        spark.conf.set("spark.sql.files.maxPartitionBytes", TASK_FILE_BYTES)
    if num_tasks > int(spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set("spark.sql.shuffle.partitions", num_tasks)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers so partitioned writes skip the per-task sort.

    Spark falls back to sorting if a task writes more partitions than the open file limit allows.
    An existing non-zero session setting is left unchanged.
    """
    if int(spark.conf.get(_OPEN_FILES_CONFIG_KEY)):
        yield
        return
    spark.conf.set(_OPEN_FILES_CONFIG_KEY, MAX_OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.unset(_OPEN_FILES_CONFIG_KEY)


def _file_bytes(df: DataFrame) -> int:
    """Return the total input file size, ignoring other sources because Spark only estimates them."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    nodes = (leaves.apply(i) for i in range(leaves.size()))
    relation_nodes = (node for node in nodes if node.nodeName() == "LogicalRelation")
    sizes = (node.relation().sizeInBytes() for node in relation_nodes)
    return sum(size for size in sizes if size != _UNKNOWN_SIZE)
