"""Clean and load trip files as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kerbside.operators.cleaning import filter_clean_trips, filter_rejected_trips
from kerbside.plans.loading import merge_trips
from kerbside.sources.files import join_path
from kerbside.sources.warehouse import Warehouse
from kerbside.streaming.base import DRAIN, Pace, for_each_batch, read_trip_files, start


def follow_and_clean(
    spark: SparkSession,
    raw: str,
    clean_folder: str,
    quarantine: str,
    progress: str,
    pace: Pace = DRAIN,
) -> list[StreamingQuery]:
    """Append valid trips to ``clean_folder`` and trips that fail validation to ``quarantine``.

    Spark's file sink commits each micro-batch exactly once. This stream owns both directories: read
    them with Spark, which honours the sink's metadata log, and do not write to them from batch jobs.
    """
    trips = read_trip_files(spark, raw, pace)

    def start_parquet_sink(name: str, df: DataFrame, path: str) -> StreamingQuery:
        writer = df.writeStream.format("parquet").option("path", path)
        return start(writer, join_path(progress, name), pace)

    return [
        start_parquet_sink("clean", filter_clean_trips(trips), clean_folder),
        start_parquet_sink("quarantine", filter_rejected_trips(trips), quarantine),
    ]


def follow_and_load(
    spark: SparkSession, raw: str, warehouse: str, progress: str, pace: Pace = DRAIN
) -> list[StreamingQuery]:
    """Merge incoming trips into the fact table and time dimension, skipping those already loaded."""
    target = Warehouse(spark, warehouse)

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        merge_trips(target, batch_df)

    return for_each_batch(
        filter_clean_trips(read_trip_files(spark, raw, pace)),
        merge_batch,
        progress,
        pace,
    )
