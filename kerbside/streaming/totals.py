"""Incrementally maintain aggregate tables from a stream of trip files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, to_date, unix_date
from pyspark.sql.streaming import StreamingQuery

from kerbside.functions.clock import truncate_to_hour, year_month
from kerbside.operators.cleaning import filter_clean_trips
from kerbside.operators.dashboard import borough_hour_metrics
from kerbside.operators.facts import FINGERPRINT_COLUMNS, with_fingerprint
from kerbside.operators.metrics import (
    SALES_MEASURES,
    aggregate_measures,
    aggregate_sales,
    with_measures,
)
from kerbside.operators.partners import month_sizes, partners_by_month
from kerbside.runtime import read_if_present, scratch_folder, write_table
from kerbside.schemas import MONTH, PICKUP
from kerbside.sources.files import join_path
from kerbside.sources.replacing import Replaceable
from kerbside.sources.tables import read_dimension_list
from kerbside.sources.warehouse import month_partitioned_writer
from kerbside.streaming.base import DRAIN, Pace, for_each_batch, read_trip_files
from kerbside.streaming.history import History

_BOROUGH_HOURS_SCHEMA = (
    "borough_id long, hour int, borough_name string,"
    " trips long, revenue double, avg_revenue double, tips double, avg_tip double"
)
_ZONE_HOURS_SCHEMA = (
    "window_start timestamp_ntz, pulocationid int, trips long, revenue double"
)


def _overwrite_month_partitions(df: DataFrame, path: str) -> None:
    """Overwrite only the month partitions that are present in ``df``."""
    month_partitioned_writer(df).option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite"
    )


def follow_borough_hours(
    spark: SparkSession, raw: str, lists_folder: str, output: str, pace: Pace = DRAIN
) -> list[StreamingQuery]:
    """Maintain the five metrics per pickup borough and hour of day in ``<output>/totals``.

    Redelivered trips are deduplicated against a ledger of fingerprints bucketed by pickup week.
    Each micro-batch reads only the weeks it contains and adds the aggregates of its new trips to
    those of earlier batches.
    """
    group_keys = ("pulocationid", "hour")
    trips = (
        with_measures(
            with_fingerprint(filter_clean_trips(read_trip_files(spark, raw, pace)))
        )
        .withColumn(MONTH, year_month(PICKUP))
        .withColumn("week", floor(unix_date(to_date(PICKUP)) / 7))
        .select(*FINGERPRINT_COLUMNS, MONTH, "week", *SALES_MEASURES, *group_keys)
    )

    def aggregate(df: DataFrame) -> DataFrame:
        return aggregate_sales(df, *group_keys)

    ledger_schema = trips.select(*FINGERPRINT_COLUMNS, MONTH, "week").schema
    ledger = History(spark, join_path(output, "ledger"), ledger_schema, col("week"))
    partial_sums = History(
        spark, join_path(output, "sums"), aggregate(trips).schema, lit(0), aggregate
    )

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_folder(spark, "entries") as temp_dir:
            incoming = write_table(batch_df.distinct(), join_path(temp_dir, "offered"))
            candidates = ledger.read(ledger.sizes(incoming), before=batch_id)
            existing = partners_by_month(
                candidates, incoming, month_sizes(incoming), col(FINGERPRINT_COLUMNS[0])
            )
            new_trips = write_table(
                incoming.join(existing, [*FINGERPRINT_COLUMNS], "anti"),
                join_path(temp_dir, "new"),
            )
            ledger.append(new_trips, batch_id)
            partial_sums.append(
                write_table(aggregate(new_trips), join_path(temp_dir, "sums")), batch_id
            )
        totals = borough_hour_metrics(
            partial_sums.read(None, before=batch_id + 1),
            read_dimension_list(spark, lists_folder, "dim_location"),
            read_dimension_list(spark, lists_folder, "dim_borough"),
        )
        with Replaceable(spark, output, "totals").replacing(keep=["totals"]):
            write_table(totals, join_path(output, "totals"))

    return for_each_batch(trips, update_totals, join_path(output, "_progress"), pace)


def read_borough_hours(spark: SparkSession, output: str) -> DataFrame:
    return read_if_present(
        spark, Replaceable(spark, output, "totals").readable(), _BOROUGH_HOURS_SCHEMA
    )


def follow_zone_hours(
    spark: SparkSession, raw: str, output: str, pace: Pace = DRAIN
) -> list[StreamingQuery]:
    """Maintain ingested trip counts and revenue per pickup zone and hourly window in ``<output>/totals``.

    Each micro-batch first appends its partial sums to a history bucketed by month. The affected
    month partitions are then rebuilt from that history, so replaying a batch is idempotent and an
    interrupted overwrite loses no data.
    """
    group_keys = ("window_start", "pulocationid", MONTH)
    trips = filter_clean_trips(read_trip_files(spark, raw, pace)).select(
        truncate_to_hour(PICKUP).alias("window_start"),
        "pulocationid",
        year_month(PICKUP).alias(MONTH),
        lit(1).cast("long").alias("trips"),
        col("total_amount").alias("revenue"),
    )

    def aggregate(df: DataFrame) -> DataFrame:
        return aggregate_measures(df, *group_keys)

    partial_sums = History(
        spark, join_path(output, "sums"), trips.schema, col(MONTH), aggregate
    )

    def upsert_totals(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_folder(spark, "sums") as temp_dir:
            months = partial_sums.append(
                write_table(aggregate(batch_df), temp_dir), batch_id
            )
        _overwrite_month_partitions(
            aggregate(partial_sums.read(months, before=batch_id + 1)),
            join_path(output, "totals"),
        )

    return for_each_batch(trips, upsert_totals, join_path(output, "_progress"), pace)


def read_zone_hours(spark: SparkSession, output: str) -> DataFrame:
    return read_if_present(spark, join_path(output, "totals"), _ZONE_HOURS_SCHEMA).drop(
        MONTH
    )
