"""Shared query inputs, as DataFrames and as SQL common table expressions."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators.cleaning import filter_clean_trips
from kerbside.operators.facts import to_facts, to_report_facts
from kerbside.runtime import unique_shared_path, run_concurrently
from kerbside.schemas import TRIP_COLUMNS
from kerbside.sources.clean_folder import write_clean
from kerbside.sources.tables import read_dimension_lists, read_table
from kerbside.sources.warehouse import Warehouse


def load_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_trips")


def load_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_clean_trips(load_raw_trips(spark, data_dir))


def facts_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trip facts for queries that use only a few columns."""
    return to_report_facts(load_clean_trips(spark, data_dir))


def load_full_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trip facts for queries that return or write all columns."""
    return to_facts(load_clean_trips(spark, data_dir))


def load_location_dimensions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the location and borough dimension tables."""
    return read_table(spark, data_dir, "dim_location"), read_table(
        spark, data_dir, "dim_borough"
    )


def create_clean_folder(spark: SparkSession, data_dir: str) -> str:
    """Write the clean trips to a new folder and return its path."""
    folder = unique_shared_path(spark, "clean")
    write_clean(load_clean_trips(spark, data_dir), folder)
    return folder


def create_reporting_warehouse(spark: SparkSession, data_dir: str) -> str:
    """Create a warehouse with the facts and fixed dimensions; no report uses the time dimension."""
    warehouse = Warehouse(spark, unique_shared_path(spark, "warehouse"))
    tables = read_dimension_lists(spark, data_dir) | {
        "fact_trips": load_full_facts(spark, data_dir)
    }
    run_concurrently(spark, lambda name: warehouse.replace(name, tables[name]), tables)
    return warehouse.root


TRIP_COLUMNS_SQL = ", ".join(TRIP_COLUMNS)

IS_CLEAN_SQL = """
    tpep_dropoff_datetime > tpep_pickup_datetime AND passenger_count > 0 AND trip_distance > 0
    AND fare_amount > 0 AND total_amount > 0
    AND pulocationid BETWEEN 1 AND 265 AND dolocationid BETWEEN 1 AND 265
    AND vendorid IN (1, 2, 6, 7) AND (ratecodeid BETWEEN 1 AND 6 OR ratecodeid = 99)
    AND payment_type BETWEEN 0 AND 6"""

DURATION_MINUTES_SQL = (
    "(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1e6 / 60"
)

SALES_METRICS_SQL = """
    count(*) AS trips, sum(total_amount) AS revenue, avg(total_amount) AS avg_revenue,
    sum(tip_amount) AS tips, avg(tip_amount) AS avg_tip"""

CLEAN_CTE = f"clean AS (SELECT * FROM raw_trips WHERE {IS_CLEAN_SQL})"

FACTS_CTE = f"""{CLEAN_CTE},
facts AS (
    SELECT * REPLACE (
        try_cast(passenger_count AS INT) AS passenger_count,
        ratecodeid::INT AS ratecodeid, payment_type::INT AS payment_type)
    FROM (SELECT DISTINCT {TRIP_COLUMNS_SQL} FROM clean))"""

PLACES_CTE = (
    "places AS (SELECT * FROM dim_location JOIN dim_borough USING (borough_id))"
)

TIMES_CTE = """times AS (
    SELECT tpep_pickup_datetime AS full_datetime FROM facts
    UNION SELECT tpep_dropoff_datetime FROM facts)"""
