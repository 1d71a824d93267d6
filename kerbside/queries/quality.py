"""Data quality queries for source trips: profiling, reconciliation and constraint checks."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import constraints, facts, profiling, reconciliation
from kerbside.queries.common import (
    CLEAN_CTE,
    FACTS_CTE,
    IS_CLEAN_SQL,
    TIMES_CTE,
    TRIP_COLUMNS_SQL,
    load_clean_trips,
    load_raw_trips,
)
from kerbside.schemas import TRIP_COLUMNS
from kerbside.sources.tables import read_dimension_lists


def monthly_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's rows before and after cleaning, and those dated outside its month."""
    return profiling.audit_source_files(load_raw_trips(spark, data_dir))


MONTHLY_FILE_AUDIT_SQL = rf"""
WITH dated AS (
    SELECT *, strftime(tpep_pickup_datetime, '%Y-%m') AS month,
        if(regexp_full_match(source_file, 'tripdata_\d{{4}}-(0[1-9]|1[0-2])\.parquet'),
            source_file[10:16], NULL) AS own
    FROM raw_trips)
SELECT source_file, count(*) AS raw_rows, count(*) FILTER ({IS_CLEAN_SQL}) AS clean_rows,
    if(own NOTNULL, count(*) FILTER (month < own), NULL) AS earlier_rows,
    if(own NOTNULL, count(*) FILTER (month = own), NULL) AS in_month_rows,
    if(own NOTNULL, count(*) FILTER (month > own), NULL) AS later_rows,
    count(*) FILTER (month IS NULL) AS undated_rows,
    min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM dated GROUP BY source_file, own"""


def repeated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate clean trips within or across source files."""
    return facts.find_duplicate_trips(load_clean_trips(spark, data_dir))


REPEATED_TRIPS_SQL = f"""
WITH {CLEAN_CTE}
SELECT {TRIP_COLUMNS_SQL}, count(*) AS copies, count(DISTINCT source_file) AS files,
    min(source_file) AS first_file, max(source_file) AS last_file
FROM clean GROUP BY ALL HAVING count(*) > 1"""


def refunded_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean trips that have a matching refund record but still count towards revenue."""
    return reconciliation.find_refunded_rides(load_raw_trips(spark, data_dir))


_RIDE_KEY_SQL = ", ".join(reconciliation.RIDE_KEY)

REFUNDED_TRIPS_SQL = f"""
WITH {CLEAN_CTE},
charged AS (SELECT {_RIDE_KEY_SQL}, total_amount AS amount, count(*) AS charges FROM clean GROUP BY ALL),
negated AS (
    SELECT {_RIDE_KEY_SQL}, -total_amount AS amount, count(*) AS refunds
    FROM raw_trips WHERE total_amount < 0 GROUP BY ALL)
SELECT * FROM charged NATURAL JOIN negated"""


def corrected_tip_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean trips redelivered with a different tip, which are not deduplicated on load."""
    return reconciliation.find_tip_corrections(load_clean_trips(spark, data_dir))


CORRECTED_TIP_TRIPS_SQL = f"""
WITH {CLEAN_CTE}
SELECT {_RIDE_KEY_SQL}, fare_amount, count(*) AS deliveries,
    min(tip_amount) AS lowest_tip, max(tip_amount) AS highest_tip
FROM clean GROUP BY ALL HAVING count(DISTINCT tip_amount) > 1"""


def total_amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile clean trip totals against the sum of their components, per file and vendor."""
    return reconciliation.reconcile_totals(load_clean_trips(spark, data_dir))


RECONCILED_TOTALS_SQL = f"""
WITH {CLEAN_CTE},
gaps AS (
    SELECT source_file, vendorid,
        total_amount - (fare_amount + extra + mta_tax + tip_amount + tolls_amount
            + improvement_surcharge + congestion_surcharge + airport_fee) AS gap,
        if(isfinite(gap), abs(gap) >= 0.005, NULL) AS differs
    FROM clean)
SELECT source_file, vendorid, count(*) FILTER (NOT differs) AS matching,
    count(*) FILTER (differs) AS differing, count(*) FILTER (differs IS NULL) AS unchecked,
    coalesce(sum(gap) FILTER (differs), 0) AS unexplained
FROM gaps GROUP BY ALL"""


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the raw input for each warehouse table has unique, non-null primary keys."""
    raw_trips = load_raw_trips(spark, data_dir)
    input_tables = {
        "fact_trips": raw_trips,
        "dim_time": facts.explode_trip_times(raw_trips),
    }
    return constraints.check_primary_keys(
        input_tables | read_dimension_lists(spark, data_dir)
    )


PRIMARY_KEY_CHECK_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, coalesce(sum(n), 0)::BIGINT AS offered_rows,
        coalesce(sum(n) FILTER (k IS NULL), 0)::BIGINT AS null_keys, count(k) AS distinct_keys,
        count(k) FILTER (n > 1) AS repeated_keys, null_keys + repeated_keys = 0 AS passed
    FROM (SELECT k, count(*) AS n FROM (SELECT {key} AS k FROM {source}) GROUP BY k)"""
    for table, key, source in (
        ("fact_trips", f"struct_pack({TRIP_COLUMNS_SQL})", "raw_trips"),
        (
            "dim_time",
            "unnest([tpep_pickup_datetime, tpep_dropoff_datetime])",
            "raw_trips",
        ),
        ("dim_borough", "borough_id", "dim_borough"),
        ("dim_location", "location_id", "dim_location"),
        ("dim_payment", "payment_id", "dim_payment"),
        ("dim_ratecode", "ratecodeid", "dim_ratecode"),
        ("dim_vendor", "vendorid", "dim_vendor"),
    )
)


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows that would violate each of the warehouse's eight foreign keys."""
    input_tables = {
        "fact_trips": load_raw_trips(spark, data_dir),
        "dim_time": facts.explode_trip_times(load_clean_trips(spark, data_dir)),
        **read_dimension_lists(spark, data_dir),
    }
    return constraints.check_foreign_keys(input_tables).drop("table_name")


FOREIGN_KEY_ORPHANS_SQL = f"WITH {FACTS_CTE}, {TIMES_CTE}" + " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, count(*) AS checked_rows,
        count(*) - count(c.{column}) AS null_rows,
        count(c.{column}) FILTER (p.{key} IS NULL) AS orphan_rows,
        count(DISTINCT c.{column}) FILTER (p.{key} IS NULL) AS orphan_values
    FROM {child} c LEFT JOIN {parent} p ON c.{column} = p.{key}"""
    for child, column, parent, key in (
        ("dim_location", "borough_id", "dim_borough", "borough_id"),
        ("raw_trips", "payment_type", "dim_payment", "payment_id"),
        ("raw_trips", "ratecodeid", "dim_ratecode", "ratecodeid"),
        ("raw_trips", "vendorid", "dim_vendor", "vendorid"),
        ("raw_trips", "pulocationid", "dim_location", "location_id"),
        ("raw_trips", "dolocationid", "dim_location", "location_id"),
        ("raw_trips", "tpep_pickup_datetime", "times", "full_datetime"),
        ("raw_trips", "tpep_dropoff_datetime", "times", "full_datetime"),
    )
)


def text_length_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw string values that exceed the warehouse's declared column widths."""
    input_tables = {
        "fact_trips": load_raw_trips(spark, data_dir),
        **read_dimension_lists(spark, data_dir),
    }
    return constraints.check_text_widths(input_tables).replace(
        "fact_trips", "raw_trips", "table_name"
    )


TEXT_LENGTH_CHECK_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {width} AS max_allowed,
        count({column}) AS filled_rows, count(*) FILTER (length({column}) > {width}) AS too_long,
        max(length({column}))::INT AS longest
    FROM {table}"""
    for table, column, width in (
        ("raw_trips", "store_and_fwd_flag", 1),
        ("dim_borough", "borough_name", 100),
        ("dim_location", "zone_name", 100),
        ("dim_location", "service_zone", 50),
        ("dim_payment", "payment_type", 50),
        ("dim_ratecode", "description", 100),
        ("dim_vendor", "vendor_name", 50),
    )
)


def non_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null values in each clean trip column, by vendor and by rate code."""
    return profiling.profile_completeness(load_clean_trips(spark, data_dir))


NON_NULL_COUNTS_SQL = f"""
WITH {CLEAN_CTE},
groups(group_column, group_value) AS (
    SELECT 'vendorid', unnest([1, 2, 6, 7])
    UNION ALL SELECT 'ratecodeid', unnest([1, 2, 3, 4, 5, 6, 99])),
members AS (
    SELECT * FROM groups
    LEFT JOIN clean ON group_value = if(group_column = 'vendorid', vendorid, ratecodeid))
""" + " UNION ALL ".join(
    f"""
    SELECT group_column, group_value, '{column}' AS column_name,
        count(source_file) AS trips, count({column}) AS non_null
    FROM members GROUP BY ALL""" for column in TRIP_COLUMNS
)


def approx_warehouse_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheaply estimate fact and time dimension row counts, per source file and overall."""
    return profiling.estimate_warehouse_sizes(load_clean_trips(spark, data_dir))
