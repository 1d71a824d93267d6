"""Trip ingestion queries: cleaning, quarantine and schema drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kerbside.functions.frames import union_all
from kerbside.operators.cleaning import count_rule_failures
from kerbside.operators.drift import drift_report
from kerbside.plans import cleaning
from kerbside.queries.common import CLEAN_CTE, TRIP_COLUMNS_SQL, load_raw_trips
from kerbside.runtime import unique_shared_path
from kerbside.sources.tables import read_table, table_path

TRIP_TABLES = ("raw_trips", "archive_trips")


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw trips that pass the cleaning rules to a new directory and return them."""
    raw_path = table_path(data_dir, "raw_trips")
    return cleaning.clean_files(spark, raw_path, unique_shared_path(spark, "clean"))


CLEAN_TRIPS_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"


def quarantine_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return rejected rows, each with the cleaning rules it failed."""
    raw_path = table_path(data_dir, "raw_trips")
    return cleaning.quarantine_files(
        spark, raw_path, unique_shared_path(spark, "quarantine")
    )


_RULE_CHECKS_CTE = """verdicts AS (
    SELECT *, [
        {rule: 'time_order', met: tpep_dropoff_datetime > tpep_pickup_datetime},
        {rule: 'passenger_count', met: passenger_count > 0},
        {rule: 'trip_distance', met: trip_distance > 0},
        {rule: 'fare_amount', met: fare_amount > 0},
        {rule: 'total_amount', met: total_amount > 0},
        {rule: 'pulocationid', met: pulocationid BETWEEN 1 AND 265},
        {rule: 'dolocationid', met: dolocationid BETWEEN 1 AND 265},
        {rule: 'vendorid', met: vendorid IN (1, 2, 6, 7)},
        {rule: 'ratecodeid', met: ratecodeid BETWEEN 1 AND 6 OR ratecodeid = 99},
        {rule: 'payment_type', met: payment_type BETWEEN 0 AND 6}] AS tests,
        [test.rule FOR test IN tests IF test.met IS NOT TRUE] AS faults
    FROM raw_trips)"""

REJECTED_TRIPS_SQL = f"""
WITH {_RULE_CHECKS_CTE}
SELECT {TRIP_COLUMNS_SQL}, source_file, array_to_string(faults, ',') AS failed_rules
FROM verdicts WHERE len(faults) > 0"""


def cleaning_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows failing each cleaning rule: in total, due to nulls, and on that rule only."""
    return count_rule_failures(load_raw_trips(spark, data_dir))


CLEANING_RULE_REPORT_SQL = f"""
WITH {_RULE_CHECKS_CTE},
tests AS (SELECT unnest(tests, recursive := true), len(faults) AS faults FROM verdicts),
rules AS (
    SELECT unnest(['time_order', 'passenger_count', 'trip_distance', 'fare_amount', 'total_amount',
        'pulocationid', 'dolocationid', 'vendorid', 'ratecodeid', 'payment_type']) AS rule)
SELECT rule, count(faults) FILTER (met IS NOT TRUE) AS failed,
    count(faults) FILTER (met IS NULL) AS failed_by_null,
    count(faults) FILTER (met IS NOT TRUE AND faults = 1) AS failed_alone,
    count(faults) AS rows_before, count(faults) FILTER (faults = 0) AS rows_after
FROM rules LEFT JOIN tests USING (rule) GROUP BY rule"""


def unify_drifting_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current and archived trip files as one table with the declared schema."""
    input_paths = [table_path(data_dir, name) for name in TRIP_TABLES]
    return cleaning.unify_files(
        spark, input_paths, unique_shared_path(spark, "unified")
    )


CONVERTED_ARCHIVE_CTE = """converted AS (
    SELECT * EXCLUDE (booking_fee) REPLACE (
            try_cast(vendorid AS INT) AS vendorid,
            try_cast(pulocationid AS INT) AS pulocationid,
            try_cast(dolocationid AS INT) AS dolocationid,
            if(passenger_count = floor(passenger_count), try_cast(passenger_count AS BIGINT), NULL)
                AS passenger_count,
            if(ratecodeid = floor(ratecodeid), try_cast(ratecodeid AS BIGINT), NULL) AS ratecodeid),
        NULL::DOUBLE AS airport_fee, archive_trips AS delivered
    FROM archive_trips),
losses AS (
    SELECT *, [loss.name FOR loss IN [
        {name: 'vendorid', lost: vendorid IS NULL AND delivered.vendorid NOTNULL},
        {name: 'pulocationid', lost: pulocationid IS NULL AND delivered.pulocationid NOTNULL},
        {name: 'dolocationid', lost: dolocationid IS NULL AND delivered.dolocationid NOTNULL},
        {name: 'ratecodeid', lost: ratecodeid IS NULL AND delivered.ratecodeid NOTNULL},
        {name: 'passenger_count',
            lost: passenger_count IS NULL AND delivered.passenger_count NOTNULL}
        ] IF loss.lost] AS lost
    FROM converted)"""

UNIFIED_TRIPS_SQL = f"""
WITH {CONVERTED_ARCHIVE_CTE}
SELECT {TRIP_COLUMNS_SQL}, source_file, 0 AS lost_values FROM raw_trips
UNION ALL SELECT {TRIP_COLUMNS_SQL}, source_file, len(lost)::INT FROM losses"""


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift and the number of values lost in casting, per monthly file and column."""
    return union_all(
        drift_report(read_table(spark, data_dir, name)).select(
            lit(name).alias("source_table"), "*"
        )
        for name in TRIP_TABLES
    )


SCHEMA_DRIFT_SQL = f"""
WITH {CONVERTED_ARCHIVE_CTE},
layouts AS (
    SELECT source_table, lower(column_name) AS column_name,
        CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS kind
    FROM (
        SELECT 'raw_trips' AS source_table, * FROM (DESCRIBE raw_trips)
        UNION ALL SELECT 'archive_trips', * FROM (DESCRIBE archive_trips))
    WHERE column_name <> 'source_file'),
files AS (
    SELECT 'raw_trips' AS source_table, source_file FROM raw_trips
    UNION SELECT 'archive_trips', source_file FROM archive_trips),
compared AS (
    SELECT f.source_table, source_file, column_name,
        max(kind) FILTER (l.source_table = 'raw_trips') AS declared_type,
        max(kind) FILTER (l.source_table = f.source_table) AS found_type
    FROM files f JOIN layouts l ON l.source_table IN (f.source_table, 'raw_trips') GROUP BY ALL),
lost AS (
    SELECT 'archive_trips' AS source_table, source_file, column_name, count(*) AS n
    FROM (SELECT source_file, unnest(lost) AS column_name FROM losses) GROUP BY ALL)
SELECT compared.*,
    CASE WHEN found_type IS NULL THEN 'missing' WHEN declared_type IS NULL THEN 'extra'
        WHEN found_type = declared_type THEN 'same' ELSE 'retyped' END AS status,
    coalesce(n, 0) AS lost_values
FROM compared LEFT JOIN lost USING (source_table, source_file, column_name)"""
