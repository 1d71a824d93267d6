"""Queries for the individual dashboard datasets and for a full dashboard refresh."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import dashboard
from kerbside.operators.correlation import AMOUNT_COLUMNS, correlations
from kerbside.operators.facts import to_facts
from kerbside.operators.statistics import deterministic_sample
from kerbside.plans import reports
from kerbside.queries.common import (
    FACTS_CTE,
    SALES_METRICS_SQL,
    DURATION_MINUTES_SQL,
    PLACES_CTE,
    load_clean_trips,
    facts_of,
    load_location_dimensions,
    create_reporting_warehouse,
)
from kerbside.runtime import unique_shared_path
from kerbside.schemas import TRIP_COLUMNS
from kerbside.sources.tables import read_table
from kerbside.sources.warehouse import Warehouse

CORRELATION_SAMPLE_SIZE = 5000


def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-level KPIs: trip count, mean total amount and mean distance."""
    return dashboard.kpi_overview(facts_of(spark, data_dir))


KPI_OVERVIEW_SQL = f"""
WITH {FACTS_CTE}
SELECT count(*) AS total_trips, avg(total_amount) AS avg_fare, avg(trip_distance) AS avg_distance
FROM facts"""


def _by_hour_sql(agg_expr: str) -> str:
    return f"""
    WITH {FACTS_CTE}
    SELECT hour(tpep_pickup_datetime)::INT AS hour, {agg_expr} FROM facts GROUP BY 1 ORDER BY 1"""


def trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count per pickup hour."""
    return dashboard.trips_by_hour(facts_of(spark, data_dir))


TRIPS_BY_HOUR_SQL = _by_hour_sql("count(*) AS trips")


def revenue_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total revenue per pickup hour."""
    return dashboard.revenue_by_hour(facts_of(spark, data_dir))


REVENUE_BY_HOUR_SQL = _by_hour_sql("sum(total_amount) AS revenue")


def revenue_per_minute_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean revenue per trip minute for each pickup hour."""
    return dashboard.revenue_per_minute_by_hour(facts_of(spark, data_dir))


REVENUE_PER_MINUTE_SQL = _by_hour_sql(
    f"avg(total_amount / ({DURATION_MINUTES_SQL})) AS revenue_per_minute"
)


def revenue_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean revenue per trip for each day of the week."""
    return dashboard.revenue_by_weekday(facts_of(spark, data_dir))


REVENUE_BY_WEEKDAY_SQL = f"""
WITH {FACTS_CTE}
SELECT rpad(dayname(tpep_pickup_datetime), 9, ' ') AS day_name, avg(total_amount) AS avg_revenue
FROM facts GROUP BY 1"""

_FACTS_WITH_LOCATIONS_CTE = f"""{FACTS_CTE}, {PLACES_CTE},
placed AS (
    SELECT 'pickup' AS role, * FROM facts JOIN places ON location_id = pulocationid
    UNION ALL SELECT 'dropoff', * FROM facts JOIN places ON location_id = dolocationid)"""


def borough_metrics(
    spark: SparkSession,
    data_dir: str,
    role: str | None = None,
    metric: str | None = None,
) -> DataFrame:
    """Return sales metrics per pickup and dropoff borough, optionally for one role and metric."""
    location_dims = load_location_dimensions(spark, data_dir)
    return dashboard.borough_metrics(
        facts_of(spark, data_dir), *location_dims, role, metric
    )


BOROUGH_METRICS_SQL = f"""
WITH {_FACTS_WITH_LOCATIONS_CTE} SELECT role, borough_name, {SALES_METRICS_SQL} FROM placed GROUP BY ALL"""


def zone_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five sales metrics per pickup and dropoff zone, as used by the map."""
    return dashboard.zone_metrics(
        facts_of(spark, data_dir), *load_location_dimensions(spark, data_dir)
    )


ZONE_METRICS_SQL = f"""
WITH {_FACTS_WITH_LOCATIONS_CTE}
SELECT role, location_id, zone_name, borough_id, borough_name, {SALES_METRICS_SQL}
FROM placed GROUP BY ALL"""

_UNPIVOT_METRICS_SQL = """
    unnest(['trips', 'revenue', 'avg_revenue', 'tips', 'avg_tip']) AS metric,
    unnest([trips, revenue, avg_revenue, tips, avg_tip]) AS display_value"""
_COLOR_SCALE_SQL = (
    "CASE WHEN display_value > -1 THEN log10(display_value + 1) END AS color_scale"
)


def zone_map_color_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's map value and log-scaled colour for every metric, role and level."""
    return dashboard.zone_map_values(zone_metrics(spark, data_dir))


ZONE_MAP_COLOR_SCALE_SQL = f"""
WITH own AS (SELECT role, location_id, borough_name, {_UNPIVOT_METRICS_SQL} FROM ({ZONE_METRICS_SQL})),
shown AS (
    SELECT role, metric, 'zone' AS level, location_id, display_value FROM own
    UNION ALL
    SELECT role, metric, 'borough', location_id, CASE WHEN borough_name NOTNULL THEN
        coalesce(sum(display_value) OVER (PARTITION BY role, metric, borough_name), 0) END
    FROM own)
SELECT *, {_COLOR_SCALE_SQL} FROM shown"""


def borough_map_color_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return borough-level map values using true borough means instead of summed zone means."""
    return dashboard.borough_map_values(
        facts_of(spark, data_dir), *load_location_dimensions(spark, data_dir)
    )


BOROUGH_MAP_COLOR_SCALE_SQL = f"""
WITH {_FACTS_WITH_LOCATIONS_CTE},
boroughs AS (SELECT role, borough_id, {SALES_METRICS_SQL} FROM placed GROUP BY ALL),
zones AS (SELECT DISTINCT role, borough_id, location_id FROM placed)
SELECT *, {_COLOR_SCALE_SQL}
FROM (SELECT role, location_id, {_UNPIVOT_METRICS_SQL} FROM zones JOIN boroughs USING (role, borough_id))"""


def _breakdown_sql(dimension: str, key: str, label_col: str, code: str) -> str:
    return f"""
    WITH {FACTS_CTE}
    SELECT member.{label_col}, count(total_amount) AS trips,
        coalesce(sum(total_amount), 0) AS revenue, coalesce(avg(total_amount), 0) AS avg_revenue,
        coalesce(sum(tip_amount), 0) AS tips, coalesce(avg(tip_amount), 0) AS avg_tip
    FROM {dimension} member LEFT JOIN facts ON member.{key} = facts.{code} GROUP BY 1"""


def ratecode_breakdown(
    spark: SparkSession, data_dir: str, metric: str | None = None
) -> DataFrame:
    """Return all metrics, or one sorted metric, per rate code, including unused codes."""
    rate_codes = read_table(spark, data_dir, "dim_ratecode")
    return dashboard.ratecode_breakdown(facts_of(spark, data_dir), rate_codes, metric)


RATECODE_BREAKDOWN_SQL = _breakdown_sql(
    "dim_ratecode", "ratecodeid", "description", "ratecodeid"
)


def vendor_breakdown(
    spark: SparkSession, data_dir: str, metric: str | None = None
) -> DataFrame:
    """Return all metrics, or one sorted metric, per vendor, including vendors with no trips."""
    vendors = read_table(spark, data_dir, "dim_vendor")
    return dashboard.vendor_breakdown(facts_of(spark, data_dir), vendors, metric)


VENDOR_BREAKDOWN_SQL = _breakdown_sql(
    "dim_vendor", "vendorid", "vendor_name", "vendorid"
)


def payment_breakdown(
    spark: SparkSession, data_dir: str, metric: str | None = None
) -> DataFrame:
    """Return all metrics, or one sorted metric, per payment type, including unused types."""
    payments = read_table(spark, data_dir, "dim_payment")
    return dashboard.payment_breakdown(facts_of(spark, data_dir), payments, metric)


PAYMENT_BREAKDOWN_SQL = _breakdown_sql(
    "dim_payment", "payment_id", "payment_type", "payment_type"
)


def correlations_sql(table_expr: str, columns: dict[str, str]) -> str:
    """Build SQL for the pairwise Pearson matrix of named expressions over a table expression."""
    values = ", ".join(
        f"{{name: '{name}', v: ({sql})::DOUBLE}}" for name, sql in columns.items()
    )
    return f"""
    points AS (
        SELECT a.name AS column_a, b.name AS column_b, a.v AS x, b.v AS y
        FROM (SELECT a, unnest(vs) AS b FROM (SELECT [{values}] AS vs, unnest(vs) AS a FROM {table_expr}))
        WHERE NOT isnan(a.v) AND NOT isnan(b.v)),
    cells AS (
        SELECT column_a, unnest({list(columns)}) AS column_b
        FROM (SELECT unnest({list(columns)}) AS column_a))
    SELECT column_a, column_b, count(x) AS pairs,
        CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN
            if(bool_and(isfinite(x + y)), corr(x, y) FILTER (isfinite(x + y)), 'NaN')
        END AS correlation
    FROM cells LEFT JOIN points USING (column_a, column_b) GROUP BY ALL"""


def amount_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation matrix of passengers, distance, fare, tip and total over all facts."""
    return correlations(facts_of(spark, data_dir), AMOUNT_COLUMNS)


AMOUNT_CORRELATIONS_SQL = f"WITH {FACTS_CTE}, {correlations_sql('facts', {name: name for name in AMOUNT_COLUMNS})}"


def correlation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the amounts of 5000 facts, uniformly and reproducibly, for the correlation preview."""
    trips = load_clean_trips(spark, data_dir).select(*TRIP_COLUMNS)
    return to_facts(deterministic_sample(trips, CORRELATION_SAMPLE_SIZE)).select(
        *AMOUNT_COLUMNS
    )


def sampled_amount_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation matrix of the amount columns over :func:`correlation_sample`."""
    return correlations(correlation_sample(spark, data_dir), AMOUNT_COLUMNS)


def profit_and_fee_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean total, the mean net of taxes and fees, and the tax and fee percentage."""
    return dashboard.profit_and_fee_share(facts_of(spark, data_dir))


PROFIT_AND_FEE_SHARE_SQL = f"""
WITH {FACTS_CTE},
charged AS (
    SELECT total_amount,
        mta_tax + improvement_surcharge + congestion_surcharge + airport_fee AS fees
    FROM facts)
SELECT avg(total_amount) AS avg_total, avg(total_amount - fees) AS avg_net,
    100 - 100 * avg_net / avg_total AS fee_share_pct
FROM charged"""


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the five sales metrics by day, month, quarter and year, with a grand total."""
    return dashboard.calendar_rollup(facts_of(spark, data_dir))


CALENDAR_ROLLUP_SQL = f"""
WITH {FACTS_CTE},
dated AS (
    SELECT *, tpep_pickup_datetime AS t, year(t)::INT AS year, quarter(t)::INT AS quarter,
        month(t)::INT AS month, day(t)::INT AS day
    FROM facts)
SELECT CASE WHEN day NOTNULL THEN 'day' WHEN month NOTNULL THEN 'month'
        WHEN quarter NOTNULL THEN 'quarter' WHEN year NOTNULL THEN 'year' ELSE 'all' END AS level,
    year, quarter, month, day, {SALES_METRICS_SQL}
FROM dated GROUP BY ROLLUP (year, quarter, month, day)"""


def dashboard_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a warehouse table of additive measures by time, borough and codes."""
    warehouse = Warehouse(spark, unique_shared_path(spark, "warehouse"))
    locations = read_table(spark, data_dir, "dim_location")
    return reports.write_summary(warehouse, facts_of(spark, data_dir), locations)


DASHBOARD_SUMMARY_SQL = f"""
WITH {FACTS_CTE}
SELECT hour(tpep_pickup_datetime)::INT AS hour, (isodow(tpep_pickup_datetime) - 1)::INT AS weekday,
    origin.borough_id AS pickup_borough_id, goal.borough_id AS dropoff_borough_id,
    vendorid, ratecodeid, payment_type, count(*) AS trips, sum(total_amount) AS revenue,
    sum(trip_distance) AS miles, coalesce(sum(tip_amount), 0) AS tips,
    count(tip_amount) AS known_tips
FROM facts
LEFT JOIN dim_location origin ON origin.location_id = pulocationid
LEFT JOIN dim_location goal ON goal.location_id = dolocationid
GROUP BY ALL"""


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all thirteen dashboard datasets from one warehouse and return their row counts."""
    warehouse = create_reporting_warehouse(spark, data_dir)
    return reports.refresh_dashboard(
        spark, warehouse, unique_shared_path(spark, "dashboard")
    )


DASHBOARD_DATASETS = {
    "kpi_overview": ("overview", KPI_OVERVIEW_SQL),
    "trips_by_hour": ("time", TRIPS_BY_HOUR_SQL),
    "revenue_by_hour": ("time", REVENUE_BY_HOUR_SQL),
    "revenue_per_minute_by_hour": ("time", REVENUE_PER_MINUTE_SQL),
    "revenue_by_weekday": ("time", REVENUE_BY_WEEKDAY_SQL),
    "borough_metrics": ("geography", BOROUGH_METRICS_SQL),
    "zone_metrics": ("geography", ZONE_METRICS_SQL),
    "zone_map_color_scale": ("geography", ZONE_MAP_COLOR_SCALE_SQL),
    "ratecode_breakdown": ("dimensions", RATECODE_BREAKDOWN_SQL),
    "vendor_breakdown": ("dimensions", VENDOR_BREAKDOWN_SQL),
    "payment_breakdown": ("dimensions", PAYMENT_BREAKDOWN_SQL),
    "amount_correlations": ("statistics", AMOUNT_CORRELATIONS_SQL),
    "profit_and_fee_share": ("statistics", PROFIT_AND_FEE_SHARE_SQL),
}

DASHBOARD_SIZES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS dataset, '{page}' AS page, (SELECT count(*) FROM ({sql})) AS row_count,
        (WITH {FACTS_CTE} SELECT count(*) FROM facts) AS fact_rows"""
    for name, (page, sql) in DASHBOARD_DATASETS.items()
)
