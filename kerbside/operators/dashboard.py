"""Aggregations for the dashboard pages.

``facts`` may be the fact table or a summary of it (see :mod:`kerbside.operators.metrics`).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    desc,
    expr,
    get,
    grouping_id,
    lit,
    log10,
    try_divide,
    when,
)

from kerbside.functions.clock import weekday_name
from kerbside.functions.frames import (
    create_local_dataframe,
    explode_structs,
    build_struct,
)
from kerbside.functions.numbers import sum_or_zero
from kerbside.operators.dimensions import (
    LOCATION_KEY_BY_ROLE,
    with_dimension_attributes,
    zones_with_boroughs,
)
from kerbside.operators.metrics import (
    METRICS,
    SALES_MEASURES,
    resolve_choices,
    metric,
    metric_columns,
    aggregate_measures,
    with_measures,
)
from kerbside.schemas import PICKUP

_CALENDAR_COLUMNS = ("year", "quarter", "month", "day")
_ZONE_COLUMNS = ("location_id", "zone_name", "borough_id", "borough_name")


def _mean_from_totals(measure: str, count_column: str = "trips") -> Column:
    return try_divide(F.sum(measure), F.sum(count_column))


def color_scale(value: Column) -> Column:
    """Convert a value to the map's logarithmic colour scale; null for values at or below -1."""
    return log10(value + 1)


def kpi_overview(facts: DataFrame) -> DataFrame:
    """Return one row with the trip count, mean price and mean distance."""
    return with_measures(facts).agg(
        sum_or_zero("trips").alias("total_trips"),
        _mean_from_totals("revenue").alias("avg_fare"),
        _mean_from_totals("miles").alias("avg_distance"),
    )


def _aggregate_by_hour(facts: DataFrame, agg_expr: Column) -> DataFrame:
    return with_measures(facts).groupBy("hour").agg(agg_expr).orderBy("hour")


def trips_by_hour(facts: DataFrame) -> DataFrame:
    return _aggregate_by_hour(facts, metric("trips"))


def revenue_by_hour(facts: DataFrame) -> DataFrame:
    return _aggregate_by_hour(facts, metric("revenue"))


def revenue_per_minute_by_hour(facts: DataFrame) -> DataFrame:
    """Average per-trip revenue per minute by hour (not total revenue over total minutes)."""
    return _aggregate_by_hour(
        facts, _mean_from_totals("minute_rates").alias("revenue_per_minute")
    )


def revenue_by_weekday(facts: DataFrame) -> DataFrame:
    """Return the mean revenue per trip for each day of the week."""
    means = with_measures(facts).groupBy("weekday").agg(metric("avg_revenue"))
    return means.select(weekday_name("weekday").alias("day_name"), "avg_revenue")


def _aggregate_by_zone(
    facts: DataFrame, locations: DataFrame, boroughs: DataFrame, role: str | None
) -> DataFrame:
    """Aggregate measures by role and zone, then join the zone and borough attributes."""
    role_zones = explode_structs(
        build_struct(role=name, zone_id=col(LOCATION_KEY_BY_ROLE[name]))
        for name in resolve_choices("role", role, LOCATION_KEY_BY_ROLE)
    )
    per_zone = aggregate_measures(facts.select("*", role_zones), "role", "zone_id")
    zones = zones_with_boroughs(locations, boroughs)
    return per_zone.join(zones, col("zone_id") == col("location_id"))


def borough_metrics(
    facts: DataFrame,
    locations: DataFrame,
    boroughs: DataFrame,
    role: str | None = None,
    only: str | None = None,
) -> DataFrame:
    """Compute metrics by role and borough name, sorted by descending trip count within each role.

    ``only`` selects a single metric. The trip count is always included.
    """
    metric_names = dict.fromkeys(["trips", *resolve_choices("metric", only, METRICS)])
    return (
        _aggregate_by_zone(facts, locations, boroughs, role)
        .groupBy("role", "borough_name")
        .agg(*map(metric, metric_names))
        .orderBy(desc("role"), desc("trips"), "borough_name")
    )


def zone_metrics(
    facts: DataFrame,
    locations: DataFrame,
    boroughs: DataFrame,
    role: str | None = None,
    only: str | None = None,
) -> DataFrame:
    """Compute metrics by role and zone. Zones with the same name are not merged."""
    per_zone = _aggregate_by_zone(facts, locations, boroughs, role)
    return per_zone.groupBy("role", *_ZONE_COLUMNS).agg(*metric_columns(only))


def borough_hour_metrics(
    facts: DataFrame, locations: DataFrame, boroughs: DataFrame
) -> DataFrame:
    """Compute metrics by pickup borough and hour of the day."""
    return (
        aggregate_measures(facts, col("pulocationid").alias("location_id"), "hour")
        .join(zones_with_boroughs(locations, boroughs), "location_id")
        .groupBy("borough_id", "hour", "borough_name")
        .agg(*metric_columns())
    )


def zone_map_values(per_zone: DataFrame) -> DataFrame:
    """Unpivot :func:`zone_metrics` output into a value and colour per zone, metric and level.

    At borough level, each zone shows the sum over its borough's zones, even for mean metrics.
    Use :func:`borough_map_values` for true borough means.
    """
    metric_values = per_zone.unpivot(
        ["role", "location_id", "borough_name"], list(METRICS), "metric", "value"
    )
    borough_sum = F.sum("value").over(
        Window.partitionBy("role", "metric", "borough_name")
    )
    borough_value = when(
        col("borough_name").isNotNull(), coalesce(borough_sum, lit(0.0))
    )
    levels = explode_structs(
        [
            build_struct(level="zone", display_value=col("value")),
            build_struct(level="borough", display_value=col("borough_value")),
        ]
    )
    return (
        metric_values.withColumn("borough_value", borough_value)
        .select("role", "metric", "location_id", levels)
        .select("role", "metric", "level", "location_id", "display_value")
        .withColumn("color_scale", color_scale(col("display_value")))
    )


def borough_map_values(
    facts: DataFrame, locations: DataFrame, boroughs: DataFrame
) -> DataFrame:
    """Return borough-level metrics for each zone, with means weighted by trip count."""
    borough_window = Window.partitionBy("role", "borough_id")
    borough_totals = _aggregate_by_zone(facts, locations, boroughs, None).withColumns(
        {name: F.sum(name).over(borough_window) for name in SALES_MEASURES}
    )
    return (
        borough_totals.groupBy("role", "location_id")
        .agg(*metric_columns())
        .unpivot(["role", "location_id"], list(METRICS), "metric", "display_value")
        .withColumn("color_scale", color_scale(col("display_value")))
    )


def _aggregate_by_dimension(
    facts: DataFrame,
    fact_key: str,
    dimension: DataFrame,
    dim_key: str,
    label: str,
    only: str | None,
) -> DataFrame:
    """Compute metrics per dimension label, sorted descending. Members without trips get zero."""
    metric_names = resolve_choices("metric", only, METRICS)
    per_member = aggregate_measures(facts, col(fact_key).alias("member"))
    return (
        dimension.join(per_member, col(dim_key) == col("member"), "left")
        .groupBy(label)
        .agg(*(coalesce(metric(name), lit(0)).alias(name) for name in metric_names))
        .orderBy(desc(metric_names[0]), label)
    )


def ratecode_breakdown(
    facts: DataFrame, codes: DataFrame, only: str | None = None
) -> DataFrame:
    """Compute metrics per rate description, including those without trips.

    ``only`` selects a single metric and sorts by it.
    """
    return _aggregate_by_dimension(
        facts, "ratecodeid", codes, "ratecodeid", "description", only
    )


def vendor_breakdown(
    facts: DataFrame, vendors: DataFrame, only: str | None = None
) -> DataFrame:
    """Compute metrics per vendor name, including those without trips.

    ``only`` selects a single metric and sorts by it.
    """
    return _aggregate_by_dimension(
        facts, "vendorid", vendors, "vendorid", "vendor_name", only
    )


def payment_breakdown(
    facts: DataFrame, payments: DataFrame, only: str | None = None
) -> DataFrame:
    """Compute metrics per payment label, including those without trips.

    ``only`` selects a single metric and sorts by it.
    """
    return _aggregate_by_dimension(
        facts, "payment_type", payments, "payment_id", "payment_type", only
    )


def profit_and_fee_share(facts: DataFrame) -> DataFrame:
    """Return the mean price, the mean amount net of taxes and fees, and the fee percentage.

    The net mean only includes trips whose taxes and fees are all non-null.
    """
    means = with_measures(facts).agg(
        _mean_from_totals("revenue").alias("avg_total"),
        _mean_from_totals("net", "known_net").alias("avg_net"),
    )
    return means.withColumn(
        "fee_share_pct", expr("100 - try_divide(100 * avg_net, avg_total)")
    )


def calendar_rollup(facts: DataFrame) -> DataFrame:
    """Roll up metrics by pickup day, month, quarter and year, with a grand total.

    Requires the fact table rather than a summary. The rollup expands each input row into five,
    so the facts are pre-aggregated by day.
    """
    daily = aggregate_measures(facts, col(PICKUP).cast("date").alias("date"))
    # A rollup over empty input has no grand total, so add a placeholder row to guarantee one.
    placeholder = create_local_dataframe(facts.sparkSession, [(0,)], "trips long")
    levels = lit([*reversed(_CALENDAR_COLUMNS), "all"])
    return (
        daily.unionByName(placeholder, allowMissingColumns=True)
        .withColumns({field: expr(f"{field}(date)") for field in _CALENDAR_COLUMNS})
        .rollup(*_CALENDAR_COLUMNS)
        .agg(get(levels, bit_count(grouping_id())).alias("level"), *metric_columns())
        .select("level", *_CALENDAR_COLUMNS, *METRICS)
        .filter("trips > 0 OR level = 'all'")
    )


def build_summary_table(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Sum measures by hour, weekday, pickup and dropoff borough, vendor, rate and payment type."""
    for role, column in LOCATION_KEY_BY_ROLE.items():
        borough_aliases = {f"{role}_borough_id": "borough_id"}
        facts = with_dimension_attributes(
            facts, column, locations, "location_id", **borough_aliases
        )
    keys = ["hour", "weekday", "pickup_borough_id", "dropoff_borough_id"]
    keys += ["vendorid", "ratecodeid", "payment_type"]
    return aggregate_measures(facts, *keys).selectExpr(
        *keys, "trips", "revenue", "miles", "coalesce(tips, 0) AS tips", "known_tips"
    )
