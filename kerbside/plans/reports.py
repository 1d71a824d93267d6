"""Jobs that read the warehouse: the dashboard, exploratory report, map layer and ad hoc SQL."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbside.functions.frames import create_local_dataframe
from kerbside.operators import dashboard, flows, rankings, statistics
from kerbside.operators.correlation import AMOUNT_COLUMNS, correlations
from kerbside.operators.metrics import (
    resolve_choices,
    aggregate_measures,
    aggregate_sales,
)
from kerbside.plans.findings import report_rows
from kerbside.runtime import checkpoint, run_concurrently, scratch_folder, write_table
from kerbside.schemas import FIXED_DIMENSIONS
from kerbside.sources import numbered_trips
from kerbside.sources.datasets import publish_datasets, write_datasets
from kerbside.sources.files import require_no_input_overlap
from kerbside.sources.warehouse import Warehouse
from kerbside.sources.zone_shapes import read_features, usable_zones, write_features

log = logging.getLogger(__name__)

_REPORTED_TABLES = ("fact_trips", *FIXED_DIMENSIONS)


def _publish(
    spark: SparkSession, datasets: Mapping[str, DataFrame], output: str
) -> dict[str, int]:
    """Overwrite the datasets in the output folder and return the row count of each."""
    published = publish_datasets(spark, datasets, output)
    return dict(
        zip(
            published,
            run_concurrently(spark, lambda name: published[name].count(), published),
        )
    )


def refresh_dashboard(spark: SparkSession, warehouse: str, output: str) -> DataFrame:
    """Write the thirteen dashboard datasets from a single warehouse snapshot.

    The fact table is scanned four times, reading a few columns each time: three scans build the
    small aggregates that feed twelve of the datasets, and one computes the correlations.
    """
    tables = Warehouse(spark, warehouse).snapshot(_REPORTED_TABLES)
    facts = tables["fact_trips"]
    location_dims = (tables["dim_location"], tables["dim_borough"])
    aggregates = {
        "by_time": aggregate_measures(facts, "hour", "weekday"),
        "by_route": aggregate_sales(facts, *flows.ZONE_PAIR),
        "by_code": aggregate_sales(facts, "vendorid", "ratecodeid", "payment_type"),
        "correlations": correlations(facts, AMOUNT_COLUMNS),
    }
    with scratch_folder(spark, "dashboard") as folder:
        by_time, by_route, by_code, corr_matrix = write_datasets(
            spark, aggregates, folder
        ).values()
        zone_metrics = dashboard.zone_metrics(by_route, *location_dims)
        pages = {
            "overview": {"kpi_overview": dashboard.kpi_overview(by_time)},
            "time": {
                "trips_by_hour": dashboard.trips_by_hour(by_time),
                "revenue_by_hour": dashboard.revenue_by_hour(by_time),
                "revenue_per_minute_by_hour": dashboard.revenue_per_minute_by_hour(
                    by_time
                ),
                "revenue_by_weekday": dashboard.revenue_by_weekday(by_time),
            },
            "geography": {
                "borough_metrics": dashboard.borough_metrics(by_route, *location_dims),
                "zone_metrics": zone_metrics,
                "zone_map_color_scale": dashboard.zone_map_values(zone_metrics),
            },
            "dimensions": {
                "ratecode_breakdown": dashboard.ratecode_breakdown(
                    by_code, tables["dim_ratecode"]
                ),
                "vendor_breakdown": dashboard.vendor_breakdown(
                    by_code, tables["dim_vendor"]
                ),
                "payment_breakdown": dashboard.payment_breakdown(
                    by_code, tables["dim_payment"]
                ),
            },
            "statistics": {
                "amount_correlations": corr_matrix,
                "profit_and_fee_share": dashboard.profit_and_fee_share(by_time),
            },
        }
        datasets = {name: df for page in pages.values() for name, df in page.items()}
        row_counts = _publish(spark, datasets, output)
    fact_count = facts.count()
    return create_local_dataframe(
        spark,
        [
            (name, page, row_counts[name], fact_count)
            for page in pages
            for name in pages[page]
        ],
        "dataset string, page string, row_count long, fact_rows long",
    )


def write_exploration_report(
    spark: SparkSession, warehouse: str, output: str
) -> DataFrame:
    """Write the nine exploratory report datasets, each computed over the full fact table."""
    tables = Warehouse(spark, warehouse).snapshot(_REPORTED_TABLES)
    facts = tables["fact_trips"]
    location_dims = (tables["dim_location"], tables["dim_borough"])
    aggregates = {
        "prices": statistics.count_values(facts),
        "by_hour": dashboard.trips_by_hour(facts),
        "by_route": aggregate_sales(facts, *flows.ZONE_PAIR),
        "by_code": aggregate_sales(facts, "ratecodeid", "payment_type"),
    }
    with scratch_folder(spark, "exploration") as folder:
        price_counts, by_hour, by_route, by_code = write_datasets(
            spark, aggregates, folder
        ).values()
        borough_flows = flows.borough_flows(by_route, *location_dims)
        payments = tables["dim_payment"]
        rate_codes = tables["dim_ratecode"]
        datasets = {
            "amount_histogram": statistics.histogram(price_counts),
            "amount_density": statistics.density_curve(price_counts),
            "trips_by_hour": by_hour,
            "top_zones_by_revenue": rankings.top_zones_by_revenue(
                by_route, tables["dim_location"]
            ),
            "borough_mean_amount_and_tip": rankings.borough_means(
                by_route, *location_dims
            ),
            "payment_trips_and_tips": rankings.payment_trips_and_tips(
                by_code, payments
            ),
            "borough_flows": borough_flows,
            "borough_flow_matrix": flows.flow_matrix(borough_flows),
            "trips_by_ratecode": rankings.trips_by_ratecode(by_code, rate_codes),
        }
        row_counts = _publish(spark, datasets, output)
    fact_count = facts.count()
    return create_local_dataframe(
        spark,
        [(name, row_count, fact_count) for name, row_count in row_counts.items()],
        "dataset string, row_count long, fact_rows long",
    )


def show_metrics(
    spark: SparkSession,
    warehouse: str,
    by: str,
    metric: str | None = None,
    role: str | None = None,
) -> DataFrame:
    """Show the dashboard's metrics by borough, zone, ratecode, vendor or payment.

    ``metric`` selects one of trips, revenue, avg_revenue, tips and avg_tip. For boroughs and zones,
    ``role`` selects pickup or dropoff.
    """
    location_breakdowns = {
        "borough": dashboard.borough_metrics,
        "zone": dashboard.zone_metrics,
    }
    code_breakdowns = {
        "ratecode": dashboard.ratecode_breakdown,
        "vendor": dashboard.vendor_breakdown,
        "payment": dashboard.payment_breakdown,
    }
    (by,) = resolve_choices("dimension", by, location_breakdowns | code_breakdowns)
    tables = Warehouse(spark, warehouse).snapshot(_REPORTED_TABLES)
    facts = tables["fact_trips"]
    if by in code_breakdowns:
        return code_breakdowns[by](facts, tables[f"dim_{by}"], metric)
    return location_breakdowns[by](
        facts, tables["dim_location"], tables["dim_borough"], role, metric
    )


def store_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Overwrite ``dashboard_summary``, used to slice metrics without scanning the fact table."""
    target = Warehouse(spark, warehouse)
    tables = target.snapshot(_REPORTED_TABLES)
    return write_summary(target, tables["fact_trips"], tables["dim_location"])


def write_summary(
    warehouse: Warehouse, facts: DataFrame, locations: DataFrame
) -> DataFrame:
    summary = dashboard.build_summary_table(facts, locations)
    return write_table(summary, warehouse.path("dashboard_summary"))


def publish_map_layer(
    spark: SparkSession, warehouse: str, zone_file: str, output: str
) -> DataFrame:
    """Write the zone geometries and their pickup metrics as GeoJSON features."""
    require_no_input_overlap(spark, output, warehouse, zone_file)
    tables = Warehouse(spark, warehouse).snapshot(_REPORTED_TABLES)
    inputs = (tables[name] for name in ("fact_trips", "dim_location", "dim_borough"))
    return write_map_layer(*inputs, read_features(spark, zone_file), output)


def write_map_layer(
    facts: DataFrame,
    locations: DataFrame,
    boroughs: DataFrame,
    features: DataFrame,
    output: str,
) -> DataFrame:
    """Write the map layer and return its rows, logging zones with pickups but no geometry."""
    pickup_metrics = dashboard.zone_metrics(facts, locations, boroughs, role="pickup")
    pickup_metrics = checkpoint(
        pickup_metrics.select(
            "location_id", "zone_name", "borough_name", "trips", "revenue"
        )
    )
    geometries = usable_zones(features).select("feature_no", "location_id", "geometry")
    layer = checkpoint(
        pickup_metrics.join(geometries, "location_id", "left")
        .select("feature_no", *pickup_metrics.columns, "geometry")
        .withColumn("color_scale", dashboard.color_scale(col("trips")))
    )
    unmatched_zones = layer.filter("feature_no IS NULL").select(
        "location_id", "zone_name", "trips"
    )
    report_rows(log, "pickups but no outline", unmatched_zones)
    matched_zones = layer.filter("feature_no IS NOT NULL")
    write_features(matched_zones, output)
    return matched_zones.drop("geometry")


def query_warehouse(spark: SparkSession, warehouse: str, sql: str) -> DataFrame:
    """Run Spark SQL on the seven warehouse tables and ``numbered_trips`` (case-insensitive)."""
    source = Warehouse(spark, warehouse)
    tables = source.snapshot(required=["fact_trips"])
    tables[numbered_trips.TABLE] = numbered_trips.NumberedTrips.of(source).read()
    for name in {*tables} - source.stored_tables(tables):
        spark.catalog.dropTempView(name)
        del tables[name]
    return run_sql(spark, tables, sql)


def run_sql(
    spark: SparkSession, tables: Mapping[str, DataFrame], sql: str
) -> DataFrame:
    """Register the tables as temporary views and run the query."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
