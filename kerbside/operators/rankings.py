"""Rankings of zones, boroughs and codes for the exploratory report.

``facts`` may be the fact table or a summary of it. The facts are first aggregated to one row per
id, so the joins and unpartitioned windows process at most one row per zone.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, rank, row_number

from kerbside.operators.dimensions import zones_with_boroughs
from kerbside.operators.metrics import metric, aggregate_measures


def _aggregate_by_pickup_zone(facts: DataFrame, zones: DataFrame) -> DataFrame:
    per_zone = aggregate_measures(facts, "pulocationid")
    return per_zone.join(zones, col("pulocationid") == col("location_id"))


def top_zones_by_revenue(
    facts: DataFrame, locations: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return the top pickup zone names by revenue rounded to the cent, breaking ties by name."""
    sort_order = [F.round("revenue", 2).desc(), asc_nulls_last("zone_name")]
    return (
        _aggregate_by_pickup_zone(facts, locations)
        .groupBy("zone_name")
        .agg(metric("revenue"))
        .orderBy(*sort_order)
        .limit(top_n)
        .withColumn("position", row_number().over(Window.orderBy(*sort_order)))
    )


def borough_means(
    facts: DataFrame, locations: DataFrame, boroughs: DataFrame
) -> DataFrame:
    """Compute the mean price and tip per pickup borough and rank by each, with nulls first."""

    def rank_by(column: str) -> Column:
        return rank().over(Window.orderBy(F.round(column, 6).desc_nulls_first()))

    return (
        _aggregate_by_pickup_zone(facts, zones_with_boroughs(locations, boroughs))
        .groupBy("borough_name")
        .agg(metric("avg_revenue").alias("avg_total"), metric("avg_tip"))
        .withColumns(
            {"total_rank": rank_by("avg_total"), "tip_rank": rank_by("avg_tip")}
        )
    )


def payment_trips_and_tips(facts: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the trip count and mean tip per payment label in use, by descending trip count."""
    return (
        aggregate_measures(facts, col("payment_type").alias("payment_id"))
        .join(payments, "payment_id")
        .groupBy("payment_type")
        .agg(metric("trips"), metric("avg_tip"))
        .orderBy(desc("trips"), "payment_type")
    )


def trips_by_ratecode(facts: DataFrame, rate_codes: DataFrame) -> DataFrame:
    """Return the trip count per known rate code in use, in descending order."""
    return (
        rate_codes.join(aggregate_measures(facts, "ratecodeid"), "ratecodeid")
        .select("ratecodeid", "trips")
        .orderBy(desc("trips"), "ratecodeid")
    )
