"""Reconciliation of warehouse revenue against the amounts actually paid.

Cleaning drops a refund but keeps the charge it reverses, and loading keeps both versions of a trip
whose tip was corrected. These reports find such rides with an aggregation instead of a self-join,
so they need a single shuffle of a few columns, regardless of how many records a ride has.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from kerbside.functions.numbers import is_finite, sum_or_zero
from kerbside.operators.cleaning import is_clean
from kerbside.schemas import DROPOFF, PICKUP, SOURCE_FILE

# Natural key of a ride: the columns that stay the same when a meter resends it with new amounts.
RIDE_KEY = (
    PICKUP,
    DROPOFF,
    "vendorid",
    "pulocationid",
    "dolocationid",
    "trip_distance",
)

TOTAL_AMOUNT_COMPONENTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)
_AMOUNT_TOLERANCE = 0.005


def find_refunded_rides(raw_trips: DataFrame) -> DataFrame:
    """Count charges and refunds for clean rides that also appear with a negated total."""
    is_refund = col("total_amount") < 0
    return (
        raw_trips.filter(is_clean() | is_refund)
        .groupBy(*RIDE_KEY, F.abs("total_amount").alias("amount"))
        .agg(
            count_if(~is_refund).alias("charges"), count_if(is_refund).alias("refunds")
        )
        .filter("charges > 0 AND refunds > 0")
    )


def find_tip_corrections(clean_trips: DataFrame) -> DataFrame:
    """Return rides that have multiple records with the same fare but different tips."""
    return (
        clean_trips.groupBy(*RIDE_KEY, "fare_amount")
        .agg(
            count("*").alias("deliveries"),
            F.min("tip_amount").alias("lowest_tip"),
            F.max("tip_amount").alias("highest_tip"),
        )
        .filter("lowest_tip < highest_tip")
    )


def reconcile_totals(clean_trips: DataFrame) -> DataFrame:
    """Count totals that match or differ from the sum of their components, per file and vendor.

    A trip with a null or non-finite amount counts as ``unchecked``. ``unexplained`` is the net
    amount by which the mismatched totals exceed their components.
    """
    discrepancy = expr(f"total_amount - ({' + '.join(TOTAL_AMOUNT_COMPONENTS)})")
    is_checked = is_finite(discrepancy).eqNullSafe(True)
    is_mismatch = is_checked & (F.abs(discrepancy) >= _AMOUNT_TOLERANCE)
    return clean_trips.groupBy(SOURCE_FILE, "vendorid").agg(
        count_if(is_checked & ~is_mismatch).alias("matching"),
        count_if(is_mismatch).alias("differing"),
        count_if(~is_checked).alias("unchecked"),
        sum_or_zero(when(is_mismatch, discrepancy)).alias("unexplained"),
    )
