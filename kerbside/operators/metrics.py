"""The five dashboard metrics, and the additive measures from which they are computed.

Means cannot be rolled up, but sums and counts can. Reports therefore aggregate facts to additive
measures per id before joining labels and dividing. A *summary* is a pre-aggregated table of these
measures: any report accepts one in place of the facts, as long as its grain is fine enough.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, hour, lit, try_divide, weekday

from kerbside.errors import InvalidChoiceError
from kerbside.functions.clock import trip_minutes
from kerbside.schemas import PICKUP

METRICS = {
    "trips": "sum(trips)",
    "revenue": "sum(revenue)",
    "avg_revenue": "try_divide(sum(revenue), sum(trips))",
    "tips": "sum(tips)",
    "avg_tip": "try_divide(sum(tips), sum(known_tips))",
}

SALES_MEASURES = ("trips", "revenue", "tips", "known_tips")
MEASURES = (*SALES_MEASURES, "miles", "minute_rates", "net", "known_net")

_NET_AMOUNT_SQL = "total_amount - (mta_tax + improvement_surcharge + congestion_surcharge + airport_fee)"


def resolve_choices(
    kind: str, selected: str | None, choices: Collection[str]
) -> list[str]:
    """Return ``[selected]``, or all choices if ``selected`` is None.

    Raises :class:`InvalidChoiceError` if ``selected`` is not one of the choices.
    """
    if selected is None:
        return list(choices)
    if selected not in choices:
        raise InvalidChoiceError(
            f"unknown {kind} {selected!r}; choose from {', '.join(choices)}"
        )
    return [selected]


def metric(name: str) -> Column:
    """Return the aggregate expression that computes a metric from additive measures."""
    (name,) = resolve_choices("metric", name, METRICS)
    return expr(METRICS[name]).alias(name)


def metric_columns(metric_name: str | None = None) -> list[Column]:
    return [metric(name) for name in resolve_choices("metric", metric_name, METRICS)]


def with_measures(facts: DataFrame) -> DataFrame:
    """Add the pickup ``hour``, ``weekday`` and measure columns. A summary is returned unchanged."""
    if "trips" in facts.columns:
        return facts
    return facts.withColumns(
        {
            "hour": hour(PICKUP),
            "weekday": weekday(PICKUP),
            "trips": lit(1),
            "revenue": col("total_amount"),
            "miles": col("trip_distance"),
            "tips": col("tip_amount"),
            "known_tips": expr("int(tip_amount IS NOT NULL)"),
            "minute_rates": try_divide("total_amount", trip_minutes()),
            "net": expr(_NET_AMOUNT_SQL),
            "known_net": expr(f"int({_NET_AMOUNT_SQL} IS NOT NULL)"),
        }
    )


def aggregate_measures(facts: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum the measures per key. Catalyst prunes any that are unused downstream."""
    df = with_measures(facts)
    measure_names = [name for name in MEASURES if name in df.columns]
    return df.groupBy(*keys).agg(
        *(expr(f"sum({name}) AS {name}") for name in measure_names)
    )


def aggregate_sales(facts: DataFrame, *keys: str) -> DataFrame:
    """Build a summary for storage, with only the measures needed for the five metrics."""
    return aggregate_measures(facts, *keys).select(*keys, *SALES_MEASURES)
