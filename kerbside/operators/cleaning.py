"""The rules that separate usable trips from meter errors, and reports on what they reject."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    inline,
    when,
)

from kerbside.functions.frames import build_struct
from kerbside.schemas import (
    DROPOFF,
    MAX_ZONE_ID,
    PAYMENT_TYPES,
    PICKUP,
    RATE_CODES,
    UNKNOWN_ZONE,
    VENDOR_IDS,
)


@dataclass(frozen=True)
class ValidationRule:
    """A SQL condition that every clean trip meets. A null in one of its columns fails it."""

    name: str
    columns: tuple[str, ...]
    condition: str

    def fails(self) -> Column:
        return expr(f"({self.condition}) IS NOT TRUE")

    def lacks_value(self) -> Column:
        return expr(" OR ".join(f"{column} IS NULL" for column in self.columns))


def _column_rule(column: str, test: str) -> ValidationRule:
    return ValidationRule(column, (column,), f"{column} {test}")


def _positive_amount_rule(column: str) -> ValidationRule:
    # NaN counts as above zero. Parquet statistics leave it out, so it is named here, or else a
    # row group could be skipped on the strength of its other values.
    return ValidationRule(column, (column,), f"{column} > 0 OR isnan({column})")


RULES = (
    ValidationRule("time_order", (PICKUP, DROPOFF), f"{DROPOFF} > {PICKUP}"),
    _column_rule("passenger_count", "> 0"),
    _positive_amount_rule("trip_distance"),
    _positive_amount_rule("fare_amount"),
    _positive_amount_rule("total_amount"),
    _column_rule("pulocationid", f"BETWEEN 1 AND {MAX_ZONE_ID}"),
    _column_rule("dolocationid", f"BETWEEN 1 AND {MAX_ZONE_ID}"),
    _column_rule("vendorid", f"IN {VENDOR_IDS}"),
    _column_rule("ratecodeid", f"IN {RATE_CODES}"),
    _column_rule("payment_type", f"IN {PAYMENT_TYPES}"),
)

# Strict bounds of a plausible trip between known zones.
PLAUSIBILITY_CONDITIONS = (
    f"pulocationid < {UNKNOWN_ZONE}",
    f"dolocationid < {UNKNOWN_ZONE}",
    "fare_amount > 2.5",
    "fare_amount < 150",
    "trip_distance < 50",
    "passenger_count < 7",
)


def is_clean() -> Column:
    """True for a trip that meets every rule; false or null otherwise."""
    return expr(" AND ".join(f"({rule.condition})" for rule in RULES))


def filter_clean_trips(trips: DataFrame) -> DataFrame:
    """The trips that meet every rule, unchanged and with repeats."""
    return trips.filter(is_clean())


def filter_rejected_trips(trips: DataFrame) -> DataFrame:
    """All other trips, with the names of the rules they fail in ``failed_rules``."""
    failed_rules = concat_ws(",", *(when(rule.fails(), rule.name) for rule in RULES))
    return trips.filter(~is_clean().eqNullSafe(True)).withColumn(
        "failed_rules", failed_rules
    )


def filter_plausible_trips(clean_trips: DataFrame) -> DataFrame:
    """The clean trips with known zones and a plausible fare, distance and passenger count."""
    return clean_trips.filter(" AND ".join(PLAUSIBILITY_CONDITIONS))


def count_rule_failures(trips: DataFrame) -> DataFrame:
    """Per rule, the rows that fail it at all, through a null, and as their only fault."""
    verdicts = trips.select(
        *(rule.fails().alias(rule.name) for rule in RULES),
        *(rule.lacks_value().alias(f"{rule.name}_null") for rule in RULES),
    ).withColumn("faults", expr(" + ".join(f"int({rule.name})" for rule in RULES)))
    per_rule = [
        build_struct(
            rule=rule.name,
            failed=count_if(rule.name),
            failed_by_null=count_if(f"{rule.name}_null"),
            failed_alone=count_if(col(rule.name) & (col("faults") == 1)),
        )
        for rule in RULES
    ]
    return verdicts.agg(
        array(*per_rule).alias("rules"),
        count("*").alias("rows_before"),
        count_if(col("faults") == 0).alias("rows_after"),
    ).select(inline("rules"), "rows_before", "rows_after")
