"""Dimension joins for the snowflake schema, and maintenance of its fixed dimensions.

No join here forces a broadcast. Spark broadcasts a dimension when its measured size is below
``spark.sql.autoBroadcastJoinThreshold``; otherwise it uses a shuffle join and splits skewed keys.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from kerbside.functions.frames import explode_structs, build_struct, union_all
from kerbside.functions.numbers import sum_or_zero
from kerbside.operators.metrics import aggregate_sales
from kerbside.schemas import FIXED_DIMENSIONS, PICKUP

# The fact table's foreign key column for each role of the location dimension.
LOCATION_KEY_BY_ROLE = {"pickup": "pulocationid", "dropoff": "dolocationid"}

_ZONE_ATTRIBUTES = ("zone_name", "service_zone", "borough_id")


def zones_with_boroughs(
    locations: DataFrame, boroughs: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``borough_name`` to the location dimension, dropping unmatched zones by default."""
    return locations.join(boroughs, "borough_id", how)


def with_dimension_attributes(
    df: DataFrame,
    foreign_key: str,
    dimension: DataFrame,
    key: str,
    how: str = "left",
    **aliases: str,
) -> DataFrame:
    """Join a dimension on ``foreign_key`` and add the attributes given as ``alias=attribute``."""
    lookup = dimension.select(
        col(key).alias("_member"),
        *(col(name).alias(alias) for alias, name in aliases.items()),
    )
    return df.join(lookup, col(foreign_key) == col("_member"), how).drop("_member")


def with_code_labels(
    df: DataFrame, vendors: DataFrame, rate_codes: DataFrame
) -> DataFrame:
    """Add ``vendor_name`` and ``rate_name``, which are null for unknown codes."""
    df = with_dimension_attributes(
        df, "vendorid", vendors, "vendorid", vendor_name="vendor_name"
    )
    return with_dimension_attributes(
        df, "ratecodeid", rate_codes, "ratecodeid", rate_name="description"
    )


def with_pickup_calendar(facts: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Join the time dimension on the pickup timestamp.

    The dimension is as large as the fact table, so this shuffles both sides. The built-in reports
    derive calendar fields from the pickup time instead; use this join for additional attributes.
    """
    return facts.join(dim_time, col(PICKUP) == col("full_datetime")).drop(
        "full_datetime"
    )


def denormalize_facts(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Add the zone, borough, vendor, rate and payment type names to each fact."""
    locations = dimensions["dim_location"]
    boroughs = dimensions["dim_borough"]
    # Join the two separately: Spark knows the size of each, but would overestimate their join.
    for role, column in LOCATION_KEY_BY_ROLE.items():
        zone_aliases = {f"{role}_zone": "zone_name", "_borough_id": "borough_id"}
        borough_aliases = {f"{role}_borough": "borough_name"}
        facts = with_dimension_attributes(
            facts, column, locations, "location_id", **zone_aliases
        )
        facts = with_dimension_attributes(
            facts, "_borough_id", boroughs, "borough_id", **borough_aliases
        )
        facts = facts.drop("_borough_id")
    facts = with_code_labels(
        facts, dimensions["dim_vendor"], dimensions["dim_ratecode"]
    )
    return with_dimension_attributes(
        facts,
        "payment_type",
        dimensions["dim_payment"],
        "payment_id",
        payment_name="payment_type",
    )


def aggregate_by_member(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Sum trips and revenue for every fixed dimension member and every hour in ``dim_time``.

    Facts are attributed to their pickup zone, borough and hour. The fact table is scanned once.
    """
    keys = {
        "location": "pulocationid",
        "payment": "payment_type",
        "ratecode": "ratecodeid",
        "vendor": "vendorid",
        "hour": "hour",
    }
    sales = aggregate_sales(tables["fact_trips"], *keys.values())
    zones = tables["dim_location"]
    sales = with_dimension_attributes(
        sales, "pulocationid", zones, "location_id", borough_id="borough_id"
    )
    member_keys = explode_structs(
        build_struct(dimension=name, member_id=col(column).cast("long"))
        for name, column in (keys | {"borough": "borough_id"}).items()
    )
    hours = (
        tables["dim_time"]
        .selectExpr("'hour'", "bigint(hour)", "string(NULL)")
        .distinct()
    )
    members = (
        list_members(tables).select("dimension", "member_id", "label").union(hours)
    )
    return (
        members.join(
            sales.select(member_keys, "trips", "revenue"), members.columns[:2], "left"
        )
        .groupBy(*members.columns)
        .agg(
            sum_or_zero("trips").alias("trips"), sum_or_zero("revenue").alias("revenue")
        )
    )


def list_members(dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Union the members of the five fixed dimensions. Zone rows also include their borough."""

    def select_members(table: str) -> DataFrame:
        key, label = FIXED_DIMENSIONS[table].names[:2]
        df = dimensions[table]
        location_exprs = [
            "string(NULL) AS service_zone",
            "bigint(NULL) AS borough_id",
            "string(NULL) AS borough_name",
        ]
        if table == "dim_location":
            df = zones_with_boroughs(df, dimensions["dim_borough"], "left")
            location_exprs = ["service_zone", "borough_id", "borough_name"]
        name = table.removeprefix("dim_")
        return df.selectExpr(
            f"'{name}' AS dimension",
            f"{key} AS member_id",
            f"{label} AS label",
            *location_exprs,
        )

    return union_all(map(select_members, FIXED_DIMENSIONS))


def _get_latest_zone_updates(lookup: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Return the last valid line for each zone in a parsed lookup file, with its borough id."""
    last_line = F.max(struct("line_no", "borough_name", "zone_name", "service_zone"))
    borough_ids = boroughs.groupBy("borough_name").agg(
        F.min("borough_id").alias("borough_id")
    )
    return (
        lookup.filter("status = 'ok'")
        .groupBy(col("location_id").cast("long").alias("location_id"))
        .agg(last_line.alias("line"))
        .select("location_id", "line.*")
        .join(borough_ids, "borough_name", "left")
    )


def upsert_zones(
    locations: DataFrame, boroughs: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Upsert a parsed lookup file into the location dimension, recording each row's ``action``.

    Attributes missing from the file keep their existing values, and zones are never deleted.
    """
    attributes = struct(*_ZONE_ATTRIBUTES)
    existing = locations.select("location_id", attributes.alias("stored"))
    updates = _get_latest_zone_updates(lookup, boroughs).select(
        "location_id", attributes.alias("offered")
    )
    merged_columns = [
        coalesce(f"offered.{a}", f"stored.{a}").alias(a) for a in _ZONE_ATTRIBUTES
    ]
    action = (
        when(col("stored").isNull(), "inserted")
        .when(struct(*merged_columns).eqNullSafe(col("stored")), "unchanged")
        .otherwise("updated")
    )
    joined = existing.join(updates, "location_id", "full")
    return joined.select("location_id", *merged_columns, action.alias("action"))


def find_invalid_lookup_rows(boroughs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the lines of a parsed lookup file that are malformed or have an unknown borough."""
    malformed = lookup.filter("status = 'bad'").withColumn("problem", lit("bad_line"))
    unmatched = (
        lookup.filter("borough_name IS NOT NULL")
        .join(boroughs, "borough_name", "left_anti")
        .withColumn("problem", lit("unknown_borough"))
    )
    return malformed.unionByName(unmatched).select("line_no", "problem", "borough_name")
