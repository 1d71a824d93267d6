"""Readers for input tables stored as ``<name>.parquet`` in a single directory."""

from pyspark.sql import DataFrame, SparkSession

from kerbside import schemas
from kerbside.sources.files import exists, join_path

TABLE_SCHEMAS = {
    "raw_trips": schemas.RAW_TRIPS,
    "zone_lookup_lines": schemas.ZONE_LOOKUP_LINES,
    "zone_shapes": schemas.ZONE_FEATURES,
    "score_requests": schemas.SCORE_REQUESTS,
    "quote_requests": schemas.QUOTE_REQUESTS,
    "route_responses": schemas.ROUTE_RESPONSES,
    **schemas.FIXED_DIMENSIONS,
}


def table_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(table_path(data_dir, name))


def read_dimension_list(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a static dimension, preferring a manually maintained ``<name>.csv`` with a header."""
    csv_path = join_path(data_dir, f"{name}.csv")
    if not exists(spark, csv_path):
        return read_table(spark, data_dir, name)
    return spark.read.csv(
        csv_path,
        TABLE_SCHEMAS[name],
        header=True,
        enforceSchema=False,
        escape='"',
        mode="FAILFAST",
    )


def read_dimension_lists(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the borough, zone, payment, rate code and vendor dimensions, keyed by table name."""
    return {
        name: read_dimension_list(spark, data_dir, name)
        for name in schemas.FIXED_DIMENSIONS
    }
