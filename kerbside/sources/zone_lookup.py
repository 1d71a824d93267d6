"""Read and parse the zone lookup CSV, which maps zone IDs to borough, name and service zone."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, regexp_extract, replace, split, when

from kerbside.errors import InputError
from kerbside.sources.text_files import numbered, read_whole_text

log = logging.getLogger(__name__)

HEADER = ("LocationID", "Borough", "Zone", "service_zone")
MISSING = "N/A"

# Spark's CSV parser silently accepts unclosed quotes, so match whole lines by regex to flag them.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|(?!")[^,]*+)'
_LINE_PATTERN = r"\A" + ",".join([_FIELD_PATTERN] * len(HEADER)) + r"\z"


def read_lookup_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 CSV file into ``line_no`` and ``line_text`` columns."""
    lines_df = read_whole_text(spark, path).select(
        split("text", r"\r?\n").alias("lines")
    )
    return numbered(lines_df, "lines", "line_no", "line_text")


def _parse_field(position: int) -> Column:
    raw_field = regexp_extract("line_text", _LINE_PATTERN, position + 1)
    unquoted = replace(
        raw_field.substr(lit(2), length(raw_field) - 2), lit('""'), lit('"')
    )
    return when(raw_field.startswith('"'), unquoted).otherwise(raw_field)


def check_header(lines_df: DataFrame, strict: bool = True) -> None:
    """Validate the header line. On a mismatch, raise if ``strict``, otherwise log a warning."""
    header_row = (
        lines_df.orderBy("line_no")
        .select(*map(_parse_field, range(len(HEADER))))
        .first()
    )
    if header_row != HEADER:
        message = f"the zone lookup must start with the header {','.join(HEADER)}"
        if strict:
            raise InputError(message)
        log.warning(message)


def parse_lookup(lines_df: DataFrame) -> DataFrame:
    """Parse each non-empty line after the header into a row with ``status`` 'ok' or 'bad'.

    A valid line has four fields, no unclosed quotes and a digits-only ID that fits a 32-bit
    integer. Empty fields and ``N/A`` become null; all other text is preserved as is.
    """
    header_line_no = lines_df.agg(F.min("line_no")).scalar()
    location_id = when(
        _parse_field(0).rlike(r"\A[0-9]+\z"), _parse_field(0).try_cast("int")
    )
    is_valid = col("location_id").isNotNull()

    def parse_text_field(position: int) -> Column:
        return when(
            is_valid & ~_parse_field(position).isin("", MISSING), _parse_field(position)
        )

    return (
        lines_df.filter((col("line_no") > header_line_no) & (col("line_text") != ""))
        .withColumn("location_id", location_id)
        .select(
            "line_no",
            when(is_valid, "ok").otherwise("bad").alias("status"),
            "location_id",
            parse_text_field(1).alias("borough_name"),
            parse_text_field(2).alias("zone_name"),
            parse_text_field(3).alias("service_zone"),
        )
    )
