"""Wall-clock arithmetic on ``timestamp_ntz`` columns.

``timestampdiff``, ``date_trunc`` and ``date_format`` convert their argument to the session time
zone, which shifts timestamps in a daylight-saving gap. These helpers avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, get, hour, lit, make_dt_interval, month, year

from kerbside.schemas import DROPOFF, PICKUP

WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the difference between two timestamp columns in fractional seconds."""
    return (col(end_col) - col(start_col)).cast("decimal(20,6)").cast("double")


def trip_minutes() -> Column:
    return seconds_between(PICKUP, DROPOFF) / 60


def year_month(timestamp_col: Column | str) -> Column:
    """Return the year and month as a sortable integer, such as 202511."""
    return year(timestamp_col) * 100 + month(timestamp_col)


def truncate_to_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp to the start of the hour."""
    midnight = col(timestamp_col).cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp_col))


def weekday_name(weekday_col: str) -> Column:
    """Map a weekday number (Monday is 0) to its English name, space-padded to a fixed width."""
    width = max(map(len, WEEKDAY_NAMES))
    return get(lit([name.ljust(width) for name in WEEKDAY_NAMES]), col(weekday_col))
