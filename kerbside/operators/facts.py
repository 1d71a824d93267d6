"""Build the warehouse's fact table, surrogate keys and time dimension from clean trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    broadcast,
    col,
    collect_set,
    count,
    dayofmonth,
    explode,
    expr,
    hour,
    month,
    quarter,
    shiftright,
    size,
    year,
)

from kerbside.functions.numbers import row_hash
from kerbside.schemas import (
    DROPOFF,
    FACT_TRIPS,
    FIRST_FILE,
    PICKUP,
    SOURCE_FILE,
    TRIP_COLUMNS,
    TRIP_DEDUP_KEY,
    WIDE_PASSENGER_COUNT,
)
from kerbside.task_sizes import tune_partition_sizes

FINGERPRINT_COLUMNS = ("fingerprint_high", "fingerprint_low")

# Id assignment broadcasts one offset per hash range, for at most 2**20 ranges.
_MAX_RANGE_BITS = 20

_FACT_CAST_EXPRS = [
    f"try_cast({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
    for field in FACT_TRIPS
]
_OVERFLOW_COUNT_EXPR = f"if(try_cast(passenger_count AS int) IS NULL, passenger_count, NULL) AS {WIDE_PASSENGER_COUNT}"


def to_facts(clean_trips: DataFrame) -> DataFrame:
    """Deduplicate trips across source files and cast them to the fact table schema.

    Duplicates are combined map-side, so even a trip repeated billions of times costs one shuffled
    row per task. A passenger count that overflows 32 bits becomes null.
    """
    return to_stored_facts(clean_trips).drop(WIDE_PASSENGER_COUNT)


def to_stored_facts(clean_trips: DataFrame) -> DataFrame:
    """Build facts with an extra column that keeps overflowing counts for later deduplication."""
    tune_partition_sizes(clean_trips)
    return (
        clean_trips.select(*TRIP_COLUMNS)
        .distinct()
        .selectExpr(*_FACT_CAST_EXPRS, _OVERFLOW_COUNT_EXPR)
    )


def with_fingerprint(trips: DataFrame) -> DataFrame:
    """Add ``FINGERPRINT_COLUMNS``, which together hold a 128-bit hash of the 19 trip columns.

    For five trillion trips (about 100 TB), the probability of any hash collision between distinct
    trips is below 1e-13.
    """
    return trips.withColumns(
        {
            name: row_hash(TRIP_COLUMNS, seed)
            for seed, name in enumerate(FINGERPRINT_COLUMNS)
        }
    )


def to_report_facts(clean_trips: DataFrame) -> DataFrame:
    """Return the same rows as :func:`to_facts`, optimised for reports that read few columns.

    Deduplicating by fingerprint lets Catalyst prune unused columns before the shuffle, which
    reduces shuffled rows to about a quarter of their size.
    """
    return (
        with_fingerprint(clean_trips)
        .groupBy(*FINGERPRINT_COLUMNS)
        .agg(*(expr(f"min({name}) AS {name}") for name in TRIP_COLUMNS))
        .selectExpr(*_FACT_CAST_EXPRS)
    )


def to_facts_with_first_file(clean_trips: DataFrame) -> DataFrame:
    """Build the stored facts, with each trip's minimum source file name in ``first_file``."""
    tune_partition_sizes(clean_trips)
    return (
        clean_trips.groupBy(*TRIP_DEDUP_KEY)
        .agg(F.min(SOURCE_FILE).alias(FIRST_FILE))
        .selectExpr(*_FACT_CAST_EXPRS, _OVERFLOW_COUNT_EXPR, FIRST_FILE)
    )


def find_new_facts(facts: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the facts not in ``existing``, using a null-safe anti join on all trip columns."""
    join_keys = (*TRIP_DEDUP_KEY, WIDE_PASSENGER_COUNT)
    join_condition = expr(
        " AND ".join(f"offered.{name} <=> stored.{name}" for name in join_keys)
    )
    return facts.alias("offered").join(
        existing.alias("stored"), join_condition, "left_anti"
    )


def find_duplicate_trips(clean_trips: DataFrame) -> DataFrame:
    """Return duplicated trips with their occurrence count, file count, and first and last file."""
    tune_partition_sizes(clean_trips)
    # The collected set is bounded by the number of source files, not the number of duplicates.
    return (
        clean_trips.groupBy(*TRIP_DEDUP_KEY)
        .agg(count("*").alias("copies"), collect_set(SOURCE_FILE).alias("file_names"))
        .filter("copies > 1")
        .select(
            *TRIP_COLUMNS,
            "copies",
            size("file_names").cast("long").alias("files"),
            array_min("file_names").alias("first_file"),
            array_max("file_names").alias("last_file"),
        )
    )


def explode_trip_times(trips: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode each trip's pickup and dropoff into two ``full_datetime`` rows in a single scan."""
    return trips.select(
        explode(array(PICKUP, DROPOFF)).alias("full_datetime"), *extra_columns
    )


def with_calendar_fields(df: DataFrame) -> DataFrame:
    timestamp = col("full_datetime")
    return df.withColumns(
        {
            "hour": hour(timestamp),
            "day": dayofmonth(timestamp),
            "month": month(timestamp),
            "year": year(timestamp),
            "quarter": quarter(timestamp),
        }
    )


def build_time_dimension(trips: DataFrame) -> DataFrame:
    """Build one row per distinct pickup or dropoff timestamp. Duplicate trips have no effect."""
    return with_calendar_fields(explode_trip_times(trips).distinct())


def with_sequential_id(
    distinct_rows: DataFrame, id_column: str = "id", group_column: str | None = None
) -> DataFrame:
    """Assign consecutive ids from 1 to distinct rows, in an order determined only by their values.

    Rows are ordered by ``group_column``, a low-cardinality column, and then by row hash. The
    leading hash bits define evenly sized ranges that are numbered in parallel, each offset by the
    row count of the preceding ranges. The number of ranges does not affect the ids.
    Rows with the same ``group_column`` value end up in adjacent partitions.
    """
    columns = distinct_rows.columns
    n_partitions = int(
        distinct_rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_groups = (
        distinct_rows.select(group_column).distinct().count() if group_column else 0
    )
    range_bits = max(
        1, min(n_partitions.bit_length() + 4, _MAX_RANGE_BITS - n_groups.bit_length())
    )
    keys = [group_column, "_range"] if group_column else ["_range"]
    hashed = distinct_rows.withColumn("_hash", row_hash(columns)).withColumn(
        "_range", shiftright("_hash", 64 - range_bits)
    )
    range_offset = F.sum("count").over(Window.orderBy(*keys)) - col("count")
    offsets = hashed.groupBy(*keys).count().select(*keys, range_offset.alias("_offset"))
    if group_column:
        hashed = hashed.repartitionByRange(*keys)
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy("_hash", *columns)
    )
    return (
        hashed.withColumn("_place", row_number)
        .join(broadcast(offsets), keys)
        .select((col("_offset") + col("_place")).alias(id_column), *columns)
    )
