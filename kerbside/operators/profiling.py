"""Data profiling of source trips by file, vendor and rate code. Each profile needs one scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    regexp_extract,
    translate,
    when,
    xxhash64,
)

from kerbside.functions.clock import year_month
from kerbside.functions.frames import (
    create_local_dataframe,
    explode_structs,
    build_struct,
    partition_salt,
)
from kerbside.functions.numbers import row_hash, sum_or_zero
from kerbside.operators.cleaning import is_clean
from kerbside.schemas import (
    DROPOFF,
    PICKUP,
    RATE_CODES,
    SOURCE_FILE,
    TRIP_COLUMNS,
    VENDOR_IDS,
)

_MONTHLY_FILE_PATTERN = r"\Atripdata_([0-9]{4}-(?:0[1-9]|1[0-2]))\.parquet\z"
_COMPLETENESS_GROUPS = {"vendorid": VENDOR_IDS, "ratecodeid": RATE_CODES}

# 2**15 HyperLogLog registers give a standard error of about 0.6%.
_SKETCH_BITS = 15


def audit_source_files(trips: DataFrame) -> DataFrame:
    """Count each file's raw and clean rows, and its pickups before, in and after its month."""
    per_month = trips.groupBy(SOURCE_FILE, year_month(PICKUP).alias("month")).agg(
        count("*").alias("raw_rows"),
        count_if(is_clean()).alias("clean_rows"),
        F.min(PICKUP).alias("first_pickup"),
        F.max(PICKUP).alias("last_pickup"),
    )
    pickup_month = col("month")
    file_month_str = translate(
        regexp_extract(SOURCE_FILE, _MONTHLY_FILE_PATTERN, 1), "-", ""
    )
    file_month = file_month_str.try_cast("int")

    def count_rows(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("raw_rows")))

    def count_monthly_file_rows(condition: Column) -> Column:
        return when(file_month.isNotNull(), count_rows(condition))

    return per_month.groupBy(SOURCE_FILE).agg(
        F.sum("raw_rows").alias("raw_rows"),
        F.sum("clean_rows").alias("clean_rows"),
        count_monthly_file_rows(pickup_month < file_month).alias("earlier_rows"),
        count_monthly_file_rows(pickup_month == file_month).alias("in_month_rows"),
        count_monthly_file_rows(pickup_month > file_month).alias("later_rows"),
        count_rows(pickup_month.isNull()).alias("undated_rows"),
        F.min("first_pickup").alias("first_pickup"),
        F.max("last_pickup").alias("last_pickup"),
    )


def profile_completeness(clean_trips: DataFrame) -> DataFrame:
    """Count the non-null values in each column, per vendor and per rate code."""
    counts = clean_trips.groupBy(
        *(col(c).alias(f"by_{c}") for c in _COMPLETENESS_GROUPS)
    ).agg(
        count("*").alias("trips"), *(count(name).alias(name) for name in TRIP_COLUMNS)
    )
    groups = explode_structs(
        build_struct(group_column=name, group_value=col(f"by_{name}").try_cast("int"))
        for name in _COMPLETENESS_GROUPS
    )
    all_groups = create_local_dataframe(
        clean_trips.sparkSession,
        [
            (name, code)
            for name, codes in _COMPLETENESS_GROUPS.items()
            for code in codes
        ],
        "group_column string, group_value int",
    )
    return (
        counts.select(groups, "trips", *TRIP_COLUMNS)
        .unionByName(all_groups, allowMissingColumns=True)
        .groupBy(*all_groups.columns)
        .agg(*(sum_or_zero(name).alias(name) for name in ("trips", *TRIP_COLUMNS)))
        .unpivot(
            [*all_groups.columns, "trips"],
            list(TRIP_COLUMNS),
            "column_name",
            "non_null",
        )
        .select(*all_groups.columns, "column_name", "trips", "non_null")
    )


def estimate_warehouse_sizes(clean_trips: DataFrame) -> DataFrame:
    """Estimate fact and time dimension row counts per file and in total (null ``source_file``).

    Only HyperLogLog sketches are shuffled, and the total is the union of the files' sketches.
    """

    def build_sketch(hash_column: str) -> Column:
        return hll_sketch_agg(hash_column, _SKETCH_BITS)

    def estimate_cardinality(sketch_column: str) -> Column:
        return hll_sketch_estimate(
            hll_union_agg(sketch_column, allowDifferentLgConfigK=True)
        )

    # Hash in a separate step because sketch arguments are evaluated without codegen.
    hashed = clean_trips.withColumns(
        {
            "trip": row_hash(TRIP_COLUMNS),
            "start": xxhash64(PICKUP),
            "end": xxhash64(DROPOFF),
        }
    )
    sketches = hashed.groupBy(SOURCE_FILE, partition_salt()).agg(
        count("*").alias("clean_rows"),
        build_sketch("trip").alias("facts"),
        hll_union(build_sketch("start"), build_sketch("end")).alias("times"),
    )
    placeholder = create_local_dataframe(
        clean_trips.sparkSession, [(0,)], "clean_rows long"
    )
    return (
        sketches.withColumn(SOURCE_FILE, explode(array(SOURCE_FILE, lit(None))))
        .groupBy(SOURCE_FILE)
        .agg(
            F.sum("clean_rows").alias("clean_rows"),
            estimate_cardinality("facts").alias("est_facts"),
            estimate_cardinality("times").alias("est_times"),
        )
        .unionByName(placeholder, allowMissingColumns=True)
        .groupBy(SOURCE_FILE)
        .agg(
            *(
                sum_or_zero(name).alias(name)
                for name in ("clean_rows", "est_facts", "est_times")
            )
        )
    )
