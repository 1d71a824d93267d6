"""Distribution statistics and sampling over full tables."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    floor,
    get,
    greatest,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    map_from_entries,
    nanvl,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
)

from kerbside.functions.frames import build_struct, partition_salt
from kerbside.functions.numbers import row_hash

QUANTILES = {"p01": 0.01, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# Prices at or above this are data entry errors and would compress a histogram into its first bin.
PRICE_CEILING = 1000

# At ten bandwidths from its centre, a Gaussian kernel has decayed to 2e-22 of its peak.
_KERNEL_CUTOFF = 10

# A quantile sketch retains at most about three times this many values.
_SKETCH_SIZE = 2**14


def deterministic_sample(df: DataFrame, size: int, seed: int = 42) -> DataFrame:
    """Uniformly sample exactly ``size`` distinct rows by taking those with the smallest hashes.

    A hash threshold first filters the table to about twice the sample size plus 1000 rows, which
    keeps the shuffle small. The threshold comes from an approximate distinct count, which would
    have to be off by twenty standard errors to affect the result.
    """
    # Cast ints to long so that source trips and stored facts produce the same hashes.
    long_casts = {
        name: col(name).cast("long") for name, dtype in df.dtypes if dtype == "int"
    }
    sample_hash = shiftrightunsigned(row_hash(df.columns, seed), 11)
    hashed = df.withColumns(long_casts).withColumn("_draw", sample_hash)
    distinct_count = hashed.agg(approx_count_distinct("_draw")).scalar()
    return (
        hashed.filter(col("_draw") / 2.0**53 * distinct_count <= 2 * size + 1000)
        .distinct()
        .orderBy("_draw", *df.columns)
        .limit(size)
        .to(df.schema)
    )


def approximate_quantiles(
    df: DataFrame,
    key: str,
    measures: Sequence[str],
    quantiles: Mapping[str, float] = QUANTILES,
) -> DataFrame:
    """Estimate quantiles per key and measure, with a rank error within about 0.02%.

    Only KLL sketches are shuffled. Their compaction is random, so runs may differ slightly.
    """

    def build_sketch(name: str) -> Column:
        non_nan = nanvl(name, lit(None))
        return build_struct(
            measure=name,
            n_values=F.count(name),
            n_numbers=F.count(non_nan),
            greatest_number=F.max(non_nan),
            # NaN sorts last, but the sketch would skip it, so replace it with infinity.
            sketch=kll_sketch_agg_double(nanvl(name, lit(math.inf)), _SKETCH_SIZE),
        )

    def get_quantile(index: int, probability: float) -> Column:
        estimate = get("found", index)
        is_real_infinity = col("greatest_number").eqNullSafe(math.inf) & (
            probability * col("n_values") <= col("n_numbers")
        )
        return when((estimate == math.inf) & ~is_real_infinity, math.nan).otherwise(
            estimate
        )

    estimates = kll_sketch_get_quantile_double("sketch", lit(list(quantiles.values())))
    columns = [
        get_quantile(i, q).alias(name) for i, (name, q) in enumerate(quantiles.items())
    ]
    return (
        df.groupBy(key, partition_salt())
        .agg(array(*map(build_sketch, measures)).alias("measures"))
        .select(key, inline("measures"))
        .groupBy(key, "measure")
        .agg(
            F.sum("n_values").alias("n_values"),
            F.sum("n_numbers").alias("n_numbers"),
            F.max("greatest_number").alias("greatest_number"),
            kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch"),
        )
        .withColumn("found", when(col("n_values") > 0, estimates))
        .select(key, "measure", "n_values", *columns)
    )


def count_values(
    df: DataFrame, column: str = "total_amount", upper_bound: float = PRICE_CEILING
) -> DataFrame:
    """Count each value below ``upper_bound``, as input for the histogram and density curve."""
    return (
        df.filter(col(column) < upper_bound).groupBy(col(column).alias("value")).count()
    )


def _with_totals(value_counts: DataFrame, **aggregates: Column) -> DataFrame:
    """Add global aggregates to each row using a scalar subquery."""
    global_stats = value_counts.agg(build_struct(**aggregates)).scalar()
    return value_counts.withColumn("_all", global_stats).select(
        *value_counts.columns, "_all.*"
    )


def histogram(value_counts: DataFrame, bins: int = 50) -> DataFrame:
    """Count values in equal-width bins from the minimum to the maximum, including empty bins."""
    with_bounds = _with_totals(value_counts, lo=F.min("value"), hi=F.max("value"))
    lo, span = col("lo"), col("hi") - col("lo")
    scaled_value = coalesce(try_divide(col("value") - lo, span), lit(0.0))
    bin_index = least(floor(scaled_value * bins), lit(bins - 1)).cast("int")
    bin_counts = with_bounds.groupBy("lo", "hi", bin_index.alias("bin")).agg(
        F.sum("count").alias("trips")
    )
    return _fill_gaps(bin_counts, "bin", bins, "trips").select(
        "bin",
        (lo + col("bin") * span / bins).alias("bin_start"),
        (lo + (col("bin") + 1) * span / bins).alias("bin_end"),
        "trips",
    )


def density_curve(
    value_counts: DataFrame, num_points: int = 200, bins: int = 50
) -> DataFrame:
    """Estimate the Gaussian kernel density (Scott's rule), scaled to overlay :func:`histogram`.

    Each distinct value is exploded only to the grid points within the kernel cutoff, which narrows
    as the data grows. The result is empty unless there are at least two distinct values.
    """
    value = col("value")
    count = col("count")
    n = col("n")
    lo, span = col("lo"), col("hi") - col("lo")
    with_mean = _with_totals(
        value_counts,
        lo=F.min(value),
        hi=F.max(value),
        n=F.sum(count),
        mean=F.sum(count * value) / F.sum(count),
    )
    with_stats = _with_totals(
        with_mean, squares=F.sum(count * (value - col("mean")) ** 2)
    )
    scott_bandwidth = sqrt(try_divide("squares", n - 1)) * n ** (-1 / 5)

    def to_grid_index(amount: Column) -> Column:
        return F.round(try_divide(amount - lo, span) * (num_points - 1)).cast("int")

    bandwidth = col("bandwidth")
    points_in_range = sequence(
        greatest(to_grid_index(value - _KERNEL_CUTOFF * bandwidth), lit(0)),
        least(to_grid_index(value + _KERNEL_CUTOFF * bandwidth), lit(num_points - 1)),
    )
    amount = lo + col("point") * span / (num_points - 1)
    kernel = exp(-0.5 * try_divide(amount - value, bandwidth) ** 2)
    density = try_divide(
        count * kernel * span, bandwidth * bins * math.sqrt(2 * math.pi)
    )
    densities = (
        with_stats.filter(span > 0)
        .withColumn("bandwidth", scott_bandwidth)
        .withColumn("point", explode(points_in_range))
        .groupBy("lo", "hi", "point")
        .agg(F.sum(density).alias("height"))
    )
    curve = _fill_gaps(densities, "point", num_points, "height")
    return curve.select("point", amount.alias("amount"), "height")


def _fill_gaps(
    sparse_df: DataFrame, index_col: str, length: int, value_col: str
) -> DataFrame:
    """Return one row per index from 0 to ``length - 1``, in order, filling gaps with 0."""
    values_by_index = map_from_entries(collect_list(struct(index_col, value_col)))
    return (
        sparse_df.groupBy("lo", "hi")
        .agg(values_by_index.alias("figures"))
        .withColumn(index_col, explode(sequence(lit(0), lit(length - 1))))
        .withColumn(value_col, coalesce(try_element_at("figures", index_col), lit(0)))
    )
