"""Feature engineering for the fare model: features, targets and the categorical vocabulary."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    floor,
    get,
    hour,
    lit,
    log1p,
    posexplode,
    row_number,
    try_divide,
    weekday,
    when,
)

from kerbside.functions.clock import trip_minutes
from kerbside.functions.frames import build_struct
from kerbside.functions.numbers import is_finite
from kerbside.schemas import PICKUP

# Amounts and payment type are excluded because they are not known at prediction time.
FEATURES = (
    "hour",
    "day",
    "duration",
    "pulocationid",
    "dolocationid",
    "passenger_count",
    "ratecodeid",
    "vendorid",
    "trip_distance",
)
CATEGORICAL = ("hour", "day", "pulocationid", "dolocationid", "ratecodeid", "vendorid")
CORRELATED_FEATURES = (
    "trip_distance",
    "duration",
    "ratecodeid",
    "passenger_count",
    "hour",
)

# The price excluding the tip. Cash tips are not recorded, so the total depends on payment type.
TARGET = "final_amount"

_SHARED_RIDE_RATE, _UNSTATED_RATE = 6, 99

# Log-scale bins are 18% wide, so passenger counts up to 7 fall into separate bins.
_DRIFT_BINS_PER_LOG_UNIT = 6


def build_exploration_features(trips: DataFrame) -> DataFrame:
    """Return each trip's features and both targets: the total with and without the tip."""
    derived_columns = {
        "hour": hour(PICKUP),
        "day": weekday(PICKUP),
        "duration": trip_minutes(),
        "ratecodeid": col("ratecodeid").try_cast("int"),
        TARGET: col("total_amount") - col("tip_amount"),
    }
    return trips.withColumns(derived_columns).select(*FEATURES, "total_amount", TARGET)


def build_training_features(clean_trips: DataFrame) -> DataFrame:
    """Return features and the tip-free target, recoding the rare shared-ride rate as unstated."""
    features = build_exploration_features(clean_trips).drop("total_amount")
    return features.replace(_SHARED_RIDE_RATE, _UNSTATED_RATE, "ratecodeid")


def build_training_examples(clean_trips: DataFrame) -> DataFrame:
    """Return the rows of :func:`build_training_features` that have a finite target."""
    return build_training_features(clean_trips).filter(is_finite(TARGET))


def vocabulary(features: DataFrame) -> DataFrame:
    """Return a zero-based ``code`` and trip count for each value of each categorical feature."""
    feature_window = Window.partitionBy("feature_no").orderBy("category")
    return (
        features.select(posexplode(array(*CATEGORICAL)).alias("feature_no", "category"))
        .filter("category IS NOT NULL")
        .groupBy("feature_no", "category")
        .agg(count("*").alias("trips"))
        .select(
            get(lit(list(CATEGORICAL)), "feature_no").alias("feature"),
            "category",
            (row_number().over(feature_window) - 1).alias("code"),
            "trips",
        )
    )


def with_category_codes(df: DataFrame, vocab: DataFrame) -> DataFrame:
    """Add ``<feature>_code`` from a :func:`vocabulary`, and count null codes in ``unseen``.

    The cleaning rules allow at most 265 values per feature, so the vocabulary fits in one scalar
    subquery. A join per feature would compute it six times.
    """
    categories = {
        name: expr(
            f"sort_array(collect_list(category) FILTER (WHERE feature = '{name}'))"
        )
        for name in CATEGORICAL
    }
    codes = {
        f"{name}_code": expr(
            f"int(nullif(array_position(_known.{name}, {name}), 0) - 1)"
        )
        for name in CATEGORICAL
    }
    unseen_count_sql = " + ".join(f"int({code} IS NULL)" for code in codes)
    return (
        df.withColumn("_known", vocab.agg(build_struct(**categories)).scalar())
        .withColumns(codes)
        .withColumn("unseen", expr(unseen_count_sql))
        .drop("_known")
    )


def compute_feature_drift(training_df: DataFrame, inference_df: DataFrame) -> DataFrame:
    """Measure the distribution drift of each feature between training and inference data.

    Values are counted per category, or per bin for numeric features. ``shift`` is the total
    variation distance: the fraction of inference rows that would have to move for the
    distributions to match. ``unseen_share`` is the fraction of inference rows in a category or
    bin with no training rows.
    """

    def bucketize_feature(name: str) -> Column:
        if name in CATEGORICAL:
            return col(name)
        return when(is_finite(name), floor(log1p(name) * _DRIFT_BINS_PER_LOG_UNIT))

    def explode_buckets(df: DataFrame, is_inference: bool) -> DataFrame:
        buckets = posexplode(array(*map(bucketize_feature, FEATURES))).alias(
            "feature_no", "bucket"
        )
        return df.select(buckets, lit(is_inference).alias("is_asked"))

    def row_fraction(condition: Column) -> Column:
        row_count = count_if(condition)
        return try_divide(
            row_count, F.sum(row_count).over(Window.partitionBy("feature_no"))
        )

    return (
        explode_buckets(training_df, is_inference=False)
        .unionByName(explode_buckets(inference_df, is_inference=True))
        .groupBy("feature_no", "bucket")
        .agg(
            row_fraction(~col("is_asked")).alias("learned"),
            row_fraction(col("is_asked")).alias("asked"),
        )
        .groupBy(get(lit(list(FEATURES)), "feature_no").alias("feature"))
        .agg(
            expr("sum(abs(asked - learned)) / 2 AS shift"),
            expr("sum(asked * int(learned = 0)) AS unseen_share"),
        )
    )
