"""Fare model evaluation: error metrics, baselines, learning curve and feature importance."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    sqrt,
    try_divide,
    var_pop,
)

from kerbside.functions.frames import (
    create_local_dataframe,
    explode_structs,
    build_struct,
)
from kerbside.functions.numbers import sum_or_zero
from kerbside.model.fare_model import FareModel
from kerbside.model.fits import Booster
from kerbside.model.shards import TRAIN, VALIDATION
from kerbside.operators.dimensions import zones_with_boroughs
from kerbside.operators.features import TARGET
from kerbside.operators.flows import ZONE_PAIR
from kerbside.operators.medians import exact_medians
from kerbside.operators.splitting import TEST_BUCKETS, in_bucket_range


def _percent_of_mean(error_column: str) -> Column:
    return try_divide(100 * col(error_column), "mean_target").alias("rmse_pct")


def prediction_error() -> Column:
    return (col("predicted_fare") - col(TARGET)).alias("error")


def error_summary(predictions: DataFrame) -> DataFrame:
    """Return one row with the example count, mean target, RMSE and RMSE as a percent of mean."""
    return predictions.agg(
        count("*").alias("n_examples"),
        avg(TARGET).alias("mean_target"),
        sqrt(avg(prediction_error() ** 2)).alias("rmse"),
    ).select("*", _percent_of_mean("rmse"))


def root_mean_squared_error(predictions: DataFrame) -> float | None:
    """Compute RMSE, scaling by the maximum absolute error before squaring to avoid overflow."""
    (max_error,) = predictions.agg(F.max(F.abs(prediction_error()))).first()
    if not max_error:
        return max_error
    return (
        max_error
        * predictions.agg(sqrt(avg((prediction_error() / max_error) ** 2))).first()[0]
    )


def median_absolute_error(predictions: DataFrame) -> float | None:
    absolute_errors = predictions.select(F.abs(prediction_error()).alias("size"))
    return exact_medians(absolute_errors, [], "size").first()["median"]


def baseline_errors(examples: DataFrame) -> DataFrame:
    """Compute the RMSE of two baselines: predicting the overall mean and the zone pair mean.

    Both are derived from each pair's count, mean and variance, which avoids joining the means
    back to the examples.
    """
    pair_stats = examples.groupBy(*ZONE_PAIR).agg(
        count("*").alias("n"),
        avg(TARGET).alias("mean"),
        var_pop(TARGET).alias("variance"),
    )
    overall_mean = expr("sum(n * mean) OVER () / sum(n) OVER ()")
    totals = pair_stats.withColumn("overall", overall_mean).agg(
        sum_or_zero("n").alias("n_examples"),
        F.max("overall").alias("mean_target"),
        expr("sum(n * variance) / sum(n)").alias("within_pairs"),
        expr("sum(n * pow(mean - overall, 2)) / sum(n)").alias("between_pairs"),
    )
    baselines = explode_structs(
        [
            build_struct(
                baseline="overall", rmse=expr("sqrt(within_pairs + between_pairs)")
            ),
            build_struct(baseline="zone_pair", rmse=sqrt("within_pairs")),
        ]
    )
    return totals.select("n_examples", "mean_target", baselines).select(
        "baseline", "n_examples", "mean_target", "rmse", _percent_of_mean("rmse")
    )


def error_by_borough(
    model: FareModel, examples: DataFrame, locations: DataFrame, boroughs: DataFrame
) -> DataFrame:
    """Compute test RMSE and bias per pickup borough, grouping unknown locations into one row."""
    test_predictions = model.score(
        examples.filter(in_bucket_range(TEST_BUCKETS))
    ).withColumn("error", prediction_error())
    per_zone = (
        test_predictions.unionByName(
            examples.filter(~in_bucket_range(TEST_BUCKETS)), allowMissingColumns=True
        )
        .groupBy(col("pulocationid").alias("location_id"))
        .agg(
            count("*").alias("examples"),
            F.sum(TARGET).alias("targets"),
            count_if(in_bucket_range(TEST_BUCKETS)).alias("tests"),
            F.sum("error").alias("errors"),
            F.sum(col("error") ** 2).alias("squares"),
        )
    )
    return (
        per_zone.join(zones_with_boroughs(locations, boroughs), "location_id", "left")
        .groupBy("borough_id", "borough_name")
        .agg(
            F.sum("examples").alias("n_examples"),
            expr("sum(targets) / sum(examples)").alias("mean_target"),
            F.sum("tests").alias("n_test"),
            expr("sqrt(try_divide(sum(squares), sum(tests)))").alias("test_rmse"),
            expr("try_divide(sum(errors), sum(tests))").alias("bias"),
        )
        .select("*", _percent_of_mean("test_rmse"))
    )


def learning_curve(
    spark: SparkSession, booster: Booster, n_held_out: int = 0
) -> DataFrame:
    """Return the training and validation RMSE after each boosting iteration.

    ``n_held_out`` examples were excluded before fitting but are included in ``n_examples``.
    """
    rows = [
        (
            n_trees,
            int(booster.rows.sum()) + n_held_out,
            booster.rmse(TRAIN, n_trees),
            booster.rmse(VALIDATION, n_trees),
            n_trees == booster.best_count,
        )
        for n_trees in range(1, booster.grown_count + 1)
    ]
    return create_local_dataframe(
        spark,
        rows,
        "iteration int, n_examples long, train_rmse double, validation_rmse double,"
        " is_best boolean",
    )


def feature_importance(spark: SparkSession, model: FareModel) -> DataFrame:
    """Return each feature's split count, mean gain and share of total gain, ranked by mean gain.

    Gain is the reduction in squared training error from a split.
    """
    feature_names = [bins.name for bins in model.binning]
    split_counts = np.zeros(len(feature_names), int)
    gains = np.zeros(len(feature_names))
    for tree in model.trees:
        feature_indices = np.concatenate([level.features for level in tree.levels])
        np.add.at(split_counts, feature_indices, 1)
        np.add.at(gains, feature_indices, tree.gains)
    mean_gains = gains / np.maximum(split_counts, 1)
    gain_shares = gains / (gains.sum() or 1)
    ranking = sorted(
        range(len(feature_names)), key=lambda i: (-mean_gains[i], feature_names[i])
    )
    return create_local_dataframe(
        spark,
        [
            (
                feature_names[i],
                int(split_counts[i]),
                mean_gains[i],
                gain_shares[i],
                rank,
            )
            for rank, i in enumerate(ranking, start=1)
        ],
        "feature string, splits long, mean_gain double, gain_share double, position int",
    )
