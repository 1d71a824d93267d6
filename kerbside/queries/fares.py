"""Fare model training, tuning, evaluation and scoring queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from kerbside.model import evaluation
from kerbside.model.fare_model import FareModel
from kerbside.model.selection import EARLY_STOP_SEARCH, FIXED_TREES_SEARCH, Search
from kerbside.operators.features import TARGET, build_training_examples
from kerbside.operators.splitting import split_name, with_split_buckets
from kerbside.plans import scoring, training
from kerbside.plans.study import Study, run_study
from kerbside.queries.common import (
    create_clean_folder,
    load_clean_trips,
    load_location_dimensions,
    load_raw_trips,
)
from kerbside.runtime import unique_shared_path, scratch_folder, write_table
from kerbside.schemas import SOURCE_FILE
from kerbside.sources.tables import table_path

MODEL_PATH_CONFIG_KEY = "spark.kerbside.fareModel"


def resolve_model_path(spark: SparkSession, data_dir: str) -> str:
    """Return the configured model path, or train and save a new model and return its path."""
    if model_path := spark.conf.get(MODEL_PATH_CONFIG_KEY, None):
        return model_path
    model_path = unique_shared_path(spark, "fare-model")
    fit = training.tip_free_fit(track_test=False)
    with scratch_folder(spark, "examples") as scratch_dir:
        fit_result = training.fit_fare_model(
            load_clean_trips(spark, data_dir), scratch_dir, fit
        )
    fit_result.model.save(spark, model_path)
    return model_path


def train_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the fare model with early stopping, save it and return its holdout error."""
    clean_dir = create_clean_folder(spark, data_dir)
    return training.train_fare_model(
        spark, clean_dir, unique_shared_path(spark, "fare-model")
    )


def score_fare_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scoring request with its validation status and, if valid, its predicted fare."""
    scored_requests = scoring.score_requests(
        spark,
        resolve_model_path(spark, data_dir),
        table_path(data_dir, "score_requests"),
        unique_shared_path(spark, "scores"),
    )
    return scored_requests.drop("received_at")


def quote_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote request with its zones, distance, duration, status and predicted fare."""
    input_tables = ("zone_shapes", "quote_requests", "route_responses")
    scored_quotes = scoring.quote_fares(
        spark,
        resolve_model_path(spark, data_dir),
        *(table_path(data_dir, name) for name in input_tables),
        unique_shared_path(spark, "quotes"),
    )
    route_columns = ("pulocationid", "dolocationid", "trip_distance", "duration")
    return scored_quotes.select("quote_id", *route_columns, "status", "predicted_fare")


def fare_trip_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score historical trips with the saved model, adding each trip's split and residual."""
    model = FareModel.load(spark, resolve_model_path(spark, data_dir))
    examples = with_split_buckets(
        build_training_examples(load_clean_trips(spark, data_dir))
    )
    predictions = model.score(examples.withColumn("split", split_name()).drop("lot"))
    return predictions.withColumn("residual", col(TARGET) - col("predicted_fare"))


def fare_error_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's test set error and bias per pickup borough."""
    model = FareModel.load(spark, resolve_model_path(spark, data_dir))
    examples = with_split_buckets(
        build_training_examples(load_clean_trips(spark, data_dir))
    )
    examples = write_table(examples, unique_shared_path(spark, "examples"))
    return evaluation.error_by_borough(
        model, examples, *load_location_dimensions(spark, data_dir)
    )


def fare_latest_month_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest file's trips with a model trained on the earlier files."""
    latest_file = load_raw_trips(spark, data_dir).agg(F.max(SOURCE_FILE)).first()[0]
    return training.backtest(
        load_clean_trips(spark, data_dir),
        latest_file,
        unique_shared_path(spark, "backtest"),
    )


def _search_scores(spark: SparkSession, data_dir: str, search: Search) -> DataFrame:
    with scratch_folder(spark, "examples") as scratch_dir:
        return (
            Study.prepare(load_clean_trips(spark, data_dir), scratch_dir)
            .search(search)
            .scores(spark)
        )


def fare_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate 12 combinations of tree count, learning rate and depth over five folds."""
    return _search_scores(spark, data_dir, FIXED_TREES_SEARCH)


def fare_grid_search_early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate six combinations of learning rate and depth over three folds.

    Uses deeper trees than `fare_grid_search`, with early stopping in every fit.
    """
    return _search_scores(spark, data_dir, EARLY_STOP_SEARCH).select(
        "learning_rate",
        "max_depth",
        "n_examples",
        "cv_rmse",
        "is_best",
        "n_trees",
        "test_rmse",
    )


def fare_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final model's train and validation error after each tree, on plausible trips."""
    with scratch_folder(spark, "examples") as scratch_dir:
        return Study.prepare(
            load_clean_trips(spark, data_dir), scratch_dir
        ).final_curve()


def fare_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gain-based feature importance for the study's final model."""
    with scratch_folder(spark, "examples") as scratch_dir:
        study = Study.prepare(load_clean_trips(spark, data_dir), scratch_dir)
        return evaluation.feature_importance(
            spark, FareModel.of(study.final_fit(), study.binning)
        )


def fare_model_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both grid searches and the final fit on one test set and write the full results."""
    return run_study(
        spark, create_clean_folder(spark, data_dir), unique_shared_path(spark, "study")
    )
