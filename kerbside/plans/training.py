"""Jobs that fit the fare model: production training and a backtest on the latest file."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if

from kerbside.functions.frames import create_local_dataframe
from kerbside.model.binning import fit_binning
from kerbside.model.boosting import boost
from kerbside.model.evaluation import (
    error_summary,
    median_absolute_error,
    root_mean_squared_error,
)
from kerbside.model.fare_model import FareModel
from kerbside.model.fits import Booster, BoostingParams, Fit
from kerbside.model.shards import TRAIN, VALIDATION
from kerbside.operators.features import (
    TARGET,
    build_training_examples,
    build_training_features,
    vocabulary,
)
from kerbside.operators.splitting import (
    BACKTEST_TRAIN_BUCKETS,
    BACKTEST_VALIDATION_BUCKETS,
    TEST_BUCKETS,
    TRAIN_BUCKETS,
    VALIDATION_BUCKETS,
    in_bucket_range,
    with_split_buckets,
)
from kerbside.plans.findings import log_rows
from kerbside.runtime import checkpoint, scratch_folder, write_table
from kerbside.schemas import SOURCE_FILE
from kerbside.sources.clean_folder import read_clean
from kerbside.sources.files import require_no_input_overlap

log = logging.getLogger(__name__)

DEFAULT_PARAMS = BoostingParams()


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model, its training history, and the stored examples with their split buckets."""

    model: FareModel
    booster: Booster
    examples: DataFrame

    def report(self) -> DataFrame:
        """Return one row with the split sizes, the number of trees kept and the test errors."""
        mean_target, n_test = self.examples.agg(
            avg(TARGET), count_if(in_bucket_range(TEST_BUCKETS))
        ).first()
        predictions = self.model.score(
            self.examples.filter(in_bucket_range(TEST_BUCKETS))
        )
        predictions = checkpoint(predictions.select(TARGET, "predicted_fare"))
        rmse = root_mean_squared_error(predictions)
        split_sizes = (
            int(self.booster.rows[TRAIN]),
            int(self.booster.rows[VALIDATION]),
            n_test,
        )
        metrics = (
            sum(split_sizes),
            *split_sizes,
            len(self.model.trees),
            mean_target,
            rmse,
            100 * rmse / mean_target if rmse is not None and mean_target else None,
            median_absolute_error(predictions),
        )
        return create_local_dataframe(
            self.examples.sparkSession,
            [metrics],
            "n_examples long, n_train long, n_validation long, n_test long, n_trees int,"
            " mean_target double, test_rmse double, rmse_pct double, test_median_error double",
        )


def tip_free_fit(
    params: BoostingParams = DEFAULT_PARAMS, track_test: bool = True
) -> Fit:
    """Configure a fit on the training set with early stopping on the validation set.

    ``track_test`` also records the test error after each tree. It does not affect the model.
    """
    return Fit(
        TARGET,
        params,
        TRAIN_BUCKETS,
        VALIDATION_BUCKETS,
        TEST_BUCKETS if track_test else (),
    )


def fit_fare_model(
    clean_trips: DataFrame, examples_folder: str, fit_config: Fit
) -> TrainingResult:
    """Build and split the examples, write them to a folder, and fit with early stopping."""
    examples = write_table(
        with_split_buckets(build_training_examples(clean_trips)), examples_folder
    )
    # A category with no training rows behaves like an unseen one, so including it is not leakage.
    categories = vocabulary(build_training_features(clean_trips))
    binning = fit_binning(
        examples.filter(in_bucket_range(fit_config.train_lots)), categories
    )
    (booster,) = boost(examples, binning, [fit_config])
    return TrainingResult(FareModel.of(booster, binning), booster, examples)


def train_fare_model(
    spark: SparkSession,
    clean_folder: str,
    model: str,
    params: BoostingParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Train the fare model on the clean folder, save it, and report its holdout error."""
    require_no_input_overlap(spark, model, clean_folder)
    fit_config = tip_free_fit(params, track_test=False)
    with scratch_folder(spark, "examples") as folder:
        result = fit_fare_model(read_clean(spark, clean_folder), folder, fit_config)
        result.model.save(spark, model)
        report = result.report()
    log_rows(log, "fare model", report)
    return report


def backtest_latest_file(
    spark: SparkSession,
    clean_folder: str,
    output: str,
    params: BoostingParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Score the latest file in the clean folder with a model trained on all the other files."""
    require_no_input_overlap(spark, output, clean_folder)
    clean_trips = read_clean(spark, clean_folder)
    return backtest(
        clean_trips, clean_trips.agg(F.max(SOURCE_FILE)).first()[0], output, params
    )


def backtest(
    clean_trips: DataFrame,
    source_file: str,
    output: str,
    params: BoostingParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Train with ``source_file`` held out, write its predictions and log the error."""
    is_holdout = col(SOURCE_FILE) == source_file
    fit_config = Fit(
        TARGET, params, BACKTEST_TRAIN_BUCKETS, BACKTEST_VALIDATION_BUCKETS
    )
    with scratch_folder(clean_trips.sparkSession, "examples") as folder:
        result = fit_fare_model(clean_trips.filter(~is_holdout), folder, fit_config)
    model = result.model
    split_sizes = result.booster.rows
    log.info(
        "fitted on %d examples and validated on %d",
        split_sizes[TRAIN],
        split_sizes[VALIDATION],
    )
    predictions = write_table(
        model.score(build_training_examples(clean_trips.filter(is_holdout))), output
    )
    log_rows(log, f"backtest on {source_file}", error_summary(predictions))
    return predictions
