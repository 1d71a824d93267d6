"""Test the built-in model queries on the provided datasets with their default hyperparameters."""

from itertools import pairwise, product
from statistics import fmean, median, pstdev

import pytest

from kerbside.operators.features import FEATURES, build_training_examples
from kerbside.queries import fares, features
from kerbside.queries.common import load_clean_trips


@pytest.fixture(scope="module")
def study(spark, small_dir):
    return {
        row.stage: row for row in fares.fare_model_study(spark, small_dir).collect()
    }


def test_every_study_stage_outperforms_mean_baseline(study):
    assert list(study) == ["grid", "grid_early_stop", "final"]
    assert all(row.test_rmse < 0.6 * row.sd_target for row in study.values())
    assert (study["final"].learning_rate, study["final"].max_depth) == (0.1, 8)


@pytest.mark.parametrize(
    ("query", "stage", "grid"),
    [
        (fares.fare_grid_search, "grid", [(100, 200), (0.01, 0.1), (4, 6, 8)]),
        (
            fares.fare_grid_search_early_stop,
            "grid_early_stop",
            [(0.05, 0.1), (8, 10, 12)],
        ),
    ],
)
def test_search_covers_grid_and_best_candidate_matches_study(
    spark, small_dir, study, query, stage, grid
):
    rows = query(spark, small_dir).collect()
    assert sorted(row[: len(grid)] for row in rows) == list(product(*grid))
    assert {row.n_examples for row in rows} == {
        features.realistic_trips(spark, small_dir).count()
    }
    (best,) = (row for row in rows if row.is_best or row.test_rmse is not None)
    assert best.cv_rmse == min(row.cv_rmse for row in rows)
    for column in ("n_trees", "learning_rate", "max_depth", "test_rmse"):
        assert best[column] == pytest.approx(study[stage][column])


def test_learning_curve_stops_ten_rounds_after_best_iteration(spark, medium_dir):
    curve = sorted(fares.fare_learning_curve(spark, medium_dir).collect())
    (best,) = (row for row in curve if row.is_best)
    assert [row.iteration for row in curve] == list(range(1, best.iteration + 11))
    assert best == min(curve, key=lambda row: row.validation_rmse)
    assert all(
        previous.train_rmse >= current.train_rmse
        for previous, current in pairwise(curve)
    )
    targets = features.realistic_trips(spark, medium_dir).selectExpr(
        "total_amount - tip_amount"
    )
    targets = [target for (target,) in targets.dropna().collect()]
    assert best.n_examples == len(targets) > 20_000
    assert best.validation_rmse < 0.6 * pstdev(targets)


def test_distance_duration_and_rate_code_dominate_feature_importance(spark, small_dir):
    rows = fares.fare_feature_importance(spark, small_dir).orderBy("position").collect()
    assert [row.position for row in rows] == list(range(1, len(FEATURES) + 1))
    assert rows == sorted(rows, key=lambda row: (-row.mean_gain, row.feature))
    gain_shares = {row.feature: row.gain_share for row in rows}
    assert gain_shares.keys() == set(FEATURES) and sum(
        gain_shares.values()
    ) == pytest.approx(1)
    assert (
        gain_shares["trip_distance"]
        + gain_shares["duration"]
        + gain_shares["ratecodeid"]
        > 0.5
    )


def test_latest_month_backtest_halves_error_of_mean_baseline(spark, small_dir):
    clean_df = load_clean_trips(spark, small_dir)
    is_latest = (
        clean_df.source_file == clean_df.selectExpr("max(source_file)").first()[0]
    )
    baseline_fare = fmean(
        row.final_amount
        for row in build_training_examples(clean_df.filter(~is_latest)).collect()
    )
    predictions = fares.fare_latest_month_backtest(spark, small_dir).collect()
    assert (
        len(predictions) == build_training_examples(clean_df.filter(is_latest)).count()
    )
    median_abs_error = median(
        abs(row.predicted_fare - row.final_amount) for row in predictions
    )
    assert (
        median_abs_error
        <= median(abs(baseline_fare - row.final_amount) for row in predictions) / 2
    )
