import math
from dataclasses import replace
from statistics import fmean, median

import pytest
from kerbside.plans import training
from kerbside.queries import fares, features, quotes
from kerbside.queries.common import create_clean_folder
from kerbside.schemas import QUOTE_REQUESTS
from tests.comparing import sorted_rows


@pytest.fixture(scope="module")
def trained(spark, small_dir, tmp_path_factory):
    model_path = str(tmp_path_factory.mktemp("fare") / "model")
    report = training.train_fare_model(
        spark, create_clean_folder(spark, small_dir), model_path
    )
    return model_path, report.first()


@pytest.fixture
def model(trained, setting):
    setting(fares.MODEL_PATH_CONFIG_KEY, trained[0])
    return trained[0]


@pytest.fixture
def report(trained):
    return trained[1]


def test_borough_errors_aggregate_to_overall_rmse(spark, small_dir, model, report):
    boroughs = fares.fare_error_by_borough(spark, small_dir).collect()
    evaluated = [row for row in boroughs if row.n_test]
    assert sum(row.n_examples for row in boroughs) == report.n_examples
    assert sum(row.n_test for row in boroughs) == report.n_test
    assert all(abs(row.bias) <= row.test_rmse for row in evaluated)
    sum_squared_errors = sum(row.n_test * row.test_rmse**2 for row in evaluated)
    assert sum_squared_errors / report.n_test == pytest.approx(report.test_rmse**2)


def test_unmatched_locations_are_grouped_under_null_borough(spark, awkward_dir, model):
    boroughs = fares.fare_error_by_borough(spark, awkward_dir).select(
        "borough_id", "borough_name"
    )
    assert sorted_rows(boroughs) == [
        (1, "North"),
        (2, "South"),
        (3, "North"),
        (4, None),
        (None, None),
    ]


def assert_priced_exactly_when_ok(rows):
    for row in rows:
        is_priced = row.predicted_fare is not None and math.isfinite(row.predicted_fare)
        assert is_priced if row.status == "ok" else row.predicted_fare is None


def test_quoted_fares_are_close_to_historical_means(spark, small_dir, model):
    historical_fares = {}
    for row in features.training_features(spark, small_dir).dropna().collect():
        historical_fares.setdefault(
            (row.ratecodeid, int(row.trip_distance)), []
        ).append(row.final_amount)
    rate_codes = dict(
        quotes.quote_features(spark, small_dir)
        .select("quote_id", "ratecodeid")
        .collect()
    )
    predictions = fares.quote_fares(spark, small_dir).collect()
    assert len(predictions) == len(rate_codes)
    assert_priced_exactly_when_ok(predictions)
    relative_errors = [
        abs(row.predicted_fare / fmean(historical_fares[key]) - 1)
        for row in predictions
        if row.status == "ok"
        and (key := (rate_codes[row.quote_id], int(row.trip_distance)))
        in historical_fares
    ]
    assert median(relative_errors) < 0.25


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (fares.train_fare_model, 1),
        (fares.fare_trip_predictions, 0),
        (fares.fare_error_by_borough, 0),
        (fares.fare_latest_month_backtest, 0),
        (fares.fare_grid_search, 12),
        (fares.fare_grid_search_early_stop, 6),
        (fares.fare_learning_curve, 0),
        (fares.fare_feature_importance, 9),
        (fares.fare_model_study, 3),
    ],
)
def test_model_queries_handle_empty_tables(spark, empty_dir, query, rows):
    assert query(spark, empty_dir).count() == rows
