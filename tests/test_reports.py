import json

import pytest

from kerbside.errors import InputError
from kerbside.plans import reports
from kerbside.queries import dashboard
from tests.comparing import assert_same_rows


def test_refresh_dashboard_raises_on_missing_warehouse(spark, tmp_path):
    with pytest.raises(InputError, match="no warehouse"):
        reports.refresh_dashboard(
            spark, str(tmp_path / "mistyped"), str(tmp_path / "out")
        )


def test_borough_metrics_returns_selected_role_and_metric(spark, small_dir):
    all_metrics_df = dashboard.borough_metrics(spark, small_dir)
    selected_df = dashboard.borough_metrics(
        spark, small_dir, role="dropoff", metric="avg_tip"
    )
    assert selected_df.columns == ["role", "borough_name", "trips", "avg_tip"]
    assert_same_rows(
        selected_df,
        all_metrics_df.filter("role = 'dropoff'").select(selected_df.columns),
    )
    trip_counts = [row.trips for row in selected_df.collect()]
    assert trip_counts == sorted(trip_counts, reverse=True)


@pytest.mark.parametrize(
    "breakdown",
    [
        dashboard.ratecode_breakdown,
        dashboard.vendor_breakdown,
        dashboard.payment_breakdown,
    ],
)
def test_breakdown_is_sorted_by_selected_metric(spark, small_dir, breakdown):
    means = [mean for _, mean in breakdown(spark, small_dir, "avg_revenue").collect()]
    assert means == sorted(means, reverse=True)
    with pytest.raises(ValueError, match="unknown metric"):
        breakdown(spark, small_dir, "sum(total_amount)")


def test_borough_metrics_raises_on_unknown_role(spark, small_dir):
    with pytest.raises(ValueError, match="unknown role"):
        dashboard.borough_metrics(spark, small_dir, role="pulocationid")
