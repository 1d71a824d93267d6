import math
import random
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from kerbside.functions.frames import create_local_dataframe
from kerbside.operators.statistics import (
    QUANTILES,
    approximate_quantiles,
    count_values,
    density_curve,
    histogram,
    deterministic_sample,
)
from kerbside.queries.common import load_clean_trips, facts_of
from kerbside.queries.dashboard import (
    AMOUNT_CORRELATIONS_SQL,
    correlation_sample,
    sampled_amount_correlations,
)
from kerbside.queries.exploration import approx_amount_quantiles, zone_flow_steady_state
from kerbside.queries.quality import approx_warehouse_sizes
from tests.comparing import assert_same_rows, sorted_rows

DATA_DIR_FIXTURES = ["medium_dir", "awkward_dir", "empty_dir"]


def test_constant_values_fall_in_first_bin_and_have_no_density_curve(spark):
    value_counts = count_values(
        create_local_dataframe(
            spark, [(7.0,), (7.0,), (1000.0,)], "total_amount double"
        )
    )
    assert_same_rows(
        histogram(value_counts), [(i, 7.0, 7.0, 0 if i else 2) for i in range(50)]
    )
    assert density_curve(value_counts).isEmpty()


def test_deterministic_sample_ignores_duplicate_rows(spark):
    unique_df = spark.range(50_000)
    skewed_df = unique_df.union(spark.range(100_000).select(col("id") % 3))
    assert_same_rows(
        deterministic_sample(skewed_df, 200), deterministic_sample(unique_df, 200)
    )


def test_sampled_correlations_match_pandas(spark, medium_dir):
    expected = correlation_sample(spark, medium_dir).toPandas().corr().stack()
    assert_same_rows(
        sampled_amount_correlations(spark, medium_dir).drop("pairs"),
        [(*pair, float(value)) for pair, value in expected.items()],
    )


def nan_last_sort_key(value):
    return (True, 0) if math.isnan(value) else (False, value)


def assert_quantile_ranks_within_tolerance(row, values):
    values = sorted(nan_last_sort_key(value) for value in values if value is not None)
    assert row.n_values == len(values)
    for name, probability in QUANTILES.items():
        if not values:
            assert row[name] is None
            continue
        estimate = nan_last_sort_key(row[name])
        tolerance = 0.001 * len(values) + 1
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= probability * len(values)
            <= max_rank + tolerance
        )


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_quantiles_per_rate_code_are_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    facts = facts_of(spark, data_dir).collect()
    quantile_rows = approx_amount_quantiles(spark, data_dir).collect()
    assert len(quantile_rows) == 4 * len({fact.ratecodeid for fact in facts})
    for row in quantile_rows:
        values = [
            fact[row.measure] for fact in facts if fact.ratecodeid == row.ratecodeid
        ]
        assert_quantile_ranks_within_tolerance(row, values)


def test_quantiles_are_within_rank_tolerance_when_group_exceeds_sketch_size(spark):
    count = 2_000_000
    sorted_df = spark.range(0, count, 1, 7).selectExpr("1 AS key", "double(id) AS x")
    (row,) = approximate_quantiles(sorted_df, "key", ["x"]).collect()
    for name, probability in QUANTILES.items():
        assert row[name] == pytest.approx(probability * count, abs=0.001 * count)


def test_quantiles_sort_nan_after_infinity(spark):
    groups = {
        1: [math.nan] * 5 + [math.inf] * 15 + list(map(float, range(80))),
        2: [None],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    repartitioned_df = create_local_dataframe(
        spark, rows, "key int, x double"
    ).repartition(4)
    for row in approximate_quantiles(repartitioned_df, "key", ["x"]).collect():
        assert_quantile_ranks_within_tolerance(row, groups[row.key])


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_size_estimates_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    trips_by_file = defaultdict(list, {None: []})
    for row in load_clean_trips(spark, data_dir).collect():
        trips_by_file[row.source_file].append(row[:-1])
        trips_by_file[None].append(row[:-1])
    estimates = approx_warehouse_sizes(spark, data_dir).collect()
    assert Counter(row.source_file for row in estimates) == Counter(
        trips_by_file.keys()
    )
    for row in estimates:
        trips = trips_by_file[row.source_file]
        timestamps = {timestamp for trip in trips for timestamp in trip[1:3]}
        assert row.clean_rows == len(trips)
        assert row.est_facts == pytest.approx(len(set(trips)), rel=0.05, abs=2)
        assert row.est_times == pytest.approx(len(timestamps), rel=0.05, abs=2)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
def test_steady_state_matches_power_iteration(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    trips = sorted_rows(
        facts_of(spark, data_dir).select("pulocationid", "dolocationid")
    )
    departures = Counter(src for src, _ in trips)
    arrivals = Counter(dst for _, dst in trips)
    zones = departures.keys() | arrivals.keys()
    distribution = {zone: 1 / len(zones) for zone in zones}
    for _ in range(200):
        inflow = dict.fromkeys(zones, 0.0)
        for src, dst in trips:
            inflow[dst] += 0.85 * distribution[src] / departures[src]
        teleport_mass = 1 - sum(inflow.values())
        distribution = {
            zone: inflow[zone] + teleport_mass / len(zones) for zone in zones
        }
    assert_same_rows(
        zone_flow_steady_state(spark, data_dir),
        [
            (zone, departures[zone], arrivals[zone], distribution[zone])
            for zone in zones
        ],
    )
