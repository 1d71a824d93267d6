import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from kerbside.operators.cleaning import (
    filter_clean_trips,
    filter_plausible_trips,
    filter_rejected_trips,
)
from tests.comparing import assert_same_rows
from tests.samples import (
    INVALID_TRIPS_BY_RULE,
    make_edge_case_trips,
    make_df,
    make_trip,
)


def part_file_mtimes(directory: Path) -> dict[Path, int]:
    return {file: file.stat().st_mtime_ns for file in directory.rglob("part-*")}


def test_each_invalid_trip_fails_only_the_expected_rule(spark):
    trips = [
        invalid_trip | {"source_file": rule}
        for rule, invalid_trip in INVALID_TRIPS_BY_RULE.items()
    ]
    rejected_df = filter_rejected_trips(make_df(spark, [*trips, make_trip()])).select(
        "source_file", "failed_rules"
    )
    assert_same_rows(rejected_df, [(rule, rule) for rule in INVALID_TRIPS_BY_RULE])


def test_union_of_clean_and_rejected_trips_equals_raw_trips(spark):
    raw_df = make_df(spark, make_edge_case_trips())
    assert_same_rows(
        filter_clean_trips(raw_df).union(
            filter_rejected_trips(raw_df).drop("failed_rules")
        ),
        raw_df,
    )


def test_plausibility_bounds_are_exclusive(spark):
    in_range = make_trip(
        fare_amount=2.51, trip_distance=49.9, passenger_count=6, pulocationid=263
    )
    out_of_range = [
        *(make_trip(fare_amount=fare) for fare in (2.5, 150.0, math.nan)),
        *(make_trip(trip_distance=miles) for miles in (50.0, math.nan)),
        make_trip(passenger_count=7),
        make_trip(dolocationid=264),
    ]
    assert_same_rows(
        filter_plausible_trips(make_df(spark, [in_range, *out_of_range])),
        make_df(spark, [in_range]),
    )
