import json
import math
from pathlib import Path

import pytest
from kerbside.operators import dashboard
from kerbside.operators.dimensions import with_pickup_calendar
from kerbside.operators.facts import (
    build_time_dimension,
    to_facts,
    to_report_facts,
    with_sequential_id,
)
from kerbside.queries.common import facts_of
from kerbside.schemas import TRIP_COLUMNS
from kerbside.sources.warehouse import Warehouse
from kerbside.streaming.trips import follow_and_load
from tests.comparing import assert_same_rows
from tests.samples import (
    make_edge_case_trips,
    make_df,
    make_trip,
    write_tables,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def assert_warehouse_matches_trips(warehouse, clean_trips):
    assert_same_rows(warehouse.read("fact_trips"), to_facts(clean_trips))
    assert_same_rows(warehouse.read("dim_time"), build_time_dimension(clean_trips))


def test_fingerprint_deduplication_matches_exact_deduplication(spark):
    swapped_nulls = [
        make_trip(extra=None, mta_tax=1.0),
        make_trip(extra=1.0, mta_tax=None),
    ]
    equivalent_floats = [
        make_trip(extra=value) for value in (0.0, -0.0, math.nan, -math.nan)
    ]
    single_nulls = [make_trip(**{name: None}) for name in TRIP_COLUMNS]
    trips = make_df(
        spark, make_edge_case_trips() + swapped_nulls + equivalent_floats + single_nulls
    ).repartition(3)
    assert_same_rows(to_report_facts(trips), to_facts(trips))


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
def test_sequential_ids_are_contiguous_and_independent_of_partitioning(
    spark, request, setting, tables
):
    facts = facts_of(spark, request.getfixturevalue(tables))
    rows_with_ids = with_sequential_id(facts).collect()
    assert sorted(row.id for row in rows_with_ids) == list(
        range(1, len(rows_with_ids) + 1)
    )
    assert_same_rows([row[1:] for row in rows_with_ids], facts)
    setting("spark.sql.shuffle.partitions", "37")
    assert_same_rows(with_sequential_id(facts.repartition(5)), rows_with_ids)


def test_trips_by_hour_matches_time_dimension_join(spark, awkward_dir):
    facts = facts_of(spark, awkward_dir)
    expected = (
        with_pickup_calendar(facts, build_time_dimension(facts)).groupBy("hour").count()
    )
    assert_same_rows(dashboard.trips_by_hour(facts), expected)
