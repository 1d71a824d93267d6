"""Look up and run predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators.metrics import resolve_choices
from kerbside.queries import (
    dashboard,
    exploration,
    fares,
    features,
    ingestion,
    quality,
    quotes,
    streams,
    warehouse,
    zones,
)
from kerbside.runtime import write_table
from kerbside.sources.files import require_no_input_overlap

_QUERY_MODULES = (
    ingestion,
    quality,
    warehouse,
    dashboard,
    exploration,
    zones,
    quotes,
    features,
    fares,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Collect the query modules' public functions that return a DataFrame, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and function.__annotations__["return"] is DataFrame
        and not name.startswith("_")
    }


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a predefined query over a folder of input tables and optionally write the result."""
    queries = all_queries()
    (name,) = resolve_choices("query", name, queries)
    if output is None:
        return queries[name](spark, data_dir)
    require_no_input_overlap(spark, output, data_dir)
    return write_table(queries[name](spark, data_dir), output)
