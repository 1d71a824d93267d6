"""The snowflake-schema warehouse: one Parquet directory per table under a common root.

The two incrementally loaded tables, ``fact_trips`` and ``dim_time``, have metadata columns that
:meth:`Warehouse.read` omits. ``year_month`` is the partition column, so a merge reads only the
affected months. ``first_file`` is the source file whose logged merge inserted the row.
``wide_passenger_count`` distinguishes facts that differ only in a count that overflows 32 bits.
Only one job may write to a warehouse at a time.
"""

import logging
from collections.abc import Collection, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from kerbside.errors import InputError, WriteError
from kerbside.functions.clock import year_month
from kerbside.functions.frames import create_local_dataframe
from kerbside.runtime import append_to, read_if_present, run_concurrently
from kerbside.schemas import (
    LOAD_LOG,
    MONTH,
    PICKUP,
    WAREHOUSE_TABLES,
    WIDE_PASSENGER_COUNT,
    extend_schema,
)
from kerbside.sources.files import exists, join_path, read_marker, write_marker
from kerbside.sources.replacing import Replaceable
from kerbside.task_sizes import unsorted_writes

log = logging.getLogger(__name__)

_TABLE_SCHEMAS = {**WAREHOUSE_TABLES, "load_log": LOAD_LOG}
_PARTITION_TIME_COLUMNS = {"fact_trips": PICKUP, "dim_time": "full_datetime"}
_NULL_MONTH_PARTITION = f"{MONTH}=__HIVE_DEFAULT_PARTITION__"
_STATE_FILE = "_state.json"


@dataclass(frozen=True)
class Warehouse:
    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return join_path(self.root, table)

    def create(self, tables: Collection[str] = tuple(WAREHOUSE_TABLES)) -> None:
        """Create any missing tables as empty tables with their declared schemas."""

        def create_table(table: str) -> None:
            path = self.path(table)
            if not exists(self.spark, path):
                if table in _PARTITION_TIME_COLUMNS:
                    path = join_path(path, _NULL_MONTH_PARTITION)
                self._empty(table).drop(MONTH).write.parquet(path)

        run_concurrently(self.spark, create_table, tables)

    def read(self, table: str) -> DataFrame:
        """Read a table's declared columns. Rows appended later do not appear in the DataFrame."""
        return self.read_stored(table).select(*_TABLE_SCHEMAS[table].names)

    def read_stored(
        self, table: str, months: Collection[int] | None = None
    ) -> DataFrame:
        """Read a table with its metadata columns, optionally pruned to the given months."""
        path = Replaceable(self.spark, self.root, table).readable()
        df = read_if_present(self.spark, path, _stored_schema(table))
        return df if months is None else df.filter(col(MONTH).isin(list(months)))

    def snapshot(
        self, required: Collection[str] = ("fact_trips",)
    ) -> dict[str, DataFrame]:
        """Return a snapshot of all seven tables, treating missing optional tables as empty.

        Raises ``InputError`` if a reload is incomplete or a required table is missing.
        """
        self.require_complete()
        existing_tables = self.stored_tables(required)
        if missing_tables := [
            table for table in required if table not in existing_tables
        ]:
            raise InputError(
                f"there is no warehouse with {', '.join(missing_tables)} at {self.root}"
            )
        return {table: self.read(table) for table in WAREHOUSE_TABLES}

    def stored_tables(self, tables: Collection[str]) -> set[str]:
        return {table for table in tables if exists(self.spark, self.path(table))}

    def require_complete(self) -> None:
        state_path = self.path(_STATE_FILE)
        if exists(self.spark, state_path) and read_marker(self.spark, state_path) != {
            "complete": True
        }:
            raise InputError(
                f"the last load of {self.root} did not finish; run it again"
            )

    @contextmanager
    def reloading(self) -> Iterator[None]:
        """Mark the warehouse as incomplete until the block exits successfully."""
        write_marker(self.spark, self.path(_STATE_FILE), {"complete": False})
        yield
        write_marker(self.spark, self.path(_STATE_FILE), {"complete": True})

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite a table.

        Until the write succeeds, reads of small, unpartitioned tables return the previous
        version, if there is one. Other reads of the table raise ``InputError``.
        """
        backup_tables = [] if table in _PARTITION_TIME_COLUMNS else [table]
        with self._writing(table), Replaceable(self.spark, self.root, table).replacing(
            backup_tables
        ):
            _writer(table, df).parquet(self.path(table), "overwrite")

    def append(self, table: str, df: DataFrame, clustered: bool = False) -> None:
        """Append rows. Set ``clustered`` if each DataFrame partition holds only a few months."""
        with self._writing(table), (
            unsorted_writes(self.spark) if clustered else nullcontext()
        ):
            append_to(self.path(table), _writer(table, df, clustered))

    def clear(self, table: str) -> None:
        if exists(self.spark, self.path(table)):
            self.replace(table, self._empty(table))

    def _empty(self, table: str) -> DataFrame:
        return create_local_dataframe(self.spark, [], _stored_schema(table))

    @contextmanager
    def _writing(self, table: str) -> Iterator[None]:
        try:
            yield
        except (Py4JJavaError, PySparkException) as error:
            log.error("could not write %s in %s", table, self.root)
            raise WriteError(f"could not write {table} in {self.root}") from error


def month_partitioned_writer(df: DataFrame, clustered: bool = False) -> DataFrameWriter:
    """Return a writer partitioned by month.

    Rebalancing avoids small files and, unlike repartitioning, splits skewed months. The shuffle is
    skipped if the rows are already ``clustered`` by month.
    """
    return (df if clustered else df.hint("rebalance", MONTH)).write.partitionBy(MONTH)


def _writer(table: str, df: DataFrame, clustered: bool = False) -> DataFrameWriter:
    """Return a writer for the table's stored schema, filling missing metadata columns with null."""
    source_columns = {*df.columns, *_TABLE_SCHEMAS[table].names}
    columns = [
        (col(f.name) if f.name in source_columns else lit(None))
        .cast(f.dataType)
        .alias(f.name)
        for f in _stored_schema(table)
    ]
    if table not in _PARTITION_TIME_COLUMNS:
        return df.select(*columns).write
    output_df = df.select(*columns).withColumn(
        MONTH, year_month(_PARTITION_TIME_COLUMNS[table])
    )
    return month_partitioned_writer(output_df, clustered).option(
        "partitionOverwriteMode", "static"
    )


def _stored_schema(table: str) -> StructType:
    if table not in _PARTITION_TIME_COLUMNS:
        return _TABLE_SCHEMAS[table]
    overflow_columns = (
        {WIDE_PASSENGER_COUNT: LongType()} if table == "fact_trips" else {}
    )
    return extend_schema(
        _TABLE_SCHEMAS[table],
        **overflow_columns,
        first_file=StringType(),
        year_month=IntegerType(),
    )
