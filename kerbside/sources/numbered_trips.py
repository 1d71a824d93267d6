"""The warehouse's ``numbered_trips`` table: trip facts with stable, sequential IDs.

Each load writes its own partition, then a commit marker. Only committed loads are visible, so an
interrupted load leaves no gap in the IDs, and a retry overwrites its partition.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count, takewhile

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType, LongType

from kerbside.functions.clock import year_month
from kerbside.runtime import read_if_present
from kerbside.schemas import (
    MONTH,
    NUMBERED_TRIPS,
    PICKUP,
    WIDE_PASSENGER_COUNT,
    extend_schema,
)
from kerbside.sources.files import join_path, read_marker, write_marker
from kerbside.sources.warehouse import Warehouse, month_partitioned_writer
from kerbside.task_sizes import unsorted_writes

TABLE = "numbered_trips"

_STORED_SCHEMA = extend_schema(
    NUMBERED_TRIPS,
    **{WIDE_PASSENGER_COUNT: LongType(), "load": IntegerType(), MONTH: IntegerType()},
)


@dataclass(frozen=True)
class NumberedTrips:
    """A snapshot of the table at the time it was opened."""

    warehouse: Warehouse
    loads: Sequence[dict]

    @classmethod
    def of(cls, warehouse: Warehouse) -> "NumberedTrips":
        markers = (
            read_marker(warehouse.spark, _marker(warehouse, load_id))
            for load_id in count()
        )
        return cls(warehouse, list(takewhile(bool, markers)))

    @property
    def files(self) -> list[str]:
        return [name for load in self.loads for name in load["files"]]

    @property
    def last_id(self) -> int:
        return sum(load["facts"] for load in self.loads)

    def read(self) -> DataFrame:
        return self.read_stored().select(*NUMBERED_TRIPS.names)

    def read_stored(self) -> DataFrame:
        """Read the committed rows, including metadata columns."""
        df = read_if_present(
            self.warehouse.spark, self.warehouse.path(TABLE), _STORED_SCHEMA
        )
        return df.filter(col("load") < len(self.loads))

    @contextmanager
    def adding(self, facts_df: DataFrame, files: Sequence[str]) -> Iterator[DataFrame]:
        """Append new facts from ``files``, offsetting their 1-based IDs by the highest stored ID.

        Yields the written rows and commits them when the block exits successfully. ID assignment
        keeps each monthly file's facts clustered, so the write needs no additional shuffle.
        """
        spark = self.warehouse.spark
        load_id = len(self.loads)
        load_dir = join_path(self.warehouse.path(TABLE), f"load={load_id}")
        df = facts_df.withColumns(
            {"id": col("id") + self.last_id, MONTH: year_month(PICKUP)}
        )
        writer = month_partitioned_writer(df, clustered=True).option(
            "partitionOverwriteMode", "static"
        )
        with unsorted_writes(spark):
            writer.parquet(load_dir, "overwrite")
        stored_df = spark.read.schema(df.schema).parquet(load_dir)
        yield stored_df
        write_marker(
            spark,
            _marker(self.warehouse, load_id),
            {"files": files, "facts": stored_df.count()},
        )


def _marker(warehouse: Warehouse, load_id: int) -> str:
    return join_path(warehouse.path(TABLE), f"_load-{load_id}.json")
