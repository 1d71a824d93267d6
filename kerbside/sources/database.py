"""JDBC access to a relational database, for reporting tools that cannot read Parquet."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from functools import cached_property

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    from_json,
    octet_length,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import DataType, DoubleType, StringType, StructType

from kerbside.errors import ConfigurationError
from kerbside.functions.numbers import is_finite
from kerbside.runtime import is_local_mode, scratch_folder
from kerbside.sources.files import hadoop_path

log = logging.getLogger(__name__)

# Every session config with this prefix is passed to Spark's JDBC source: url, user, password, ...
JDBC_CONFIG_PREFIX = "spark.kerbside.jdbc."

_DEFAULT_CONNECTIONS = 8
_NON_FINITE_COLUMN = "non_finite_values"
_DERBY_MAX_VARCHAR_LENGTH = 32_672


@dataclass(frozen=True)
class Database:
    """A JDBC database. Column names use its native identifier case, so SQL needs no quoting.

    Derby cannot store NaN or infinity. These values are written as null, and the affected rows
    are copied to ``<table>_non_finite`` along with their original values.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def connections(self) -> int:
        """The maximum number of concurrent JDBC connections."""
        return int(self.options.get("numPartitions", _DEFAULT_CONNECTIONS))

    def replace(self, table: str, df: DataFrame) -> None:
        """Drop and recreate a table with the DataFrame's schema and rows."""
        if self._is_derby and (
            double_columns := _columns_of_type(df.schema, DoubleType())
        ):
            encoded_df = _encode_non_finite(df, double_columns)
            side_table = f"{table}_non_finite"
            non_finite_df = encoded_df.filter(col(_NON_FINITE_COLUMN).isNotNull())
            if self._has_table(side_table) or not non_finite_df.isEmpty():
                self._write(side_table, non_finite_df)
            df = encoded_df.drop(_NON_FINITE_COLUMN)
        self._write(table, df)

    def add_primary_key(self, table: str, column: str) -> None:
        self._execute(f"ALTER TABLE {table} ALTER COLUMN {column} SET NOT NULL")
        self._execute(f"ALTER TABLE {table} ADD PRIMARY KEY ({column})")

    def add_index(self, table: str, column: str) -> None:
        self._execute(f"CREATE INDEX {table}_{column} ON {table} ({column})")

    def read(
        self,
        table: str,
        schema: StructType,
        partition_column: str | None = None,
        bounds: range = range(1),
    ) -> DataFrame:
        """Read a table, in parallel if given an integer ``partition_column`` and its ``bounds``."""
        options = {"preferTimestampNTZ": "true", "fetchsize": "10000", **self.options}
        partition_args = (
            (partition_column, bounds.start, bounds.stop, self.connections)
            if partition_column
            else ()
        )
        df = self.spark.read.jdbc(self.url, table, *partition_args, properties=options)
        if self._is_derby and self._has_table(f"{table}_non_finite"):
            non_finite_df = self.spark.read.jdbc(
                self.url, f"{table}_non_finite", properties=options
            )
            decoded_df = _decode_non_finite(
                non_finite_df, _columns_of_type(schema, DoubleType())
            )
            df = df.exceptAll(non_finite_df.drop(_NON_FINITE_COLUMN)).union(decoded_df)
        return df.select(*(col(c.name).cast(c.dataType).alias(c.name) for c in schema))

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    @cached_property
    def _names_are_upper_case(self) -> bool:
        with self._connection() as connection:
            return connection.getMetaData().storesUpperCaseIdentifiers()

    def _stored_name(self, name: str) -> str:
        return name.upper() if self._names_are_upper_case else name

    def _write(self, table: str, df: DataFrame) -> None:
        df = df.toDF(*map(self._stored_name, df.columns))
        options = {
            "batchsize": "10000",
            "numPartitions": str(self.connections),
            **self.options,
        }
        varchar_columns = _short_text_columns(df) if self._is_derby else []
        if varchar_columns:
            column_types = (
                f"{name} VARCHAR({_DERBY_MAX_VARCHAR_LENGTH})"
                for name in varchar_columns
            )
            options["createTableColumnTypes"] = ", ".join(column_types)
        non_null_df, *partial_dfs = _split_by_null_columns(df, varchar_columns)
        non_null_df.write.jdbc(
            self.url, table, "overwrite", options | {"truncate": "false"}
        )
        for partial_df in partial_dfs:
            partial_df.write.jdbc(self.url, table, "append", options)

    def _has_table(self, table: str) -> bool:
        with self._connection() as connection:
            result_set = connection.getMetaData().getTables(
                None, None, self._stored_name(table), None
            )
            return result_set.next()

    def _execute(self, statement: str) -> None:
        with self._connection() as connection:
            connection.createStatement().execute(statement)

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        """Open a connection through Spark's connection factory to use the same JDBC drivers."""
        jvm = self.spark._jvm
        scala_options = jvm.PythonUtils.toScalaMap(
            {**self.options, "url": self.url, "dbtable": "none"}
        )
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            scala_options
        )
        dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        connection = dialect.createConnectionFactory(options).apply(-1)
        try:
            yield connection
        finally:
            connection.close()


@contextmanager
def open_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database configured on the session, or a temporary in-process database.

    The fallback is an embedded Derby instance that opens no port. Executors in other processes
    cannot connect to it, so a JDBC URL is required on a cluster.
    """
    options = {
        key.removeprefix(JDBC_CONFIG_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(JDBC_CONFIG_PREFIX)
    }
    if "url" in options:
        yield Database(spark, options.pop("url"), options)
        return
    if not is_local_mode(spark):
        raise ConfigurationError(
            f"set {JDBC_CONFIG_PREFIX}url to a database that executors can reach"
        )
    with scratch_folder(spark, "database") as scratch_dir:
        if not scratch_dir.startswith("file:"):
            raise ConfigurationError(
                f"set {JDBC_CONFIG_PREFIX}url; Derby cannot write to {scratch_dir}"
            )
        local_dir = hadoop_path(spark, scratch_dir)[1].toUri().getPath()
        properties = spark._jvm.java.lang.System.getProperties()
        properties.putIfAbsent("derby.stream.error.file", f"{local_dir}/derby.log")
        url = f"jdbc:derby:{local_dir}/warehouse"
        try:
            yield Database(spark, f"{url};create=true", options)
        finally:
            # Derby signals a successful shutdown by raising an exception.
            with suppress(Py4JJavaError):
                spark._jvm.java.sql.DriverManager.getConnection(f"{url};shutdown=true")


def _columns_of_type(schema: StructType, data_type: DataType) -> list[str]:
    return [column.name for column in schema if column.dataType == data_type]


def _short_text_columns(df: DataFrame) -> list[str]:
    """Return the string columns that fit Derby's VARCHAR; its CLOB does not support GROUP BY."""
    columns = _columns_of_type(df.schema, StringType())
    max_lengths = df.agg(
        count("*"), *(F.max(octet_length(name)) for name in columns)
    ).first()[1:]
    return [
        name
        for name, length in zip(columns, max_lengths)
        if (length or 0) <= _DERBY_MAX_VARCHAR_LENGTH
    ]


def _split_by_null_columns(df: DataFrame, columns: list[str]) -> list[DataFrame]:
    """Split rows by which of ``columns`` are null, dropping the null columns from each split.

    Spark binds null strings with a JDBC type that Derby's VARCHAR rejects.
    """
    splits = [df]
    for name in columns:
        null_splits = [
            split_df.filter(col(name).isNull()).drop(name) for split_df in splits
        ]
        splits = [
            split_df.filter(col(name).isNotNull()) for split_df in splits
        ] + null_splits
    return splits


def _encode_non_finite(df: DataFrame, columns: list[str]) -> DataFrame:
    """Move NaN and infinite values from ``columns`` into a JSON string column."""
    non_finite_values = [
        when(~is_finite(name), col(name)).alias(name) for name in columns
    ]
    json_col = when(
        coalesce(*non_finite_values).isNotNull(), to_json(struct(*non_finite_values))
    )
    finite_values = {name: when(is_finite(name), col(name)) for name in columns}
    return df.withColumn(_NON_FINITE_COLUMN, json_col).withColumns(finite_values)


def _decode_non_finite(df: DataFrame, columns: list[str]) -> DataFrame:
    non_finite_values = from_json(_NON_FINITE_COLUMN, "map<string,double>")
    return df.withColumns({c: coalesce(c, non_finite_values[c]) for c in columns}).drop(
        _NON_FINITE_COLUMN
    )
