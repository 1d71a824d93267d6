"""Spark runtime helpers for session setup, shared storage and package distribution.

Intermediate data that outlives a task is stored under ``spark.checkpoint.dir``, so an executor
failure never causes data loss.
"""

import atexit
import io
import secrets
import shutil
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from kerbside.errors import ConfigurationError
from kerbside.functions.frames import create_local_dataframe
from kerbside.sources.files import (
    exists,
    hadoop_path,
    join_path,
    qualify_path,
    write_bytes,
)

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"
CONCURRENT_JOBS = 8

_Item = TypeVar("_Item")
_Result = TypeVar("_Result")
_setup_lock = threading.RLock()
_contexts_with_library = weakref.WeakSet()


def build_session(app_name: str = "kerbside") -> SparkSession:
    """Build the CLI's SparkSession; master, memory and storage come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, setting the checkpoint directory if unset."""
    sc = spark.sparkContext
    with _setup_lock:
        shared_dir = (
            spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
        )
        if not shared_dir:
            if not is_local_mode(spark):
                raise ConfigurationError(
                    f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder on shared storage"
                )
            shared_dir = tempfile.mkdtemp(prefix="kerbside-")
            atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(shared_dir)
    return shared_dir


def unique_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique, fully qualified path under the shared directory."""
    return qualify_path(
        spark, join_path(shared_folder(spark), f"{purpose}-{uuid.uuid4().hex}")
    )


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary directory for intermediate tables and delete it on exit."""
    scratch_dir = unique_shared_path(spark, purpose)
    fs, jvm_path = hadoop_path(spark, scratch_dir)
    fs.mkdirs(jvm_path)
    try:
        yield scratch_dir
    finally:
        fs.delete(jvm_path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, truncating its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet directory and return a DataFrame that reads the written data."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_to(path: str, writer: DataFrameWriter) -> None:
    """Append to a Parquet directory without committing leftover output from a killed job.

    Hadoop commits all completed task output under the job's attempt ID, and Spark always uses 0.
    A random attempt ID makes this write commit only its own tasks.
    """
    attempt_id = 1 + secrets.randbelow(2**30)
    writer.option("mapreduce.job.application.attempt.id", attempt_id).parquet(
        path, "append"
    )


def read_if_present(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet directory, or return an empty DataFrame if it does not exist."""
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return create_local_dataframe(spark, [], schema)


def run_concurrently(
    spark: SparkSession, action: Callable[[_Item], _Result], items: Iterable[_Item]
) -> list[_Result]:
    """Run independent Spark actions concurrently so small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors so Python tasks can import it without installation."""
    sc = spark.sparkContext
    with _setup_lock:
        package_dir = Path(__file__).parent
        if sc in _contexts_with_library or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module_path in sorted(package_dir.rglob("*.py")):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        zip_path = join_path(
            unique_shared_path(spark, "library"), f"kerbside-{uuid.uuid4().hex}.zip"
        )
        write_bytes(spark, zip_path, buffer.getvalue())
        sc.addPyFile(zip_path)
        _contexts_with_library.add(sc)
