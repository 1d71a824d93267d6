"""Read and write reports, each stored as a directory of small, related Parquet datasets."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from kerbside.runtime import run_concurrently, write_table
from kerbside.sources.files import join_path
from kerbside.sources.replacing import Replaceable


def write_datasets(
    spark: SparkSession, datasets: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write the DataFrames concurrently, one subdirectory each, and return the stored datasets."""

    def write_dataset(name: str) -> DataFrame:
        return write_table(datasets[name], join_path(output_dir, name))

    return dict(zip(datasets, run_concurrently(spark, write_dataset, datasets)))


def publish_datasets(
    spark: SparkSession, datasets: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Overwrite a report's datasets. One marker makes them all visible to :func:`read_dataset`."""
    with Replaceable(spark, output_dir, "datasets").replacing(keep=datasets):
        return write_datasets(spark, datasets, output_dir)


def read_dataset(spark: SparkSession, report: str, name: str) -> DataFrame:
    """Read a dataset from the last fully published version of a report."""
    return spark.read.parquet(Replaceable(spark, report, "datasets").readable(name))
