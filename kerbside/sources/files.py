"""Path and small-file utilities that use the session's configured Hadoop file systems."""

import json
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from kerbside.errors import ConfigurationError


def join_path(base: str, *parts: str) -> str:
    """Append path segments to a base path or URI."""
    return "/".join([str(base).rstrip("/"), *parts])


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        jvm_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        jvm_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its scheme, so it resolves identically on executors."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.makeQualified(jvm_path).toString()


def require_no_input_overlap(
    spark: SparkSession, output_dir: str, *input_paths: str
) -> None:
    """Raise ``ConfigurationError`` if overwriting the output directory would delete an input."""
    output_prefix = qualify_path(spark, output_dir).rstrip("/") + "/"
    for path in input_paths:
        if (qualify_path(spark, path) + "/").startswith(output_prefix):
            raise ConfigurationError(
                f"the output {output_dir} would overwrite the input {path}"
            )


def exists(spark: SparkSession, path: str) -> bool:
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def total_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a file, a directory, or all matches of a glob pattern."""
    fs, pattern = hadoop_path(spark, path)
    matches = fs.globStatus(pattern) or []
    return sum(fs.getContentSummary(match.getPath()).getLength() for match in matches)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, jvm_path = hadoop_path(spark, path)
    fs.mkdirs(jvm_path)


def copy_folder(spark: SparkSession, source: str, target: str) -> None:
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    copy_args = *hadoop_path(spark, source), *hadoop_path(spark, target)
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(*copy_args, False, hadoop_conf)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, jvm_path = hadoop_path(spark, path)
    stream = fs.create(jvm_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, jvm_path = hadoop_path(spark, path)
    stream = fs.open(jvm_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    """Write a small JSON marker file, for example to record that a stage has completed."""
    write_bytes(spark, path, json.dumps(content, indent=2).encode())


def read_marker(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a file written by :func:`write_marker`; return None if it is missing or truncated."""
    if not exists(spark, path):
        return None
    try:
        return json.loads(read_bytes(spark, path))
    except ValueError:
        return None
