"""Hadoop FileSystem helpers for local, HDFS and object store paths."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves `path` to, for non-Spark readers and writers."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a directory. The path must exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def make_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """List the values of the `column=value` directories directly under `path`. A missing path gives an empty list."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    prefix = f"{column}="
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]


def rename(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a directory. Raise `OSError` if `destination` already exists or the rename fails."""
    fs, destination_path = _resolve_hadoop_path(spark, destination)
    if fs.exists(destination_path) or not fs.rename(
        _resolve_hadoop_path(spark, source)[1], destination_path
    ):
        raise OSError(f"could not rename {source} to {destination}")
