"""Helpers for any Hadoop-compatible file system available to Spark. None of them read or write table data."""

from __future__ import annotations

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def stamp(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file or directory is replaced, or data is added or removed."""
    fs, hadoop_path = resolve_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    status = fs.getFileStatus(hadoop_path)
    return f"{status.getPath().toString()} {status.getModificationTime()} {summary.getFileCount()} {summary.getLength()}"


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, sorted by name."""
    fs, hadoop_path = resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def make_directory(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    return path


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file. Not atomic: an interrupted write may leave the file empty."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def create_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    write_text(spark, f"{path}.draft", text)
    fs, temp_path = resolve_path(spark, f"{path}.draft")
    if not fs.rename(temp_path, resolve_path(spark, path)[1]):
        raise OSError(f"Could not create {path}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_text_or_empty(spark: SparkSession, path: str) -> str:
    """Read a file maintained by ``write_text``, returning an empty string if it does not exist yet."""
    return read_text(spark, path) if exists(spark, path) else ""
