"""Marker file and listing helpers for the Hadoop file system that Spark is configured to use."""

from collections.abc import Iterable
from itertools import islice
from typing import Any

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including the file system scheme Spark would use."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def find_existing_paths(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> list[str]:
    """Return the paths of the ``names`` that exist under ``folder``, without listing it."""
    fs, root = _get_fs_and_path(spark, folder)
    return [f"{folder}/{name}" for name in names if fs.exists(root.suffix(f"/{name}"))]


def glob_names(
    spark: SparkSession, pattern: str, limit: int | None = None
) -> list[str]:
    """Return the basenames of paths matching the glob ``pattern``, up to an optional ``limit``."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [
        status.getPath().getName()
        for status in islice(fs.globStatus(hadoop_path) or (), limit)
    ]


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory in bytes, or 0 if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create a marker file. It is empty, so it can never be partially written."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory to ``new_path``, which must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")
