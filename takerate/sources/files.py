"""File system helpers that the DataFrame API lacks. They work on any Hadoop-compatible file system."""

from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Check whether a file or folder exists at ``location``."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI from ``DataFrame.inputFiles``."""
    file_system, path = _get_fs_and_path(spark, unquote(uri))
    return file_system.getFileStatus(path).getLen()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if the folder is missing."""
    file_system, path = _get_fs_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    names = (status.getPath().getName() for status in file_system.listStatus(path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the full paths under ``folder`` that match a glob pattern."""
    file_system, path = _get_fs_and_path(spark, f"{folder}/{pattern}")
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they don't exist."""
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(path)


def remove_at_exit(spark: SparkSession, folder: str) -> None:
    """Mark a folder for deletion on application exit. Use only on folders this application has just created."""
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.deleteOnExit(path)


def remove_now(spark: SparkSession, folder: str) -> None:
    """Delete a folder recursively. Use only on folders this application created."""
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.delete(path, True)
