"""File system helpers: Hadoop for inspecting tables, Arrow for accessing individual files inside tasks."""

import re
from pathlib import Path
from urllib.parse import urlsplit

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def create_directory(spark: SparkSession, path: str) -> None:
    """Create the directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory, in bytes."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def glob(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the paths under ``directory`` that match ``pattern``."""
    escaped_directory = re.sub(r"([\\*?\[\]{}])", r"\\\1", directory)
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"{escaped_directory}/{pattern}"
    )
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def get_executor_file_system(root: str) -> tuple[FileSystem, str]:
    """Return a serializable file system for use in tasks, and the path of ``root`` within it.

    ``root`` is a directory mounted on all executors, or a URI such as ``s3://``, ``gs://`` or ``hdfs://``.
    """
    uri = (
        re.sub(r"\As3a:", "s3:", root)
        if urlsplit(root).scheme
        else str(Path(root).resolve())
    )
    file_system, path = FileSystem.from_uri(uri)
    return file_system, path.rstrip("/")
