"""Read directory trees into DataFrames that match the standard table schemas.

Spark's ``binaryFile`` source collects the full listing on the driver and silently skips empty files and names
like ``_DSC0001.JPG``. These readers list directories breadth-first on the executors and include such files.
"""

import os
import posixpath
from collections.abc import Iterator
from fnmatch import fnmatchcase
from functools import partial, reduce
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pictrawl.functions.names import file_name
from pictrawl.functions.text import before_first
from pictrawl.session import shuffle_partitions
from pictrawl.storage import get_executor_file_system
from pictrawl.workspace import materialize

_LISTING_SCHEMA = "path string, modified_at timestamp_ntz"
_ENTRIES_PER_BATCH = 4096
_FILES_PER_BATCH = 16

_Batches = Iterator[pa.RecordBatch]


def _iter_folder_entries(file_system: FileSystem, info: FileInfo) -> Iterator[FileInfo]:
    """Yield a directory's direct children, or the file itself if ``info`` is a file.

    Local listings are streamed; Arrow returns remote listings all at once.
    """
    if info.is_file:
        yield info
    elif isinstance(file_system, LocalFileSystem):
        with os.scandir(info.path) as entries:
            yield from (file_system.get_file_info(entry.path) for entry in entries)
    else:
        yield from file_system.get_file_info(
            FileSelector(info.path, allow_not_found=True)
        )


def _expand_folders(
    file_system: FileSystem, name_pattern: str, batches: _Batches
) -> _Batches:
    """Expand each directory into its subdirectories and the files that match ``name_pattern``."""

    def should_include(entry: FileInfo) -> bool:
        return (
            fnmatchcase(entry.base_name, name_pattern)
            if entry.is_file
            else entry.type == FileType.Directory
        )

    infos = (
        info
        for batch in batches
        for info in file_system.get_file_info(batch["path"].to_pylist())
    )
    entries = filter(
        should_include,
        (entry for info in infos for entry in _iter_folder_entries(file_system, info)),
    )
    schema = pa.schema(
        {"path": pa.string(), "modified_at": pa.timestamp("us"), "is_file": pa.bool_()}
    )
    for chunk in batched(entries, _ENTRIES_PER_BATCH):
        yield pa.record_batch(
            list(zip(*((entry.path, entry.mtime, entry.is_file) for entry in chunk))),
            schema,
        )


def _load(file_system: FileSystem, batches: _Batches) -> _Batches:
    def read_bytes(path: str) -> bytes:
        with file_system.open_input_stream(path, compression=None) as stream:
            return stream.readall()

    for batch in batches:
        for start in range(0, len(batch), _FILES_PER_BATCH):
            files = batch.slice(start, _FILES_PER_BATCH)
            yield files.append_column(
                "body",
                pa.array(map(read_bytes, files["path"].to_pylist()), pa.binary()),
            )


def read_files(spark: SparkSession, root: str, name_pattern: str = "*") -> DataFrame:
    """Read the file or directory tree at ``root`` as ``file_path``, ``modified_at`` (UTC) and ``body``.

    Paths start with the base name of ``root``, e.g. ``logs/thumb/download_log.csv``.
    """
    file_system, base = get_executor_file_system(root)
    if file_system.get_file_info(base).type == FileType.NotFound:
        raise FileNotFoundError(root)
    folders = spark.range(1).select(F.lit(base).alias("path"))
    files_by_level = []
    n_tasks = shuffle_partitions(spark)
    while not folders.isEmpty():
        expand = partial(_expand_folders, file_system, name_pattern)
        entries = materialize(
            folders.repartition(n_tasks, "path").mapInArrow(
                expand, f"{_LISTING_SCHEMA}, is_file boolean"
            )
        )
        folders = entries.filter("NOT is_file").select("path")
        files_by_level.append(entries.filter("is_file").drop("is_file"))
    listing = reduce(DataFrame.union, files_by_level).repartition(n_tasks, "path")
    relative_path = F.substr(
        "path", F.lit(len(base) - len(posixpath.basename(base)) + 1)
    )
    files = listing.mapInArrow(
        partial(_load, file_system), f"{_LISTING_SCHEMA}, body binary"
    )
    return files.select(relative_path.alias("file_path"), "modified_at", "body")


def _keyword_folder(file_path: Column) -> Column:
    """Extract the first directory name under the root, or the root's name for files directly inside it."""
    subfolder = F.get(F.regexp_extract_all(file_path, F.lit(r"\A[^/]*/([^/]*)/"), 1), 0)
    return F.coalesce(subfolder, before_first(file_path, "/"))


def read_image_tree(
    spark: SparkSession, root: str, name_pattern: str = "*"
) -> DataFrame:
    """Read the files under ``{root}/{keyword}/...`` using the ``image_files`` schema."""
    keyword = _keyword_folder(F.col("file_path")).alias("keyword")
    return read_files(spark, root, name_pattern).select(
        "file_path", keyword, "modified_at", "body"
    )


def read_manifest_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read the text files under ``{root}/{keyword}/...`` using the ``manifest_files`` schema."""
    path = F.col("file_path")
    return read_files(spark, root, "*.txt").select(
        F.xxhash64(path).alias("manifest_id"),
        _keyword_folder(path).alias("keyword"),
        file_name(path).alias("file_name"),
        F.col("modified_at").alias("written_at"),
        F.make_valid_utf8(F.col("body").cast("string")).alias("body"),
    )
