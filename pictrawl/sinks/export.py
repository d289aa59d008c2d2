"""Export rows as individual files, for tools that expect one folder per keyword rather than a table."""

import posixpath
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pictrawl.functions.names import suffix
from pictrawl.functions.text import replace_each
from pictrawl.operators.joins import broadcast_if_small, lookup_join
from pictrawl.storage import get_executor_file_system

_MAX_NAME_BYTES = 255


def safe_name(name: Column) -> Column:
    """Return ``name`` if it is a valid path component; otherwise sanitize and truncate it, and add a hash.

    Keywords and file names come from the web, so they must be sanitized to prevent path traversal.
    """
    is_valid = ~name.rlike(r"\A\.{0,2}\z|[/\\\x00]") & (
        F.octet_length(name) <= _MAX_NAME_BYTES
    )
    sanitized = replace_each(name, dict.fromkeys("/\\\0", "_"))
    digest = F.concat(F.lit("~"), F.hex(F.xxhash64(name)))
    stem = F.ltrim(F.substring(sanitized, 1, 40), F.lit("._"))
    return F.when(is_valid, name).otherwise(
        F.concat_ws("", stem, digest, F.substring(suffix(sanitized), 1, 10))
    )


def with_distinct_names(
    df: DataFrame, folder_col: str, name_col: str, identity: str
) -> DataFrame:
    """Resolve name collisions within a folder: the lowest ``identity`` keeps the name, the rest get a hash prefix."""
    owners = df.groupBy(folder_col, name_col).agg(
        F.min(identity).alias("_owner"), F.count("*").alias("_n_sharing")
    )
    unique = F.concat_ws(
        "_",
        F.when(F.col(identity) != F.col("_owner"), F.hex(F.xxhash64(identity))),
        name_col,
    )
    collisions = broadcast_if_small(owners.filter("_n_sharing > 1"))
    return (
        lookup_join(df, collisions, [folder_col, name_col], "left")
        .withColumn(name_col, unique)
        .select(*df.columns)
    )


def _write(chunks: DataFrame, root: str) -> int:
    """Stream consecutive chunks with the same ``folder`` and ``name`` into one file; return the file count.

    Writes are idempotent: a retried task rewrites the same files, so executor loss is safe.
    """
    file_system, base = get_executor_file_system(root)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        n_files, last_folder = 0, None
        for (folder, name), file_rows in groupby(
            rows, lambda row: (row[0].as_py(), row[1].as_py())
        ):
            if folder != last_folder:
                file_system.create_dir(posixpath.join(base, folder))
            with file_system.open_output_stream(
                posixpath.join(base, folder, name), compression=None
            ) as stream:
                for _, _, chunk in file_rows:
                    stream.write(chunk.as_buffer())
            n_files, last_folder = n_files + 1, folder
        yield pa.record_batch({"n_files": [n_files]})

    counts = chunks.select("folder", "name", F.col("piece").cast("binary")).mapInArrow(
        write_files, "n_files bigint"
    )
    return counts.agg(F.sum("n_files")).first()[0] or 0


def _target_path_columns(folder_col: str, name_col: str) -> tuple[Column, Column]:
    return safe_name(F.col(folder_col)).alias("folder"), safe_name(
        F.col(name_col)
    ).alias("name")


def export_files(
    df: DataFrame, root: str, folder_col: str = "folder", name_col: str = "file_name"
) -> int:
    """Write each row's ``body`` to ``{root}/{folder}/{name}`` and return the file count. Paths must be unique."""
    return _write(
        df.select(
            *_target_path_columns(folder_col, name_col), F.col("body").alias("piece")
        ),
        root,
    )


def export_manifests(fragments: DataFrame, root: str) -> int:
    """Stream each manifest's fragments into a single file in its keyword folder; return the file count."""
    chunks = fragments.select(
        *_target_path_columns("keyword", "file_name"),
        "n_before",
        F.col("text").alias("piece")
    )
    return _write(
        chunks.repartition("folder", "name").sortWithinPartitions(
            "folder", "name", "n_before"
        ),
        root,
    )
