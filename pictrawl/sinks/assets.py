"""Asset table that stores image bytes keyed by folder and file name.

Billions of small files would overwhelm any file system, so images are stored as rows in a Parquet table. The table
is sharded by folder (usually the keyword). Each shard is written by as few tasks as its size allows and sorted by
folder and file name, so reading one folder opens only that shard's files and skips most of their Parquet pages.
Use ``sinks.export`` to export any subset of the table as individual files.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pictrawl.functions.text import before_first
from pictrawl.functions.urls import replace_spaces
from pictrawl.operators.joins import bloom_prefilter
from pictrawl.sinks.tables import OutputTable

ASSET_KEY = ("folder", "file_name")
# A shard that receives more than this many bytes in one write is split across tasks.
BYTES_PER_TASK = 256 * 1024 * 1024
# Equivalent threshold for metadata columns. With small images, names and URLs make up most of the data a task sorts.
LISTING_BYTES_PER_TASK = 32 * 1024 * 1024

_ROW_BYTES = 128
_COLUMNS = (*ASSET_KEY, "url", "download_id", "n_bytes")
_SCHEMA = "folder string, file_name string, url string, download_id bigint, n_bytes bigint, body binary, shard int"


def _table(spark: SparkSession, path: str) -> OutputTable:
    return OutputTable(spark, path, _SCHEMA, keys=ASSET_KEY, partition_by=["shard"])


def _shard_key(folder: Column) -> Column:
    """Return a folder's shard key. A keyword, its slug and their subfolders share the same key."""
    return replace_spaces(before_first(folder, "/"), "_")


def _n_tasks() -> Column:
    """Estimate the tasks needed to keep a group of files roughly within the per-task body and metadata limits."""
    metadata_bytes = F.sum(
        F.octet_length(F.concat_ws("", *ASSET_KEY, "url")) + _ROW_BYTES
    )
    return F.ceil(
        F.greatest(
            F.sum("n_bytes") / BYTES_PER_TASK, metadata_bytes / LISTING_BYTES_PER_TASK
        )
    )


def _task_in_shard(tasks_per_shard: dict[int, int]) -> Column:
    """Hash each row to a task in its shard's dedicated range. Return null for shards not in ``tasks_per_shard``."""
    offsets = accumulate(tasks_per_shard.values(), initial=0)
    entries = ", ".join(
        f"{shard}, array({start}, {n})"
        for (shard, n), start in zip(tasks_per_shard.items(), offsets)
    )
    task_range = F.expr(
        f"try_element_at(cast(map({entries}) AS map<int, array<int>>), shard)"
    )
    return task_range[0] + F.pmod(F.xxhash64("download_id"), task_range[1])


def write_assets(
    files: DataFrame, downloads: DataFrame, path: str, by_keyword: bool = False
) -> None:
    """Upsert ``files`` by ``folder`` and ``file_name``, looking up each body by ``download_id``.

    Jobs assign downloads to files using metadata only; the selected bodies are shuffled once, here. Set
    ``by_keyword`` if every folder is named after its download's keyword, to route bodies directly to the task that
    writes their shard. Files already stored with the same download are skipped, so a rerun writes only missing
    files. The task count scales with the write size, regardless of the session's number of shuffle partitions.
    """
    table = _table(files.sparkSession, path)
    shard = table.shard_of(_shard_key(F.col("folder")), fix=True).alias("shard")
    pending = files.filter("download_id IS NOT NULL").select(*_COLUMNS, shard)
    if table.commits():
        pending = pending.join(
            table.read_shards_of(pending), ["download_id", *ASSET_KEY], "left_anti"
        )
    shard_stats = pending.groupBy("shard").agg(F.count("*"), _n_tasks()).collect()
    bodies = downloads.withColumnRenamed("keyword", "folder").select(
        "download_id", "body", shard
    )
    bodies = bloom_prefilter(
        bodies,
        pending,
        F.col("download_id"),
        sum(n_files for _, n_files, _ in shard_stats),
    )

    tasks_per_shard = {shard_id: n_tasks for shard_id, _, n_tasks in shard_stats}
    n_partitions = max(sum(tasks_per_shard.values()), 1)
    partition_id = F.pmod(F.xxhash64("download_id"), F.lit(n_partitions))
    if by_keyword:
        partition_id = F.coalesce(_task_in_shard(tasks_per_shard), partition_id)
    # Unlike a join, a window can match rows on a superset of the partitioning columns without another shuffle.
    body = F.first("body", ignorenulls=True).over(
        Window.partitionBy("route", "download_id")
    )
    combined = pending.unionByName(bodies, allowMissingColumns=True).withColumn(
        "route", partition_id.cast("int")
    )
    combined = combined.repartitionById(n_partitions, "route")
    assets = combined.select(*_COLUMNS, body.alias("body"), "shard").filter(
        "folder IS NOT NULL AND body IS NOT NULL"
    )
    table.append(assets.sortWithinPartitions("shard", *ASSET_KEY))


def read_assets(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """Read the stored assets, optionally filtered to one folder."""
    table = _table(spark, path)
    if folder is None:
        return table.read(heavy=True).drop("shard")
    in_folder = (F.col("shard") == table.shard_of(_shard_key(F.lit(folder)))) & (
        F.col("folder") == folder
    )
    return table.read(only=in_folder).drop("shard")


def list_assets(spark: SparkSession, path: str) -> DataFrame:
    """Return asset metadata, including ``n_bytes``, without reading the ``body`` column."""
    return _table(spark, path).read().select(*_COLUMNS)
