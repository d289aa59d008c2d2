"""Readers for the standard input tables, each a Parquet file or directory at ``{data_dir}/{name}.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from pictrawl import schemas
from pictrawl.storage import is_directory, total_bytes

# Typical size of a Parquet row group, the smallest unit that a task can scan.
ROW_GROUP_BYTES = 128 * 1024 * 1024
BATCH_BYTES_PER_CORE = 8 * ROW_GROUP_BYTES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream. If it is a directory, files added later are also picked up.

    A backlog is processed in size-limited micro-batches, so a restart reprocesses at most one of them.
    """
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(schemas.TABLES[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    path = f"{data_dir}/{name}.parquet"
    # The file stream source rejects a single file path, but accepts a glob that matches only that file.
    return reader.parquet(
        path if is_directory(spark, path) else f"{data_dir}/{{{name}}}.parquet"
    )


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table whose rows are expensive to parse, such as pages or images, repartitioning it if small."""
    return _repartition_if_small(
        read_table(spark, data_dir, name), f"{data_dir}/{name}.parquet"
    )


def stream_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table whose rows are expensive to parse, repartitioning it if small."""
    return _repartition_if_small(
        stream_table(spark, data_dir, name), f"{data_dir}/{name}.parquet"
    )


def _repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition a table that is too small to give each core a row group. Larger tables are not shuffled."""
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores)
        if total_bytes(spark, path) < n_cores * ROW_GROUP_BYTES
        else df
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)
