"""Readers and helpers for corpus tables, each a Parquet file or directory at ``{data_dir}/{name}.parquet``."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pictrawl.storage import total_bytes
from pictrawl.workspace import new_output_path

# Tables below this size per core are repartitioned, since their few row groups would leave most cores idle.
SMALL_BYTES_PER_CORE = 4 * 1024 * 1024
DEFAULT_TOKENIZER = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark`` or ``embeddings``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it across all cores only if it is small."""
    documents = read_table(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    is_small = (
        total_bytes(spark, f"{data_dir}/documents.parquet")
        < cores * SMALL_BYTES_PER_CORE
    )
    return documents.repartition(cores, "doc_id") if is_small else documents


def read_tokenizer(path: str | None = None) -> str:
    """Read a ``tokenizers`` JSON file as a string. Defaults to the byte-level BPE in ``$TOKENIZER_DIR``.

    The contents are sent to the executors, so the file only needs to exist on the driver.
    """
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER),
        encoding="utf-8",
    ) as file:
        return file.read()


def whole_text(name: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def document_key() -> Column:
    """Build a null-safe join key from the document id and a hash of its text."""
    return F.struct("doc_id", F.xxhash64(whole_text()).alias("text_hash")).alias(
        "identity"
    )


def bounded_sample(df: DataFrame, keys: Sequence[Column | str], size: int) -> DataFrame:
    """Sample the ``size`` rows with the smallest hashes of ``keys``, so the result is independent of partitioning.

    Rows are prefiltered by a hash threshold; otherwise one task would have to merge ``size`` rows from every partition.
    """
    key_hash = F.shiftrightunsigned(F.xxhash64(*keys), 2)
    fraction = min((2 * size + 100) / (df.count() + 1), 1)
    return df.filter(key_hash <= int(fraction * 2**62)).orderBy(key_hash).limit(size)


def stage_to_parquet(df: DataFrame, label: str) -> DataFrame:
    """Materialize a large DataFrame as compressed Parquet in the shared workspace, so reads can prune columns."""
    path = new_output_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
