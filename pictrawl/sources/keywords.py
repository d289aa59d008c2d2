"""Load keyword lists from CSV files, plain-text term lists and literals.

``files`` is a DataFrame with ``file_path`` and ``body`` columns: the ``keyword_files`` table, or a directory read
with ``sources.files.read_files``. Rows are numbered within each file, so no shuffle is needed.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pictrawl import schemas
from pictrawl.functions.text import decode_utf8
from pictrawl.sources.delimited import csv_fields, csv_records
from pictrawl.sources.files import read_files
from pictrawl.workspace import materialize

KEYWORD_COLUMN = "keyword"

Keywords = DataFrame | Sequence[str]


def as_keyword_list(spark: SparkSession, keywords: Keywords) -> DataFrame:
    """Convert literal terms to a keyword DataFrame numbered from 1. A DataFrame is returned unchanged."""
    if isinstance(keywords, DataFrame):
        return keywords
    terms = pa.array(
        [keywords] if isinstance(keywords, str) else list(keywords), pa.string()
    )
    row_numbers = pa.array(range(1, len(terms) + 1), pa.int64())
    table = pa.table({"row_number": row_numbers, "keyword": terms})
    return spark.createDataFrame(table, schemas.TABLES["keywords"])


def _decode_text_files(files: DataFrame, suffix: str) -> DataFrame:
    return files.filter(F.col("file_path").endswith(suffix)).select(
        "file_path", decode_utf8(F.col("body")).alias("text")
    )


def _split_csv_files(files: DataFrame) -> DataFrame:
    """Split each CSV file into records and find the position of its keyword column (null if missing)."""
    header = csv_fields(F.get("records", 0))
    return (
        _decode_text_files(files, ".csv")
        .withColumn("records", csv_records(F.col("text")))
        .withColumn(
            "column", F.nullifzero(F.array_position(header, KEYWORD_COLUMN)).cast("int")
        )
    )


def parse_keyword_csv(files: DataFrame) -> DataFrame:
    """Parse CSV files into one row per non-header record: ``file_path``, ``row_number`` and ``keyword``."""
    return (
        _split_csv_files(files)
        .select(
            "file_path",
            "column",
            F.posexplode_outer("records").alias("position", "record"),
        )
        .filter(F.when(F.col("column").isNotNull(), F.col("position")) > 0)
        .select(
            "file_path",
            F.col("position").cast("long").alias("row_number"),
            F.try_element_at(csv_fields(F.col("record")), "column").alias("keyword"),
        )
    )


def parse_term_lists(files: DataFrame) -> DataFrame:
    """Parse text files into one row per line, including blank lines: ``file_path``, ``row_number`` and ``keyword``."""
    lines = F.regexp_extract_all("text", F.lit(r"(?!\z)([^\r\n]*+)(?:\r\n?|\n)?"), 1)
    return (
        _decode_text_files(files, ".txt")
        .select("file_path", F.posexplode(lines).alias("position", "keyword"))
        .select(
            "file_path",
            (F.col("position").cast("long") + 1).alias("row_number"),
            "keyword",
        )
    )


def find_rejected_files(files: DataFrame) -> DataFrame:
    """Return ``file_path`` and ``reason`` for CSV and text files that cannot be parsed as keyword lists."""
    encoding_error = F.when(F.col("text").isNull(), "not_utf8")
    csv_error = encoding_error.when(F.col("column").isNull(), "no_keyword_column")
    csv_files = _split_csv_files(files).select("file_path", csv_error.alias("reason"))
    text_files = _decode_text_files(files, ".txt").select(
        "file_path", encoding_error.alias("reason")
    )
    return csv_files.unionByName(text_files).filter("reason IS NOT NULL")


def read_keyword_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a keyword list from a single ``.csv`` or ``.txt`` file. Raise ``ValueError`` if the file is invalid."""
    if not path.endswith((".csv", ".txt")):
        raise ValueError(f"a keyword list is a .csv or .txt file, not {path}")
    file_df = materialize(read_files(spark, path))
    if rejection := find_rejected_files(file_df).first():
        raise ValueError(f"{path} is no keyword list: {rejection.reason}")
    return (
        parse_keyword_csv(file_df)
        .unionByName(parse_term_lists(file_df))
        .drop("file_path")
    )
