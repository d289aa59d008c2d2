"""Read run logs saved as single CSV files, which may have been manually edited or truncated by a crash."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pictrawl.functions.text import null_as_false
from pictrawl.schemas import LOG_COLUMNS, LOG_ENTRY_TYPES, TABLES
from pictrawl.sources.delimited import csv_fields, csv_records
from pictrawl.sources.files import read_files
from pictrawl.sources.tables import empty_table

# Accepted format for each data type; the capture group is the part that is cast.
_TYPE_PATTERNS = {
    "bigint": r"([0-9]+)(?:\.0)?",
    "double": r"([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)",
    "timestamp_ntz": r"([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})",
}


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files at or under ``path`` using the ``log_files`` schema. A missing path yields an empty DataFrame."""
    try:
        return read_files(spark, path, "*.csv").select("file_path", "body")
    except FileNotFoundError:
        return empty_table(spark, TABLES["log_files"])


def _parse_field(field: Column, data_type: str) -> Column:
    if data_type == "string":
        return field
    return F.regexp_extract(field, rf"\A{_TYPE_PATTERNS[data_type]}\z", 1).try_cast(
        data_type
    )


def parse_log_files(files: DataFrame) -> DataFrame:
    """Parse and validate every record in the ``logs/{engine}/...`` files, given as ``file_path`` and ``body``.

    In addition to the log columns, each row has ``record_no`` (0 for the header), the raw ``record``,
    ``is_valid`` and any validation error in ``problem``. A value that fails to parse invalidates the whole record
    instead of silently becoming null, because a null count would change which rows are rerun.
    """
    all_records = csv_records(F.make_valid_utf8(F.col("body").cast("string")))
    numbered = files.select(
        "file_path", F.posexplode_outer(all_records).alias("record_no", "record")
    )
    records = numbered.withColumn("fields", csv_fields(F.col("record")))
    raw = {name: F.get("fields", index) for index, name in enumerate(LOG_ENTRY_TYPES)}
    error = F.when(F.size("fields") != len(raw), "field_count").when(
        raw["keyword"].isNull() | raw["row_number"].isNull(), "missing_key"
    )
    for name, data_type in LOG_ENTRY_TYPES.items():
        if data_type in _TYPE_PATTERNS:
            error = error.when(
                null_as_false(raw[name].isNotNull() & F.col(name).isNull()),
                f"bad_{name}",
            )
    return (
        records.withColumns(
            {
                name: _parse_field(raw[name], data_type)
                for name, data_type in LOG_ENTRY_TYPES.items()
            }
        )
        .withColumns({"engine": F.get(F.split("file_path", "/"), 1), "problem": error})
        .withColumn("is_valid", F.expr("record_no > 0 AND problem IS NULL"))
        .drop("fields")
    )


def valid_entries(records: DataFrame) -> DataFrame:
    """Return the valid log entries with their source file paths."""
    return records.filter("is_valid").select("file_path", *LOG_COLUMNS)


def invalid_records(records: DataFrame) -> DataFrame:
    """Return the non-header records that failed validation, with their raw text."""
    return records.filter("record_no > 0 AND problem IS NOT NULL").select(
        "file_path", "record_no", "problem", "record"
    )
