"""Parse manifest files, whose first line is a JSON object listing the image URLs for one engine and keyword."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pictrawl.functions.documents import (
    integer_value,
    json_array,
    json_object,
    string_value,
)
from pictrawl.functions.text import before_first, null_if_empty
from pictrawl.operators.feeds import explode_values, latest_per_key
from pictrawl.schemas import MANIFEST_COUNT, MANIFEST_ORDER, MANIFEST_URLS

FILE_KEY = ("keyword", "file_name")


def get_latest_files(manifest_files: DataFrame) -> DataFrame:
    """Return the latest version of each file, even if malformed: ``keyword``, ``file_name``, ``engine``, ``body``."""
    engine = null_if_empty(F.regexp_extract("file_name", r"\Apic_([^_]+)_", 1))
    return latest_per_key(
        manifest_files, FILE_KEY, MANIFEST_ORDER, ["body"]
    ).withColumn("engine", engine)


def _first_line() -> Column:
    return before_first(F.col("body"), "\n")


def _entries() -> Column:
    return json_array(_first_line(), [MANIFEST_URLS])


def _distinct_urls(entries: Column) -> Column:
    return F.array_distinct(
        F.filter(F.transform(entries, string_value), lambda url: url != "")
    )


def explode_listed_urls(files: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one row per file and distinct ``url``. With ``keep_empty``, files with no URLs get a null ``url``."""
    return explode_values(files, _distinct_urls(_entries()), "url", keep_empty).drop(
        "body"
    )


def with_urls(files: DataFrame) -> DataFrame:
    """Add a deduplicated ``urls`` array and set ``body`` to null. Files without a URL list keep their ``body``."""
    parsed = files.withColumn("urls", _distinct_urls(_entries()))
    return parsed.withColumn("body", F.when(F.col("urls").isNull(), F.col("body")))


def validate_manifests(files: DataFrame) -> DataFrame:
    """Add each file's validation result (``verdict``) and its declared, actual and distinct URL counts."""
    parsed = files.withColumns(
        {
            "head": json_object(_first_line(), f"struct<`{MANIFEST_COUNT}`: variant>"),
            "entries": _entries(),
        }
    )
    with_counts = parsed.withColumns(
        {
            "stated_count": integer_value(F.col("head")[MANIFEST_COUNT]),
            "n_entries": F.array_size("entries").cast("long"),
            "n_urls": F.zeroifnull(F.array_size(_distinct_urls(F.col("entries")))).cast(
                "long"
            ),
        }
    )
    verdict = (
        F.when(F.col("head").isNull(), "unreadable")
        .when(F.col("n_entries").isNull(), "no_list")
        .when(F.col("stated_count") == F.col("n_entries"), "ok")
        .otherwise("wrong_count")
    )
    return with_counts.withColumn("verdict", verdict).drop("head", "entries")
