"""Manifest table: one manifest per engine and keyword, with a single file name and a total image count.

A manifest is a single line of JSON, regardless of its size. To avoid holding the entire line in one task, the table
stores ordered fragments whose ``text`` values concatenate to form it; most manifests fit in one fragment. Writing a
manifest replaces all of its fragments and leaves other manifests unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pictrawl.operators.ordered import OrderedGroups
from pictrawl.schemas import (
    MANIFEST_COUNT,
    MANIFEST_KEY,
    MANIFEST_KEYWORD,
    MANIFEST_URLS,
)
from pictrawl.sinks.tables import OutputTable

URLS_PER_FRAGMENT = 50_000

_SCHEMA = "engine string, keyword string, file_name string, image_count bigint, n_before bigint, text string, shard int"
_JSON_SUFFIX = "]}"
# URL lists compress so well that a default-sized row group would not fit in a reader's memory.
_SMALL_ROW_GROUPS = {"parquet.block.size": str(16 * 1024 * 1024)}


def manifest_table(spark: SparkSession, path: str) -> OutputTable:
    """Return the fragment table at ``path``. ``n_before``, the number of preceding URLs, defines fragment order."""
    return OutputTable(
        spark,
        path,
        _SCHEMA,
        MANIFEST_KEY,
        partition_by=["shard"],
        write_options=_SMALL_ROW_GROUPS,
    )


def _manifest_json(count: Column, urls: Column) -> Column:
    return F.to_json(
        F.struct(
            F.col("keyword").alias(MANIFEST_KEYWORD),
            count.alias(MANIFEST_COUNT),
            urls.alias(MANIFEST_URLS),
        )
    )


def _trim_ends(text: Column, n_leading: int, n_trailing: int) -> Column:
    return F.substr(
        text, F.lit(n_leading + 1), F.length(text) - (n_leading + n_trailing)
    )


def _fragment_prefix() -> Column:
    """Return the text before a fragment's URLs: the opening JSON for the first fragment, otherwise a comma."""
    without_urls = _manifest_json(F.col("image_count"), F.array().cast("array<string>"))
    return F.when(
        F.col("n_before") == 0, _trim_ends(without_urls, 0, len(_JSON_SUFFIX))
    ).otherwise(",")


def _fragment_urls() -> Column:
    """Parse a fragment's URLs. Each ends in a quote, so ``rtrim`` removes only the closing JSON brackets."""
    urls_text = F.rtrim(
        F.substr("text", F.length(_fragment_prefix()) + 1), F.lit(_JSON_SUFFIX)
    )
    return F.from_json(F.concat(F.lit("["), urls_text, F.lit("]")), "array<string>")


def write_manifests(
    entries: DataFrame,
    path: str,
    order_by: Sequence[str] = ("url",),
    urls_per_fragment: int = URLS_PER_FRAGMENT,
) -> DataFrame:
    """Write manifests from ``entries`` (``engine``, ``keyword``, ``url``) and return the written fragments.

    A row with a null ``url`` adds no entry but ensures that its manifest exists. ``entries`` is read
    twice, so it should be materialized.
    """
    table = manifest_table(entries.sparkSession, path)
    has_url = F.col("url").isNotNull()
    n_urls = has_url.cast("int")
    ranked = (
        OrderedGroups.of(entries, MANIFEST_KEY, order_by)
        .sums({"place": n_urls}, {"image_count": n_urls})
        .rows()
    )
    n_before = F.expr(
        f"greatest(place - 1, 0) div {urls_per_fragment} * {urls_per_fragment}"
    ).alias("n_before")
    urls = F.sort_array(F.collect_list(F.when(has_url, F.struct("place", "url"))))[
        "url"
    ]
    url_lists = ranked.groupBy(*MANIFEST_KEY, "image_count", n_before).agg(
        F.to_json(urls).alias("urls")
    )

    suffix = F.when(
        F.col("n_before") + urls_per_fragment >= F.col("image_count"), _JSON_SUFFIX
    ).otherwise("")
    fragments = url_lists.select(
        *MANIFEST_KEY,
        F.format_string("pic_%s_%s.txt", "engine", "keyword").alias("file_name"),
        "image_count",
        "n_before",
        F.concat(_fragment_prefix(), _trim_ends(F.col("urls"), 1, 1), suffix).alias(
            "text"
        ),
        table.shard_of(F.col("keyword"), fix=True).alias("shard"),
    )
    return table.append(fragments.hint("rebalance", "shard"))


def manifest_entries(fragments: DataFrame) -> DataFrame:
    """Explode fragments into one row per ``url``, with its 1-based ``position`` and the manifest's ``image_count``."""
    # posexplode_outer stops Spark from parsing each fragment a second time to check whether it is empty.
    entries = fragments.select(
        "*", F.posexplode_outer(_fragment_urls()).alias("place", "url")
    ).filter("url IS NOT NULL")
    return entries.selectExpr(
        *MANIFEST_KEY, "n_before + place + 1 AS position", "url", "image_count"
    )


def fragments_to_files(fragments: DataFrame) -> DataFrame:
    """Convert each fragment to a standalone manifest ``body``, for jobs that merge the latest manifest files."""
    url_lists = fragments.select(
        *MANIFEST_KEY, "file_name", _fragment_urls().alias("urls")
    )
    return url_lists.withColumn(
        "body", _manifest_json(F.size("urls"), F.col("urls"))
    ).drop("urls")


def fragments_to_lists(fragments: DataFrame) -> DataFrame:
    """Aggregate fragments into one row per manifest, with ``image_count`` and an ``image_urls`` array.

    Intended for inspection, since each row holds a keyword's entire URL list. Use ``manifest_entries`` between jobs.
    """
    sorted_url_lists = F.sort_array(
        F.collect_list(F.struct("n_before", _fragment_urls().alias("urls")))
    )["urls"]
    return fragments.groupBy(*MANIFEST_KEY, "image_count").agg(
        F.flatten(sorted_url_lists).alias("image_urls")
    )
