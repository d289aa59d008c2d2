"""Reports on image host health and downloaded content."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pictrawl.functions.content import content_kind
from pictrawl.functions.responses import is_successful, shorten_error, status_class
from pictrawl.functions.text import null_if_empty
from pictrawl.functions.urls import basename, host
from pictrawl.operators.downloads import n_bytes, get_url_states
from pictrawl.operators.joins import lookup_join
from pictrawl.schemas import DOWNLOAD_ORDER, URL_KEY
from pictrawl.sources.manifests import FILE_KEY, explode_listed_urls

_CLASS_COLUMNS = {
    "ok": "n_ok",
    "retry": "n_retryable",
    "blocked": "n_blocked",
    "none": "n_no_response",
    "error": "n_other",
}


def host_health(downloads: DataFrame) -> DataFrame:
    """Return request counts by outcome and the most frequent error for each host and day."""
    outcome = F.when((F.col("status") == 200) & ~is_successful(), "error").otherwise(
        status_class()
    )
    counts_by_error = (
        downloads.select(
            "download_id",
            host(F.col("url")).alias("host"),
            F.col("fetched_at").cast("date").alias("fetch_day"),
            outcome.alias("outcome"),
            null_if_empty(shorten_error(F.col("error_message"))).alias("error"),
        )
        .distinct()
        .groupBy("host", "fetch_day", "error")
        .agg(
            F.count("*").alias("n_requests"),
            *(
                F.count_if(F.col("outcome") == name).alias(column)
                for name, column in _CLASS_COLUMNS.items()
            ),
        )
    )
    error_sort_key = F.when(
        F.col("error").isNotNull(), F.struct(-F.col("n_requests"), "error")
    )
    return counts_by_error.groupBy("host", "fetch_day").agg(
        *(
            F.sum(column).alias(column)
            for column in ("n_requests", *_CLASS_COLUMNS.values())
        ),
        F.min_by("error", error_sort_key).alias("top_error"),
    )


def find_shared_urls(downloads: DataFrame) -> DataFrame:
    """Return URLs downloaded for multiple keywords and the bytes that fetching each only once would save."""
    return (
        downloads.filter(is_successful())
        .select(*URL_KEY, *DOWNLOAD_ORDER, n_bytes())
        .distinct()
        .groupBy("url")
        .agg(
            F.count_distinct("keyword").alias("n_keywords"),
            F.count("*").alias("n_downloads"),
            F.sum("n_bytes").alias("all_bytes"),
            F.min(F.struct(*DOWNLOAD_ORDER, "keyword", "n_bytes")).alias("first"),
        )
        .filter("n_keywords > 1")
        .select(
            "url",
            "n_keywords",
            "n_downloads",
            F.col("first.keyword").alias("first_keyword"),
            (F.col("all_bytes") - F.col("first.n_bytes")).alias("spare_bytes"),
        )
    )


def compare_content_to_suffix(downloads: DataFrame) -> DataFrame:
    """Count files by host, target extension (PNG or JPEG) and detected content type, flagging mismatches."""
    url = F.col("url")
    return (
        downloads.filter(is_successful())
        .select(
            "download_id",
            host(url).alias("host"),
            F.when(basename(url).rlike(r"(?i)\.png\z"), "png")
            .otherwise("jpeg")
            .alias("named_as"),
            content_kind(F.col("body")).alias("found"),
            n_bytes(),
        )
        .distinct()
        .groupBy("host", "named_as", "found")
        .agg(F.count("*").alias("n_files"), F.sum("n_bytes").alias("total_bytes"))
        .withColumn("mismatch", F.col("named_as") != F.col("found"))
    )


def compute_manifest_coverage(files: DataFrame, downloads: DataFrame) -> DataFrame:
    """Count the stored, failed and unattempted URLs in each current manifest."""
    manifest_urls = explode_listed_urls(
        files.filter("engine IS NOT NULL"), keep_empty=True
    )
    return (
        lookup_join(manifest_urls, get_url_states(downloads), URL_KEY, "left")
        .groupBy(*FILE_KEY, "engine")
        .agg(
            F.count("url").alias("n_listed"),
            F.count_if("stored").alias("n_stored"),
            F.count_if(~F.col("stored")).alias("n_failed"),
            (F.count("url") - F.count("stored")).alias("n_untried"),
        )
        .withColumn("coverage", F.try_divide("n_stored", "n_listed"))
    )
