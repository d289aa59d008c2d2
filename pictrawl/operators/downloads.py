"""Download outcomes for image URLs. Bodies are reduced to their length at scan time and never shuffled here."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pictrawl.functions.content import byte_count, image_format
from pictrawl.functions.responses import is_successful, shorten_error
from pictrawl.operators.feeds import top_n_per_key, latest_per_key
from pictrawl.operators.joins import bloom_prefilter
from pictrawl.schemas import DOWNLOAD_ORDER, URL_KEY
from pictrawl.sources.manifests import explode_listed_urls

MAX_DOWNLOAD_ATTEMPTS = 4
ATTEMPTS_WITH_RETRY_PASS = 2


def n_bytes() -> Column:
    """Return the length of a download's body, aliased as ``n_bytes``."""
    return byte_count(F.col("body")).alias("n_bytes")


def engine_or_merged() -> Column:
    """Return a download's engine, or ``merged`` for URLs from merged lists, which have no engine."""
    return F.coalesce("engine", F.lit("merged")).alias("engine")


def prefilter_downloads(downloads: DataFrame, urls: DataFrame) -> DataFrame:
    """Filter downloads to the keywords and URLs in ``urls``, allowing false positives. A job needs only a small subset."""
    return bloom_prefilter(downloads, urls, F.xxhash64(*URL_KEY))


def latest_successes(downloads: DataFrame, with_format: bool = False) -> DataFrame:
    """Return ``download_id``, ``n_bytes`` and optionally ``format`` of the latest success per keyword and URL."""
    successes = downloads.filter(is_successful()).select("*", n_bytes())
    value_cols = ["download_id", "n_bytes"]
    if with_format:
        successes = successes.withColumn("format", image_format(F.col("body")))
        value_cols.append("format")
    return latest_per_key(successes.drop("body"), URL_KEY, DOWNLOAD_ORDER, value_cols)


def get_url_states(downloads: DataFrame) -> DataFrame:
    """Return each attempted keyword and URL, with ``stored`` set if any download succeeded."""
    outcomes = downloads.select(*URL_KEY, is_successful().alias("ok"))
    return outcomes.groupBy(*URL_KEY).agg(F.bool_or("ok").alias("stored"))


def working_tries(downloads: DataFrame) -> DataFrame:
    """Per keyword and URL, select the earliest of the first two attempts that has a body, regardless of status.

    Returns that attempt's ``try_no``, ``download_id`` and ``n_bytes``. URLs with no such attempt are omitted.
    """
    requests = downloads.select(*URL_KEY, *DOWNLOAD_ORDER, n_bytes()).distinct()
    return (
        top_n_per_key(
            requests, URL_KEY, DOWNLOAD_ORDER, ATTEMPTS_WITH_RETRY_PASS, "try_no"
        )
        .filter("n_bytes IS NOT NULL")
        .groupBy(*URL_KEY)
        .agg(
            *(
                F.min_by(name, "try_no").alias(name)
                for name in ("try_no", "download_id", "n_bytes")
            )
        )
    )


def settle_urls(downloads: DataFrame, budget: int = MAX_DOWNLOAD_ATTEMPTS) -> DataFrame:
    """Resolve the outcome per keyword and URL within ``budget`` attempts: the first success, or the last attempt."""
    requests = downloads.select(
        *URL_KEY,
        *DOWNLOAD_ORDER,
        "status",
        is_successful().alias("ok"),
        F.when(~is_successful(), shorten_error(F.col("error_message"))).alias(
            "short_error"
        ),
    ).distinct()
    outcome = F.struct(
        F.col("ok").alias("succeeded"),
        F.col("try_no").alias("tries_used"),
        F.col("status").alias("last_status"),
        F.col("fetched_at").alias("finished_at"),
        "short_error",
    )
    precedence = F.struct(
        "ok", F.when(F.col("ok"), -F.col("try_no")).otherwise(F.col("try_no"))
    )
    return (
        top_n_per_key(requests, URL_KEY, DOWNLOAD_ORDER, budget, "try_no")
        .groupBy(*URL_KEY)
        .agg(F.max_by(outcome, precedence).alias("outcome"))
        .select(*URL_KEY, "outcome.*")
    )


def get_pending_urls(manifest_files: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return URLs in ``manifest_files`` that are not yet stored for their keyword, with a summary of past attempts."""
    history = (
        downloads.select(
            *URL_KEY, *DOWNLOAD_ORDER, "status", is_successful().alias("ok")
        )
        .distinct()
        .groupBy(*URL_KEY)
        .agg(
            F.bool_or("ok").alias("stored"),
            F.count("*").alias("n_tries"),
            F.max_by("status", F.struct(*DOWNLOAD_ORDER)).alias("last_status"),
            F.max("fetched_at").alias("last_tried_at"),
        )
    )
    return (
        explode_listed_urls(manifest_files)
        .select(*URL_KEY)
        .distinct()
        .join(history, list(URL_KEY), "left")
        .filter("stored IS NOT TRUE")
        .select(
            *URL_KEY,
            F.zeroifnull("n_tries").alias("n_tries"),
            "last_status",
            "last_tried_at",
        )
    )
