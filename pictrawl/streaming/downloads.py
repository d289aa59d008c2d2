"""Streaming jobs over downloads. Response bodies are reduced to a flag and a length before any stateful operation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pictrawl.functions.measures import truncate_to_hour
from pictrawl.functions.responses import is_successful
from pictrawl.operators.downloads import (
    ATTEMPTS_WITH_RETRY_PASS,
    engine_or_merged,
    n_bytes,
)
from pictrawl.schemas import URL_KEY
from pictrawl.streaming.running import StreamHandle, start_upsert_stream


def hourly_throughput(
    downloads: DataFrame, output: str, every: str | None = None
) -> StreamHandle:
    """Aggregate requests, successes and bytes per engine and hour. Late rows update their event-time hour."""
    ok_bytes = F.when(is_successful(), n_bytes()).alias("ok_bytes")
    hourly_stats = (
        downloads.select("download_id", engine_or_merged(), "fetched_at", ok_bytes)
        .dropDuplicates(["download_id"])
        .groupBy("engine", truncate_to_hour(F.col("fetched_at")).alias("hour_start"))
        .agg(
            F.count("*").alias("n_requests"),
            F.count("ok_bytes").alias("n_ok"),
            F.zeroifnull(F.sum("ok_bytes")).alias("ok_bytes"),
        )
    )
    return start_upsert_stream(hourly_stats, ("engine", "hour_start"), output, every)


def retry_queue(
    downloads: DataFrame, output: str, every: str | None = None
) -> StreamHandle:
    """Maintain the queue of URLs whose download attempts have all failed so far.

    A success deletes the URL from the queue. The success stays in the stream's state, so a later failure cannot
    requeue the URL. URLs that have never failed are not written.
    """
    outcomes = downloads.select(
        "download_id", *URL_KEY, "fetched_at", is_successful().alias("ok")
    )
    attempt_stats = (
        outcomes.dropDuplicates(["download_id"])
        .groupBy(*URL_KEY)
        .agg(
            F.count("*").alias("n_tries"),
            F.max("fetched_at").alias("last_tried_at"),
            F.bool_or("ok").alias("stored"),
            F.bool_and("ok").alias("never_failed"),
        )
        .filter("NOT never_failed")
        .drop("never_failed")
    )
    state = F.when(F.col("n_tries") < ATTEMPTS_WITH_RETRY_PASS, "retry").otherwise(
        "given_up"
    )
    stream = start_upsert_stream(
        attempt_stats.withColumn("state", state),
        URL_KEY,
        output,
        every,
        deleted_by="stored",
    )
    return StreamHandle(stream.query, lambda: stream.current().drop("stored"))
