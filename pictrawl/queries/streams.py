"""Queries that run a stream over all available input and return its final output."""

from pyspark.sql import DataFrame, SparkSession

from pictrawl.streaming.catalog import start_stream
from pictrawl.workspace import new_output_path


def _run_stream_to_completion(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    return start_stream(
        spark, name, data_dir, new_output_path(spark, "stream")
    ).finish()


def stream_url_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate image URLs per engine and keyword."""
    return _run_stream_to_completion(spark, data_dir, "url_dedup")


def stream_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update search engine manifests as pages arrive."""
    return _run_stream_to_completion(spark, data_dir, "manifests")


def stream_download_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay between each result's capture and its download."""
    return _run_stream_to_completion(spark, data_dir, "download_delay")


def stream_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, successes and bytes per engine and hour."""
    return _run_stream_to_completion(spark, data_dir, "throughput")


def stream_pending_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the queue of URLs whose download attempts have all failed so far."""
    return _run_stream_to_completion(spark, data_dir, "pending_urls")


def stream_log_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert worker updates into the run log as they arrive."""
    return _run_stream_to_completion(spark, data_dir, "log_upsert")


def stream_cooldowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track consecutive errors and cooldowns for each photo API worker."""
    return _run_stream_to_completion(spark, data_dir, "cooldowns")


def stream_folder_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each keyword folder's counts and size, kept current as files land."""
    return _run_stream_to_completion(spark, data_dir, "folder_stats")


def stream_image_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make a final cleaning decision for each image as it arrives."""
    return _run_stream_to_completion(spark, data_dir, "image_cleaning")
