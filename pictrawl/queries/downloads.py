"""Queries on ingested downloads and their hosts."""

from pyspark.sql import DataFrame, SparkSession

from pictrawl.jobs.fetch import IMAGE_FETCHER
from pictrawl.models.download_failure import train_and_evaluate
from pictrawl.operators.downloads import get_pending_urls, settle_urls
from pictrawl.plans.workers import pace_by_host
from pictrawl.reports import downloads as reports
from pictrawl.reports import estimates
from pictrawl.sources.manifests import get_latest_files
from pictrawl.sources.tables import read_table
from pictrawl.workspace import new_output_path


def download_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each image URL's outcome after at most four attempts."""
    return settle_urls(read_table(spark, data_dir, "downloads"))


def download_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule pending URLs per host using the image fetcher's rate limit."""
    files = get_latest_files(read_table(spark, data_dir, "manifest_files"))
    downloads = read_table(spark, data_dir, "downloads")
    seconds_per_request = IMAGE_FETCHER.pause_seconds / IMAGE_FETCHER.lanes_per_host
    return pace_by_host(get_pending_urls(files, downloads), seconds_per_request)


def host_download_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each image host's daily outcome counts and most frequent error."""
    return reports.host_health(read_table(spark, data_dir, "downloads"))


def shared_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return image URLs that were downloaded for more than one keyword."""
    return reports.find_shared_urls(read_table(spark, data_dir, "downloads"))


def download_content_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often a stored file's content type does not match its extension."""
    return reports.compare_content_to_suffix(read_table(spark, data_dir, "downloads"))


def approx_distinct_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct image URL counts per engine."""
    return estimates.estimate_daily_distinct_urls(
        read_table(spark, data_dir, "downloads")
    )


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 file sizes per host."""
    return estimates.estimate_size_quantiles(read_table(spark, data_dir, "downloads"))


def download_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict failure probabilities for the last week's downloads with a model trained on earlier ones."""
    downloads = read_table(spark, data_dir, "downloads")
    return train_and_evaluate(downloads, new_output_path(spark, "failure-model"))
