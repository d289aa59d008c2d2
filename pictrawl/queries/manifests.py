"""Queries that write, validate and compare image URL manifests."""

from pyspark.sql import DataFrame, SparkSession

from pictrawl.jobs.download import check_manifests, list_pending
from pictrawl.jobs.harvest import HARVESTS, merge_harvest, merge_harvest_by_url
from pictrawl.reports.downloads import compute_manifest_coverage
from pictrawl.reports.estimates import estimate_manifest_overlap
from pictrawl.sources.manifests import get_latest_files
from pictrawl.sources.tables import read_for_parsing, read_table
from pictrawl.workspace import new_output_path


def _harvest(spark: SparkSession, data_dir: str, engine: str) -> DataFrame:
    return HARVESTS[engine](
        read_for_parsing(spark, data_dir, "captures"), new_output_path(spark, "harvest")
    )


def harvest_anchor_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build manifests from links that contain the image URL in a query parameter."""
    return _harvest(spark, data_dir, "anchor")


def harvest_itemapi_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build manifests from paginated JSON search responses."""
    return _harvest(spark, data_dir, "itemapi")


def harvest_listapi_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build manifests from embedded JSON on first pages and raw JSON on subsequent pages."""
    return _harvest(spark, data_dir, "listapi")


def harvest_scroll_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build manifests from overlapping snapshots of infinite-scroll pages."""
    return _harvest(spark, data_dir, "scroll")


def harvest_redirect_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build manifests from the redirect links on each keyword's last page, preserving result order."""
    return _harvest(spark, data_dir, "redirect")


def harvest_grid_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build manifests from thumbnails in an HTML table, preserving result order."""
    return _harvest(spark, data_dir, "grid")


def harvest_preview_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build preview image manifests from detail links on pages within the reported page count."""
    return _harvest(spark, data_dir, "preview")


def harvest_mosaic_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build manifests from the thumbnail mosaic on pages within the reported page count."""
    return _harvest(spark, data_dir, "mosaic")


def harvest_marker_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract large-photo URLs from raw page text by matching their suffix."""
    return _harvest(spark, data_dir, "marker")


def read_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the latest version of each manifest file against its declared count."""
    files = get_latest_files(read_table(spark, data_dir, "manifest_files"))
    return check_manifests(files, new_output_path(spark, "manifests"))


def manifest_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newly extracted URLs into the saved manifests."""
    files = get_latest_files(read_table(spark, data_dir, "manifest_files"))
    captures = read_for_parsing(spark, data_dir, "captures")
    return merge_harvest(files, captures, new_output_path(spark, "manifests"))


def manifest_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged manifests as one row per URL with its position, regardless of manifest size."""
    files = get_latest_files(read_table(spark, data_dir, "manifest_files"))
    captures = read_for_parsing(spark, data_dir, "captures")
    return merge_harvest_by_url(files, captures, new_output_path(spark, "manifests"))


def pending_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return manifest URLs that have no successful download yet."""
    files = get_latest_files(read_table(spark, data_dir, "manifest_files"))
    downloads = read_table(spark, data_dir, "downloads")
    return list_pending(files, downloads, new_output_path(spark, "pending"))


def manifest_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of each manifest's URLs that were downloaded successfully."""
    files = get_latest_files(read_table(spark, data_dir, "manifest_files"))
    downloads = read_table(spark, data_dir, "downloads")
    return compute_manifest_coverage(files, downloads)


def approx_manifest_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pairwise overlap between the engines' full URL sets."""
    files = get_latest_files(read_table(spark, data_dir, "manifest_files"))
    return estimate_manifest_overlap(files)
