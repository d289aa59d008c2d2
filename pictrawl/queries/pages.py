"""Queries on captured result pages."""

from pyspark.sql import DataFrame, SparkSession

from pictrawl.functions.html import TEXT, Rule
from pictrawl.models.page_yield import fit_yield_curves
from pictrawl.operators import crawls, extraction
from pictrawl.reports import pages as reports
from pictrawl.sources.photo_api import parse_photo_records
from pictrawl.sources.tables import read_for_parsing, read_table

PAGE_RULES = {
    "nav_link": Rule("nav ul > li a", "href"),
    "title": Rule("title", TEXT),
    "heading": Rule("article > h1", TEXT),
    "advert": Rule("div.ad", TEXT),
    "script": Rule("script", TEXT),
}


def capture_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each capture as ok, blocked, failed or past the last result page."""
    return extraction.label_captures(read_for_parsing(spark, data_dir, "captures"))


def extract_image_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract image URLs from the usable captures of all engines."""
    return extraction.numbered_results(read_for_parsing(spark, data_dir, "captures"))


def extract_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract values from arbitrary web pages using ``PAGE_RULES``."""
    return extraction.apply_rules(
        read_for_parsing(spark, data_dir, "pages"), PAGE_RULES
    )


def read_api_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse photo API responses into typed photo records."""
    return parse_photo_records(read_table(spark, data_dir, "captures"))


def link_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return navigation links and whether their target pages were captured."""
    return reports.navigation_links(read_for_parsing(spark, data_dir, "captures"))


def running_distinct_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's cumulative distinct URL count after each page."""
    return reports.url_set_growth(read_for_parsing(spark, data_dir, "captures"))


def page_download_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored images per result page, with a running total per crawl."""
    captures = read_for_parsing(spark, data_dir, "captures")
    downloads = read_table(spark, data_dir, "downloads")
    return reports.downloads_per_page(captures, downloads)


def crawl_stop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return where and why each paginated crawl should have stopped."""
    return crawls.get_stop_reasons(read_for_parsing(spark, data_dir, "captures"))


def abandoned_crawls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return blocked crawls, flagging those blocked five consecutive times."""
    return crawls.summarize_block_streaks(read_table(spark, data_dir, "captures"))


def engine_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap in image URLs between search engines."""
    return reports.overlap_between_engines(
        read_for_parsing(spark, data_dir, "captures")
    )


def facet_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each search filter's URL yield with its request count."""
    return reports.yield_by_facet(read_for_parsing(spark, data_dir, "captures"))


def keyword_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funnel counts per keyword, from requested pages to downloads detected as images."""
    keywords = read_table(spark, data_dir, "keywords")
    captures = read_for_parsing(spark, data_dir, "captures")
    downloads = read_table(spark, data_dir, "downloads")
    return reports.funnel(keywords, captures, downloads)


def page_yield_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decay curve of new images per page for each search engine."""
    return fit_yield_curves(read_for_parsing(spark, data_dir, "captures"))
