"""Queries on keyword lists and the request plans built from them."""

from pyspark.sql import DataFrame, SparkSession

from pictrawl.engines import STOCK_ENGINES, WEB_ENGINES
from pictrawl.jobs.fetch import plan_pass, resolve_plan
from pictrawl.jobs.keywords import load_keyword_csv, load_term_lists
from pictrawl.operators.keywords import with_url_forms, deduplicate_keywords
from pictrawl.plans.requests import plan_follow_ups, plan_next_pages, plan_requests
from pictrawl.sources.keywords import find_rejected_files
from pictrawl.sources.manifests import get_latest_files
from pictrawl.sources.tables import read_for_parsing, read_table
from pictrawl.workspace import new_output_path


def read_keyword_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all keyword CSV files, numbering rows in file order."""
    files = read_table(spark, data_dir, "keyword_files")
    return load_keyword_csv(files, new_output_path(spark, "keywords"))


def read_term_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of all plain-text term lists into the keyword list schema."""
    files = read_table(spark, data_dir, "keyword_files")
    return load_term_lists(files, new_output_path(spark, "keywords"))


def rejected_keyword_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unreadable keyword files with their rejection reasons."""
    return find_rejected_files(read_table(spark, data_dir, "keyword_files"))


def keyword_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and renumber the keyword list."""
    return deduplicate_keywords(read_table(spark, data_dir, "keywords"))


def keyword_url_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keyword formatted for URLs and folder names."""
    return with_url_forms(read_table(spark, data_dir, "keywords"))


def plan_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan all result-page requests for every web search engine and its filters."""
    keywords = read_table(spark, data_dir, "keywords")
    templates = read_table(spark, data_dir, "request_templates")
    return plan_requests(keywords, templates, WEB_ENGINES)


def plan_stock_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan all result-page requests for the stock sites, with a 5,000-photo target for the photo API."""
    keywords = read_table(spark, data_dir, "keywords")
    templates = read_table(spark, data_dir, "request_templates")
    return plan_requests(keywords, templates, STOCK_ENGINES, photos_wanted=5000)


def plan_counted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan follow-up requests based on each site's first result pages."""
    captures = read_for_parsing(spark, data_dir, "captures")
    templates = read_table(spark, data_dir, "request_templates")
    return plan_follow_ups(captures, templates).drop("facet")


def plan_next_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the next page request for each unfinished search on a paginated stock site."""
    keywords = read_table(spark, data_dir, "keywords")
    templates = read_table(spark, data_dir, "request_templates")
    return plan_next_pages(
        keywords, templates, read_for_parsing(spark, data_dir, "captures")
    )


def resolve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each planned request as good, blocked, failed or missing."""
    keywords = read_table(spark, data_dir, "keywords")
    templates = read_table(spark, data_dir, "request_templates")
    captures = read_table(spark, data_dir, "captures")
    return resolve_plan(
        keywords, templates, captures, new_output_path(spark, "requests")
    )


def plan_fetch_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next pass's page and image requests with lane and wave assignments, plus abandoned requests."""
    page_tables = (
        read_table(spark, data_dir, name)
        for name in ("keywords", "request_templates", "captures")
    )
    files = get_latest_files(read_table(spark, data_dir, "manifest_files"))
    return plan_pass(
        *page_tables,
        files,
        read_table(spark, data_dir, "downloads"),
        new_output_path(spark, "requests")
    )
