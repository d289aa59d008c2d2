"""Reports on the yield of captured result pages, by page, filter, engine and keyword."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pictrawl import engines as sites
from pictrawl.engines import Engines
from pictrawl.functions import html
from pictrawl.functions.content import image_format
from pictrawl.functions.responses import is_usable_capture, is_successful
from pictrawl.functions.urls import origin
from pictrawl.operators.downloads import get_url_states
from pictrawl.operators.extraction import page_urls, read_all_pages, read_good_pages
from pictrawl.operators.feeds import explode_values, latest_per_key
from pictrawl.operators.joins import lookup_join
from pictrawl.operators.keywords import terms
from pictrawl.operators.ordered import OrderedGroups
from pictrawl.operators.url_sets import count_new_urls_per_page
from pictrawl.schemas import (
    CAPTURE_ORDER,
    CRAWL_KEY,
    DOWNLOAD_ORDER,
    MANIFEST_KEY,
    URL_KEY,
)
from pictrawl.workspace import materialize


def navigation_links(captures: DataFrame) -> DataFrame:
    """Extract root-relative navigation links from usable captures and flag whether each target was captured."""
    extracted = html.select(F.col("body"), {"hrefs": html.Rule("nav a", "href")})
    links = (
        explode_values(
            captures.filter(is_usable_capture()).withColumn("found", extracted),
            "found.hrefs",
            "href",
        )
        .filter(F.col("href").rlike(r"\A/(?!/)"))
        .groupBy("engine", F.concat(origin(F.col("url")), "href").alias("link"))
        .agg(F.count_distinct("capture_id").alias("n_pages"))
    )
    captured_urls = (
        captures.select(F.col("url").alias("link"))
        .distinct()
        .withColumn("known", F.lit(True))
    )
    return lookup_join(links, captured_urls, ["link"], "left").select(
        "engine", "link", "n_pages", F.col("known").isNotNull().alias("known")
    )


def url_set_growth(
    captures: DataFrame, engines: Engines = sites.SEARCH_ENGINES
) -> DataFrame:
    """Return the cumulative distinct URL count per engine and keyword after each usable capture."""
    return (
        OrderedGroups.of(
            count_new_urls_per_page(captures, engines, MANIFEST_KEY),
            MANIFEST_KEY,
            CAPTURE_ORDER,
        )
        .running_sum("set_size", F.col("n_new"))
        .rows()
        .select("capture_id", *MANIFEST_KEY, "n_urls", "n_new", "set_size")
    )


def downloads_per_page(
    captures: DataFrame, downloads: DataFrame, engines: Engines = sites.STOCK_ENGINES
) -> DataFrame:
    """Count stored images per page, with a running total per crawl."""
    page_key = [*CRAWL_KEY, "page"]
    latest_pages = latest_per_key(
        read_good_pages(captures, engines), page_key, CAPTURE_ORDER, ["image_urls"]
    )
    result_urls = explode_values(
        latest_pages, "image_urls", "url", keep_empty=True
    ).drop("image_urls")
    page_counts = (
        lookup_join(result_urls, get_url_states(downloads), URL_KEY, "left")
        .groupBy(*page_key)
        .agg(F.count("url").alias("n_found"), F.count_if("stored").alias("n_stored"))
    )
    by_crawl = OrderedGroups.of(materialize(page_counts), CRAWL_KEY, ["page"])
    return by_crawl.running_sum("total_stored", F.col("n_stored")).rows()


def overlap_between_engines(
    captures: DataFrame, engines: Engines = sites.MANIFEST_ENGINES
) -> DataFrame:
    """Compute URL overlap and Jaccard similarity per engine pair, over keywords with results in both engines.

    Each URL gets one flag per engine, so the pairs are computed as columns of one aggregation to avoid a self-join.
    """
    engines = sites.resolve(engines)
    flag_columns = {
        name: f"has_{index}"
        for index, name in enumerate(sorted(engine.name for engine in engines))
    }
    if len(flag_columns) < 2:
        raise ValueError("an overlap needs at least two engines")
    pair_aggregates = [
        F.struct(
            F.lit(engine_a).alias("engine_a"),
            F.lit(engine_b).alias("engine_b"),
            F.expr(f"count_if({flag_columns[engine_a]}) AS n_a"),
            F.expr(f"count_if({flag_columns[engine_b]}) AS n_b"),
            F.expr(
                f"count_if({flag_columns[engine_a]} AND {flag_columns[engine_b]}) AS n_both"
            ),
        )
        for engine_a, engine_b in combinations(flag_columns, 2)
    ]
    return (
        page_urls(read_good_pages(captures, engines), MANIFEST_KEY)
        .groupBy(*URL_KEY)
        .agg(
            *(
                F.bool_or(F.col("engine") == name).alias(column)
                for name, column in flag_columns.items()
            )
        )
        .groupBy("keyword")
        .agg(F.array(*pair_aggregates).alias("pairs"))
        .select(F.inline("pairs"))
        .filter("n_a > 0 AND n_b > 0")
        .groupBy("engine_a", "engine_b")
        .agg(
            F.count("*").alias("n_keywords"),
            *(F.sum(name).alias(name) for name in ("n_a", "n_b", "n_both")),
        )
        .withColumn("jaccard", F.expr("n_both / (n_a + n_b - n_both)"))
    )


def yield_by_facet(
    captures: DataFrame, engines: Engines = sites.FILTERED_SEARCH_ENGINES
) -> DataFrame:
    """Count the requests, URLs and exclusive URLs for each engine's size, colour and mode filters."""
    facet_key = ["engine", "facet"]
    pages = materialize(
        read_all_pages(captures, engines).select(
            *facet_key, "keyword", "capture_id", "image_urls"
        )
    )
    request_counts = pages.groupBy(*facet_key).agg(
        F.count_distinct("capture_id").alias("n_requests")
    )
    facet_urls = page_urls(pages, [*facet_key, "keyword"]).distinct()
    exclusive_urls = (
        facet_urls.groupBy("engine", *URL_KEY)
        .agg(F.count("*").alias("n_facets"), F.min("facet").alias("facet"))
        .filter("n_facets = 1")
    )
    return (
        request_counts.join(
            facet_urls.groupBy(*facet_key).agg(F.count("*").alias("n_urls")),
            facet_key,
            "left",
        )
        .join(
            exclusive_urls.groupBy(*facet_key).agg(F.count("*").alias("n_only_here")),
            facet_key,
            "left",
        )
        .fillna(0)
        .withColumn("only_here_per_request", F.col("n_only_here") / F.col("n_requests"))
    )


def funnel(keywords: DataFrame, captures: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return per-keyword funnel counts showing drop-off from requested pages to downloads detected as images."""
    # Count each page on its first result row (or its null row if empty) so that bodies are scanned only once.
    is_first_row = F.zeroifnull("position") == 0
    counts_by_url = (
        read_all_pages(captures)
        .select("keyword", "capture_id", "good", "image_urls")
        .dropDuplicates(["capture_id"])
        .select(
            "keyword", "good", F.posexplode_outer("image_urls").alias("position", "url")
        )
        .groupBy(*URL_KEY)
        .agg(
            F.count_if(is_first_row).alias("n_pages"),
            F.count_if(is_first_row & F.col("good")).alias("n_good"),
            F.count("url").alias("n_results"),
        )
    )
    is_image = image_format(F.col("body")).isNotNull()
    success_sort_key = F.when(F.col("ok"), F.struct(*DOWNLOAD_ORDER))
    download_states = (
        downloads.select(
            *URL_KEY,
            *DOWNLOAD_ORDER,
            is_successful().alias("ok"),
            is_image.alias("is_image"),
        )
        .groupBy(*URL_KEY)
        .agg(
            F.bool_or("ok").alias("stored"),
            F.max_by("is_image", success_sort_key).alias("is_image"),
        )
    )
    counts_by_keyword = (
        counts_by_url.join(download_states, list(URL_KEY), "left")
        .groupBy("keyword")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_pages", "n_good", "n_results")),
            F.count("url").alias("n_urls"),
            F.count("stored").alias("n_tried"),
            F.count_if("stored").alias("n_stored"),
            F.count_if("is_image").alias("n_images"),
        )
    )
    return terms(keywords).join(counts_by_keyword, "keyword", "left").fillna(0)
