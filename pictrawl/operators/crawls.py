"""Stop conditions for crawls that fetch their pages in order.

A crawl may have any number of captures, but they are first deduplicated to one per page. Window partitions
here therefore contain at most ``last_page`` rows per crawl.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pictrawl.engines import PAGED_ENGINES
from pictrawl.functions import responses
from pictrawl.operators import extraction
from pictrawl.operators.joins import lookup_join
from pictrawl.operators.ordered import OrderedGroups
from pictrawl.schemas import CAPTURE_ORDER, CRAWL_KEY, MANIFEST_KEY
from pictrawl.workspace import materialize

LAST_PAGE = 100
EMPTY_PAGE_LIMIT = 3
MAX_BLOCKED_REQUESTS = 5


def _page_window() -> WindowSpec:
    return Window.partitionBy(*CRAWL_KEY).orderBy("page")


def reached_empty_page_limit(n_results: Column) -> Column:
    """Return whether a page is the last of three consecutive pages without results."""
    trailing_window = _page_window().rowsBetween(
        1 - EMPTY_PAGE_LIMIT, Window.currentRow
    )
    return F.count_if(n_results == 0).over(trailing_window) == EMPTY_PAGE_LIMIT


def get_reachable_pages(
    pages: DataFrame, last_page: int, stop_after: Column | None = None
) -> DataFrame:
    """Return each crawl's pages from page 1 up to the first gap, ``last_page`` or a page matching ``stop_after``.

    ``pages`` must have at most one row per crawl and page. To stop before a page, filter it out.
    """
    preceding_window = _page_window().rowsBetween(Window.unboundedPreceding, -1)
    # A page is reachable if and only if all preceding pages are present and none meets the stop condition.
    n_passed = F.count_if(~F.col("_stops")).over(preceding_window)
    return (
        pages.filter(F.col("page").between(1, last_page))
        .withColumn("_stops", F.lit(False) if stop_after is None else stop_after)
        .withColumn("_reached", n_passed == F.col("page") - 1)
        .filter("_reached")
        .drop("_stops", "_reached")
    )


def get_stop_reasons(captures: DataFrame, last_page: int = LAST_PAGE) -> DataFrame:
    """Return where and why each paginated crawl should have stopped, and its number of requests past that page."""
    stop_signal_rules = (
        extraction.TITLE_RULE | extraction.HEADING_RULE | extraction.NEXT_BUTTON_RULE
    )
    page_state = F.struct(
        extraction.has_end_notice().alias("ended"),
        extraction.has_next().alias("has_next"),
        F.size("results").alias("n_results"),
    )
    pages = materialize(
        extraction.read_all_pages(captures, PAGED_ENGINES, stop_signal_rules)
        .select(*CRAWL_KEY, "page", *CAPTURE_ORDER, "good", page_state.alias("state"))
        .distinct()
        .groupBy(*CRAWL_KEY, "page")
        .agg(
            F.count("*").alias("n_captures"),
            F.max_by("state", F.when(F.col("good"), F.struct(*CAPTURE_ORDER))).alias(
                "state"
            ),
        )
    )
    uses_next_button = F.col("engine") == "caption"
    stop_reason = (
        F.when(F.col("state.ended"), "end_notice")
        .when(uses_next_button & ~F.col("state.has_next"), "no_next")
        .when(
            ~uses_next_button & reached_empty_page_limit(F.col("state.n_results")),
            "empty",
        )
        .when(F.col("page") == last_page, "page_cap")
    )
    usable_pages = pages.filter(
        F.col("state").isNotNull() & F.col("page").between(1, last_page)
    )
    crawl_progress = (
        get_reachable_pages(
            usable_pages.withColumn("reason", stop_reason),
            last_page,
            F.col("reason").isNotNull(),
        )
        .groupBy(*CRAWL_KEY)
        .agg(
            F.max("reason").alias("reason"),
            F.count_if(F.col("reason").isNull()).alias("n_passed"),
        )
    )
    stop_page = (F.zeroifnull("n_passed") + 1).cast("int")
    return (
        lookup_join(pages.drop("state"), crawl_progress, CRAWL_KEY, "left")
        .groupBy(
            *CRAWL_KEY,
            stop_page.alias("stop_page"),
            F.coalesce("reason", F.lit("missing")).alias("reason")
        )
        .agg(
            F.sum(
                F.when(F.col("page") > stop_page, F.col("n_captures")).otherwise(0)
            ).alias("extra_captures")
        )
    )


def find_blocked_searches(
    captures: DataFrame,
    crawl_id: Column | None = None,
    max_blocked: int = MAX_BLOCKED_REQUESTS,
) -> DataFrame:
    """Find searches whose current crawl was blocked at least ``max_blocked`` times since their last usable capture.

    A search is an engine and keyword pair. Both block pages and HTTP 403 responses count. The current crawl is the
    one with the latest capture, unless ``crawl_id`` specifies it as an expression over ``engine`` and ``keyword``.
    """
    is_refused = responses.is_blocked() | F.col("status").eqNullSafe(403)
    request_cols = (
        F.struct(*CAPTURE_ORDER).alias("turn"),
        responses.is_usable_capture().alias("good"),
        is_refused.alias("refused"),
    )
    requests = materialize(captures.select(*CRAWL_KEY, *request_cols))
    search_states = requests.groupBy(*MANIFEST_KEY).agg(
        F.max_by("crawl_id", "turn").alias("latest_crawl"),
        F.expr("max(turn) FILTER (WHERE good)").alias("last_good"),
    )
    return (
        lookup_join(requests.filter("refused").distinct(), search_states, MANIFEST_KEY)
        .filter(
            F.col("crawl_id")
            == (F.col("latest_crawl") if crawl_id is None else crawl_id)
        )
        .filter("last_good IS NULL OR turn > last_good")
        .groupBy(*MANIFEST_KEY)
        .agg(F.count("*").alias("n_refusals"))
        .filter(F.col("n_refusals") >= max_blocked)
    )


def summarize_block_streaks(
    captures: DataFrame, max_blocked: int = MAX_BLOCKED_REQUESTS
) -> DataFrame:
    """For each crawl with blocked requests, return their count, longest streak and when one hit ``max_blocked``."""
    block_flags = captures.select(
        *CRAWL_KEY, *CAPTURE_ORDER, responses.is_blocked().alias("blocked")
    ).distinct()
    streaks = (
        OrderedGroups.of(materialize(block_flags), CRAWL_KEY, CAPTURE_ORDER)
        .streak("run", F.col("blocked"))
        .rows()
    )
    return (
        streaks.filter("blocked")
        .groupBy(*CRAWL_KEY)
        .agg(
            F.count("*").alias("n_blocked"),
            F.max("run").alias("longest_run"),
            (F.max("run") >= max_blocked).alias("abandoned"),
            F.min(F.when(F.col("run") == max_blocked, F.col("fetched_at"))).alias(
                "abandoned_at"
            ),
        )
    )
