"""Fetch jobs: send pending requests and land the responses as captures and downloads.

Responses are appended to ``{output}/captures`` and ``{output}/downloads``. Each pass skips requests that have
already succeeded or exhausted their retries, so rerunning a job resumes it. A retried task resends its portion of
one wave of requests, but the responses are committed only once.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pictrawl import schemas
from pictrawl.engines import PAGED_ENGINES
from pictrawl.functions.responses import is_usable_capture
from pictrawl.functions.urls import host
from pictrawl.operators.downloads import ATTEMPTS_WITH_RETRY_PASS, get_pending_urls
from pictrawl.operators.keywords import filter_by_keywords, terms
from pictrawl.plans.requests import plan_follow_ups, plan_next_pages, plan_requests
from pictrawl.plans.resolution import with_request_state
from pictrawl.plans.workers import deal_into_waves
from pictrawl.sinks.tables import MAX_COMMITS, OutputTable, save_table
from pictrawl.sources.web import Fetcher
from pictrawl.workspace import materialize

PAGE_FETCHER = Fetcher()
IMAGE_FETCHER = Fetcher(
    timeout_seconds=8.0, pause_seconds=0.2, tries=2, lanes_per_host=4
)
PAGES_AHEAD = 5
WAVES_PER_SPAN = 1000
# Cap the rows per file: planned URLs compress so well that a single task would otherwise scan ten million.
PAGES_PER_FILE = 100_000


def landing_table(spark: SparkSession, output: str, name: str) -> OutputTable:
    """Return the ``captures`` or ``downloads`` landing table, with the schema that all other jobs expect."""
    return OutputTable(spark, f"{output}/{name}", schemas.TABLES[name])


def _save_waves(requests: DataFrame, path: str) -> DataFrame:
    """Write requests sorted by ``wave`` and partitioned by ``span``, a range of consecutive waves.

    A high-volume host needs hundreds of thousands of waves, far too many for a directory and file per wave.
    """
    spans = requests.withColumn(
        "span", F.expr(f"wave div {WAVES_PER_SPAN}")
    ).sortWithinPartitions("span", "wave")
    return OutputTable(requests.sparkSession, path, partition_by=["span"]).replace(
        spans
    )


def filter_wave(requests: DataFrame, wave: int) -> DataFrame:
    """Filter saved ``requests`` to one wave, using partition pruning on ``span`` and Parquet page skipping."""
    return requests.filter(
        (F.col("span") == wave // WAVES_PER_SPAN) & (F.col("wave") == wave)
    ).drop("span")


def _fetch_and_append(
    requests: DataFrame,
    fetcher: Fetcher,
    table: OutputTable,
    extra_columns: Mapping[str, Column],
) -> DataFrame:
    """Fetch ``requests``, append the responses to ``table`` with new IDs and ``extra_columns``, and return them.

    Rate-limited fetching takes hours, so requests are batched into waves, each committed before the next starts.
    """
    waves = deal_into_waves(requests, fetcher.lanes_per_host, fetcher.requests_per_wave)
    waves = _save_waves(waves, f"{table.path}_requests")
    existing = table.read()
    n_waves = waves.agg(F.zeroifnull(F.max("wave") + 1)).first()[0]
    id_column = existing.columns[0]
    max_id = initial_max_id = existing.agg(F.max(id_column)).first()[0] or 0
    for wave in range(n_waves):
        responses = fetcher.fetch(filter_wave(waves, wave))
        rows = responses.withColumns(
            {id_column: F.monotonically_increasing_id() + (max_id + 1), **extra_columns}
        )
        table.fold(MAX_COMMITS)
        max_id = (
            table.append(rows.select(*existing.columns))
            .agg(F.max(id_column))
            .first()[0]
            or max_id
        )
    return table.read().filter(F.col(id_column) > initial_max_id)


def _filter_retryable(
    unresolved: DataFrame, fetcher: Fetcher, report_path: str
) -> DataFrame:
    """Return requests with attempts remaining and write the rest to ``report_path``."""
    unresolved = materialize(unresolved)
    is_retryable = F.col("n_tries") < fetcher.give_up_after
    save_table(unresolved.filter(~is_retryable), report_path)
    return unresolved.filter(is_retryable)


def resolve_plan(
    keywords: DataFrame, templates: DataFrame, captures: DataFrame, output: str
) -> DataFrame:
    """Write the state of every planned request to ``{output}/requests``, and return it.

    Requests in state ``good`` go to the ``list=done`` partition; all others go to ``list=next_pass``.
    """
    plan = plan_requests(terms(keywords), templates).select(
        "template_id", "keyword", "page", "url"
    )
    states = with_request_state(plan, captures).withColumn(
        "list", F.expr("if(state = 'good', 'done', 'next_pass')")
    )
    return (
        OutputTable(plan.sparkSession, f"{output}/requests", partition_by=["list"])
        .replace(states)
        .drop("list")
    )


def plan_pass(
    keywords: DataFrame,
    templates: DataFrame,
    captures: DataFrame,
    files: DataFrame,
    downloads: DataFrame,
    output: str,
    max_attempts: int = ATTEMPTS_WITH_RETRY_PASS,
    page_lanes: int = PAGE_FETCHER.lanes_per_host,
    image_lanes: int = IMAGE_FETCHER.lanes_per_host,
    wave_size: int = PAGE_FETCHER.requests_per_wave,
) -> DataFrame:
    """Find all unresolved page and image requests from the landed data, without sending any.

    Pages come from all fixed page ranges, and images from the current manifest ``files``. Requests that have reached
    ``max_attempts`` are ``given_up`` and written to ``{output}/given_up``. The rest are ``open`` and written to
    ``{output}/open`` with their per-host lane and wave; use ``filter_wave`` to read one wave from that table.
    ``{output}/unsettled_pages`` is a staging table.
    """
    planned = plan_requests(terms(keywords), templates).select(*schemas.URL_KEY)
    pages = (
        with_request_state(planned, captures)
        .filter("state != 'good'")
        .withColumnRenamed("n_captures", "n_tries")
    )
    columns = (*schemas.URL_KEY, "n_tries", host(F.col("url")).alias("host"))
    is_retryable = F.col("n_tries") < max_attempts
    # Pages dominate the row count. Unlike a checkpoint, a staging table lets each step scan only the data it needs.
    write_options = {"maxRecordsPerFile": str(PAGES_PER_FILE)}
    staging_table = OutputTable(
        pages.sparkSession, f"{output}/unsettled_pages", write_options=write_options
    )
    pages = staging_table.replace(pages.select(*columns))
    page_kind = F.lit("page").alias("kind")
    images = materialize(
        get_pending_urls(files, downloads).select(
            F.lit("image").alias("kind"), *columns
        )
    )

    waves = deal_into_waves(
        pages.filter(is_retryable), page_lanes, wave_size, distinct=True
    ).select(page_kind, "*")
    waves = waves.unionByName(
        deal_into_waves(images.filter(is_retryable), image_lanes, wave_size)
    )
    exhausted = (
        pages.filter(~is_retryable)
        .distinct()
        .select(page_kind, "*")
        .unionByName(images.filter(~is_retryable))
    )
    requests = _save_waves(waves, f"{output}/open").unionByName(
        save_table(exhausted, f"{output}/given_up"), True
    )
    state = F.when(is_retryable, "open").otherwise("given_up").alias("state")
    return requests.select(
        "kind", *schemas.URL_KEY, "host", "n_tries", state, "lane", "wave"
    )


def fetch_pages(
    keywords: DataFrame,
    templates: DataFrame,
    output: str,
    engines: Sequence[str] | None = None,
    fetcher: Fetcher = PAGE_FETCHER,
    photos_wanted: int | None = None,
    pages_ahead: int = PAGES_AHEAD,
    crawl: str = "",
) -> DataFrame:
    """Fetch the planned pages that have no usable capture yet, and return the new captures.

    Some sites need several passes. Follow-up pages discovered on a first page are fetched in the next pass, and
    sites with open-ended pagination advance by ``pages_ahead`` pages per pass.

    Pages that have exhausted their retries are listed in ``{output}/pages_given_up``. Attempts and blocks are counted
    per ``crawl``, so a new crawl name retries all abandoned pages.
    """
    table = landing_table(keywords.sparkSession, output, "captures")
    existing = table.read()
    columns = ("engine", "keyword", "facet", "page", "url")
    if engines is not None:
        templates = templates.filter(F.col("engine").isin(list(engines)))
    fixed = plan_requests(
        terms(keywords),
        templates.filter(~F.col("engine").isin(*PAGED_ENGINES)),
        None,
        photos_wanted,
    )
    follow_ups = filter_by_keywords(plan_follow_ups(existing, templates), keywords)
    crawl_id = F.xxhash64("engine", "keyword", F.lit(crawl or None))
    next_pages = plan_next_pages(keywords, templates, existing, pages_ahead, crawl_id)
    plan = materialize(
        fixed.select(*columns)
        .union(follow_ups.select(*columns))
        .union(next_pages.select(*columns))
    )
    relevant = existing.filter(is_usable_capture() | (F.col("crawl_id") == crawl_id))
    unresolved = (
        with_request_state(plan, relevant)
        .filter("state != 'good'")
        .withColumnRenamed("n_captures", "n_tries")
    )
    capture_columns = {
        "crawl_id": crawl_id,
        "body": F.make_valid_utf8(F.col("body").cast("string")),
    }
    requests = _filter_retryable(unresolved, fetcher, f"{output}/pages_given_up")
    return _fetch_and_append(requests.select(*columns), fetcher, table, capture_columns)


def fetch_images(
    files: DataFrame, output: str, fetcher: Fetcher = IMAGE_FETCHER
) -> DataFrame:
    """Fetch the URLs in the current manifest ``files`` that are not stored yet, and return the new downloads.

    URLs that have exhausted their retries are listed in ``{output}/images_given_up``.
    """
    table = landing_table(files.sparkSession, output, "downloads")
    requests = _filter_retryable(
        get_pending_urls(files, table.read()), fetcher, f"{output}/images_given_up"
    )
    return _fetch_and_append(
        requests.select(*schemas.URL_KEY),
        fetcher,
        table,
        {"engine": F.lit(None).cast("string")},
    )
