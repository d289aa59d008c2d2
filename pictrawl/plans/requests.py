"""Expand keywords into result-page requests using the request templates."""

from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pictrawl.engines import COUNTED_ENGINES, PAGED_ENGINES, Engines
from pictrawl.functions.urls import replace_spaces, quote
from pictrawl.operators.crawls import find_blocked_searches, get_stop_reasons
from pictrawl.operators.extraction import filter_by_engines, read_page_totals
from pictrawl.operators.keywords import terms
from pictrawl.schemas import MANIFEST_KEY
from pictrawl.session import shuffle_partitions

PHOTOS_PER_PAGE = 500
MAX_BROADCAST_TEMPLATES = 100_000

_NUMBER_PLACEHOLDER = r"\{(page|offset)\}"
_PAGES_PER_ROW = 10_000


class _Templates(NamedTuple):
    """Templates (with a broadcast hint if small), their engines and the maximum numeric placeholders per template."""

    rows: DataFrame
    engines: list[str]
    most_numbers: int


def _validate_templates(templates: DataFrame) -> _Templates:
    n_placeholders = F.regexp_count("url_template", F.lit(_NUMBER_PLACEHOLDER))
    engine_stats = (
        templates.groupBy("engine")
        .agg(F.count("*").alias("n"), F.max(n_placeholders).alias("numbers"))
        .collect()
    )
    can_broadcast = sum(row.n for row in engine_stats) <= MAX_BROADCAST_TEMPLATES
    return _Templates(
        F.broadcast(templates) if can_broadcast else templates,
        sorted(row.engine for row in engine_stats),
        max((row.numbers for row in engine_stats), default=0),
    )


def _build_searches(keywords: DataFrame, templates: _Templates) -> DataFrame:
    """Pair each keyword with every engine and join that engine's templates."""
    engine = F.explode(F.lit(templates.engines).cast("array<string>"))
    return (
        keywords.filter("keyword IS NOT NULL")
        .withColumn("engine", engine)
        .join(templates.rows, "engine")
    )


def _substitute_keyword(text: Column) -> Column:
    """Substitute keyword placeholders. The text is tokenized first, so braces inside a keyword are preserved."""
    keyword = F.col("keyword")

    def substitute_token(token: Column) -> Column:
        return (
            F.when(token == "{keyword}", keyword)
            .when(token == "{quoted}", quote(keyword))
            .when(token == "{slug}", replace_spaces(keyword, "_"))
            .when(token == "{plus}", replace_spaces(keyword, "+"))
            .otherwise(token)
        )

    return F.array_join(
        F.transform(
            F.regexp_extract_all(text, F.lit(r"\{\w+\}|[^{]+|\{"), 0), substitute_token
        ),
        "",
    )


def _expand_page_requests(searches: DataFrame, templates: _Templates) -> DataFrame:
    """Expand each keyword and template pair into one row per ``page``, with its ``url``.

    Page ranges are chunked and repartitioned before they are exploded, so neither a frequently repeated
    keyword nor a very long range ends up in a single task. The keyword is substituted once per chunk,
    leaving only the numeric placeholders to fill in for each page.
    """
    chunk_starts = F.sequence(
        F.col("first_page").cast("long"), "last_page", F.lit(_PAGES_PER_ROW)
    )
    chunks = (
        searches.filter("first_page <= last_page")
        .withColumn("from_page", F.explode(chunk_starts))
        .repartition(
            shuffle_partitions(searches.sparkSession), *searches.columns, "from_page"
        )
        .withColumn(
            "pieces",
            F.transform(
                F.split("url_template", _NUMBER_PLACEHOLDER), _substitute_keyword
            ),
        )
        .withColumn(
            "slots", F.regexp_extract_all("url_template", F.lit(_NUMBER_PLACEHOLDER), 1)
        )
    )
    pages = F.sequence(
        "from_page", F.least(F.col("from_page") + (_PAGES_PER_ROW - 1), "last_page")
    )
    page = F.col("page")
    url_parts = [F.get("pieces", 0)]
    for index in range(templates.most_numbers):
        name = F.get("slots", index)
        value = F.when(name == "page", page).when(
            name == "offset", F.expr("offset_base + offset_step * page")
        )
        url_parts += [value.cast("string"), F.get("pieces", index + 1)]
    return chunks.withColumn("page", F.explode(pages)).select(
        *searches.columns, page.cast("int"), F.concat_ws("", *url_parts).alias("url")
    )


def _last_page(photos_wanted: int | None) -> Column:
    """Return the template's last page, capped for the photo API at the pages needed for ``photos_wanted``."""
    last_page = F.col("last_page")
    if photos_wanted is None:
        return last_page
    return F.least(
        last_page,
        F.when(F.col("engine") == "photoapi", ceil(photos_wanted / PHOTOS_PER_PAGE)),
    )


def plan_requests(
    keywords: DataFrame,
    templates: DataFrame,
    engines: Sequence[str] | None = None,
    photos_wanted: int | None = None,
) -> DataFrame:
    """Plan all requests known in advance for each row of ``keywords`` on ``engines`` (default: all)."""
    if engines is not None:
        templates = templates.filter(F.col("engine").isin(list(engines)))
    bounded = _validate_templates(
        templates.filter("last_page IS NOT NULL").withColumn(
            "last_page", _last_page(photos_wanted)
        )
    )
    passthrough_columns = [name for name in keywords.columns if name != "keyword"]
    requests = _expand_page_requests(_build_searches(keywords, bounded), bounded)
    return requests.select(
        *passthrough_columns, "template_id", "page", "engine", "keyword", "facet", "url"
    )


def plan_follow_ups(
    captures: DataFrame, templates: DataFrame, engines: Engines = COUNTED_ENGINES
) -> DataFrame:
    """Plan follow-up requests for engines whose first page reports the total page count."""
    open_ended = _validate_templates(templates.filter("last_page IS NULL"))
    searches = read_page_totals(captures, engines).join(open_ended.rows, "engine")
    requests = _expand_page_requests(
        searches.withColumn("last_page", F.col("total_pages")), open_ended
    )
    return requests.select(
        "template_id", "keyword", "page", "engine", "facet", "total_pages", "url"
    )


def plan_next_pages(
    keywords: DataFrame,
    templates: DataFrame,
    captures: DataFrame,
    lookahead: int = 1,
    crawl_id: Column | None = None,
) -> DataFrame:
    """Plan the next ``lookahead`` pages per keyword for engines that are paginated until results are exhausted.

    All captures for an engine and keyword count as one search, which resumes at its first page without a usable
    capture. Searches that have met a stop condition are skipped. So are those from ``find_blocked_searches``,
    until a usable capture or a new crawl unblocks them.
    """
    paged_captures = filter_by_engines(captures, PAGED_ENGINES).withColumn(
        "crawl_id", F.lit(0)
    )
    paged_templates = _validate_templates(filter_by_engines(templates, PAGED_ENGINES))
    next_page = F.coalesce("stop_page", F.lit(1))
    pending = (
        _build_searches(terms(keywords), paged_templates)
        .join(get_stop_reasons(paged_captures), list(MANIFEST_KEY), "left")
        .filter("coalesce(reason, 'missing') = 'missing'")
        .join(
            find_blocked_searches(filter_by_engines(captures, PAGED_ENGINES), crawl_id),
            list(MANIFEST_KEY),
            "left_anti",
        )
        .withColumn("first_page", F.greatest("first_page", next_page))
        .withColumn("last_page", F.least("last_page", next_page + (lookahead - 1)))
        .select("keyword", *templates.columns)
    )
    return _expand_page_requests(pending, paged_templates).select(
        "template_id", "keyword", "page", "engine", "facet", "url"
    )
