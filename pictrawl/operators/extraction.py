"""Extract search results from captured pages.

Each page is parsed once, in the scan stage, and its body is dropped immediately. Downstream shuffles
carry only the few extracted values.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pictrawl.engines import (
    ENGINES,
    NEXT_BUTTON_SELECTOR,
    Engine,
    Engines,
    Page,
    resolve,
)
from pictrawl.functions import html, responses
from pictrawl.functions.html import Rule
from pictrawl.functions.text import null_as_false, replace_each, strip
from pictrawl.functions.urls import is_link
from pictrawl.operators.feeds import explode_values, latest_per_key
from pictrawl.operators.joins import bloom_prefilter
from pictrawl.operators.keywords import filter_by_keywords
from pictrawl.schemas import CAPTURE_ORDER, MANIFEST_KEY
from pictrawl.sources.keywords import Keywords, as_keyword_list

TITLE_RULE = {"titles": Rule("title")}
HEADING_RULE = {"headings": Rule("h1")}
NEXT_BUTTON_RULE = {"next_buttons": Rule(NEXT_BUTTON_SELECTOR, "class")}

Rules = Mapping[str, Rule]


def title() -> Column:
    """Return the text of the first title. Requires pages parsed with ``TITLE_RULE``."""
    return F.get("found.titles", 0)


def heading() -> Column:
    """Return the text of the first heading. Requires pages parsed with ``HEADING_RULE``."""
    return F.get("found.headings", 0)


def has_next() -> Column:
    """Return whether the page has a next button. Requires pages parsed with ``NEXT_BUTTON_RULE``."""
    return null_as_false(F.array_size("found.next_buttons") > 0)


def has_end_notice() -> Column:
    """Return whether the page has an end-of-results notice. Requires ``TITLE_RULE`` and ``HEADING_RULE``."""
    return responses.is_end_heading(heading()) | responses.is_end_title(title())


def _case_by_engine(
    engines: Sequence[Engine],
    value_fn: Callable[[Engine], Column],
    default: Column | None = None,
) -> Column:
    case_expr = F.when(F.lit(False), None)
    for engine in engines:
        case_expr = case_expr.when(F.col("engine") == engine.name, value_fn(engine))
    return case_expr.otherwise(default)


def filter_by_engines(df: DataFrame, engines: Engines) -> DataFrame:
    """Return the rows whose ``engine`` is one of ``engines``."""
    return df.filter(F.col("engine").isin([engine.name for engine in resolve(engines)]))


def _with_rule_matches(
    captures: DataFrame, engines: Sequence[Engine], extra_rules: Rules
) -> DataFrame:
    """Add ``found``, the values matched by each engine's rules. Only HTML bodies are sent from the JVM to Python."""
    rules = {
        engine.name: {**engine.rules, **extra_rules}
        for engine in engines
        if engine.rules or extra_rules
    }
    if not rules:
        return captures
    mixed_format_engines = [engine for engine in engines if engine.is_html]
    is_html = _case_by_engine(
        mixed_format_engines,
        lambda engine: engine.is_html(F.col("page")),
        F.col("engine").isin(*rules),
    )
    return captures.withColumn(
        "found",
        html.select_by_site(F.when(is_html, F.col("body")), F.col("engine"), rules),
    )


def read_pages(
    captures: DataFrame,
    engines: Engines | None = None,
    extra_rules: Rules | None = None,
    keywords: Keywords | None = None,
) -> DataFrame:
    """Parse the captures for ``engines`` and ``keywords`` (default: all), replacing bodies with extracted values.

    ``results`` has one raw value per result and is null if the body is missing, unparseable or from an unknown
    engine. ``image_urls`` (null where a result has no URL) and ``captions`` are aligned with it by index.
    Matches for ``extra_rules`` are returned as fields of ``found``.
    """
    resolved_engines = resolve(ENGINES if engines is None else engines)
    if engines is not None:
        captures = filter_by_engines(captures, resolved_engines)
    if keywords is not None:
        keywords = as_keyword_list(captures.sparkSession, keywords)
        captures = bloom_prefilter(captures, keywords, F.xxhash64("keyword"))

    page = Page(F.col("body"), F.col("page"), F.col("found"))
    custom_parser_engines = [engine for engine in resolved_engines if engine.results]
    rule_results = (
        page.found["results"]
        if len(custom_parser_engines) < len(resolved_engines)
        else None
    )
    links = F.transform("results", lambda value: F.when(is_link(value), value))
    image_urls = _case_by_engine(
        [engine for engine in resolved_engines if engine.image_url],
        lambda engine: F.transform(
            links, lambda link: F.when(link.isNotNull(), engine.image_url(link))
        ),
        default=links,
    )
    captions = _case_by_engine(
        [engine for engine in resolved_engines if engine.captions],
        lambda engine: engine.captions(page),
    )
    pages = (
        _with_rule_matches(captures, resolved_engines, extra_rules or {})
        .withColumn(
            "results",
            _case_by_engine(
                custom_parser_engines,
                lambda engine: engine.results(page),
                default=rule_results,
            ),
        )
        .withColumns(
            {"image_urls": image_urls, "captions": captions.cast("array<string>")}
        )
        .drop("body")
    )
    return filter_by_keywords(pages, keywords)


def read_good_pages(
    captures: DataFrame,
    engines: Engines | None = None,
    extra_rules: Rules | None = None,
    keywords: Keywords | None = None,
) -> DataFrame:
    """Apply ``read_pages`` to usable captures only."""
    return read_pages(
        captures.filter(responses.is_usable_capture()), engines, extra_rules, keywords
    )


def read_all_pages(
    captures: DataFrame,
    engines: Engines | None = None,
    extra_rules: Rules | None = None,
) -> DataFrame:
    """Apply ``read_pages`` and add ``good`` and ``blocked`` flags. Unusable captures are kept but not parsed."""
    flagged = captures.withColumns(
        {"good": responses.is_usable_capture(), "blocked": responses.is_blocked()}
    )
    return read_pages(
        flagged.withColumn("body", F.when(F.col("good"), F.col("body"))),
        engines,
        extra_rules,
    )


def distinct_page_urls() -> Column:
    """Return the distinct image URLs of a parsed page."""
    return F.array_distinct(F.array_compact("image_urls"))


def page_urls(
    pages: DataFrame, columns: Sequence[str], keep_empty: bool = False
) -> DataFrame:
    """Return ``columns`` and ``url`` for each distinct image URL of each parsed page."""
    return explode_values(pages, distinct_page_urls(), "url", keep_empty).select(
        *columns, "url"
    )


def numbered_results(captures: DataFrame, engines: Engines | None = None) -> DataFrame:
    """Return one row per usable capture and result with an image URL, numbered in document order."""
    url_caption_pairs = F.transform(
        "image_urls",
        lambda url, index: F.struct(
            url.alias("image_url"), F.get("captions", index).alias("alt")
        ),
    )
    pairs_with_url = F.filter(
        url_caption_pairs, lambda pair: pair["image_url"].isNotNull()
    )
    return (
        read_good_pages(captures, engines)
        .select(
            "capture_id", "engine", "keyword", "page", pairs_with_url.alias("pairs")
        )
        .dropDuplicates(["capture_id"])
        .select("*", F.posexplode("pairs").alias("position", "pair"))
        .select(
            "capture_id",
            (F.col("position") + 1).alias("result_no"),
            "engine",
            "keyword",
            "page",
            "pair.*",
        )
    )


def total_rule(engine: Engine) -> Rules:
    """Return the rule that extracts the total page count from the engine's first page."""
    if engine.page_total is None:
        raise ValueError(f"the pages of {engine.name} state no total")
    return {"totals": engine.page_total.rule}


def extract_page_totals(pages: DataFrame, engines: Sequence[Engine]) -> DataFrame:
    """Extract ``total_pages`` (default 1) per engine and keyword from the latest page 1 parsed with ``total_rule``."""
    raw_total = F.get(F.array_compact("found.totals"), 0)
    cleaned_total = _case_by_engine(
        engines,
        lambda engine: replace_each(
            raw_total, dict.fromkeys(engine.page_total.ignored, "")
        ),
    )
    total_pages = F.coalesce(
        F.regexp_extract(strip(cleaned_total), r"\A[0-9]{1,9}\z", 0).try_cast("int"),
        F.lit(1),
    )
    first_pages = pages.filter("page = 1").withColumn("total_pages", total_pages)
    return latest_per_key(first_pages, MANIFEST_KEY, CAPTURE_ORDER, ["total_pages"])


def read_page_totals(captures: DataFrame, engines: Engines) -> DataFrame:
    """Apply ``extract_page_totals`` to usable captures, parsing only the page counts on first pages."""
    engines = resolve(engines)
    matches = html.select_by_site(
        F.col("body"),
        F.col("engine"),
        {engine.name: total_rule(engine) for engine in engines},
    )
    first_pages = filter_by_engines(captures, engines).filter(
        (F.col("page") == 1) & responses.is_usable_capture()
    )
    return extract_page_totals(first_pages.withColumn("found", matches), engines)


def label_captures(captures: DataFrame) -> DataFrame:
    """Return each capture's status class, title, heading, next button flag and overall label."""
    label = (
        F.when(responses.is_blocked() | (F.col("status") == 403), "blocked")
        .when(~responses.is_successful(), "failed")
        .when(has_end_notice(), "end")
        .otherwise("ok")
    )
    return (
        captures.withColumn(
            "found",
            html.select(F.col("body"), TITLE_RULE | HEADING_RULE | NEXT_BUTTON_RULE),
        )
        .select(
            "capture_id",
            responses.status_class().alias("status_class"),
            strip(title()).alias("title"),
            strip(heading()).alias("heading"),
            has_next().alias("has_next"),
            label.alias("label"),
        )
        .distinct()
    )


def rules_from_table(rules_df: DataFrame) -> dict[str, Rule]:
    """Collect rules from a table of ``rule_name``, ``selector`` and ``value``. They are copied to every task."""
    rows = rules_df.select("rule_name", "selector", "value").collect()
    rules_by_name = {name: Rule(selector, value) for name, selector, value in rows}
    if len(rules_by_name) < len(rows):
        raise ValueError("the rules of a table need distinct names")
    return rules_by_name


def apply_rules(pages: DataFrame, rules: Rules | DataFrame) -> DataFrame:
    """Apply ``rules`` to the ``html`` column and return the trimmed, non-empty matches, numbered per page and rule."""
    if isinstance(rules, DataFrame):
        rules = rules_from_table(rules)
    if not rules:
        raise ValueError("at least one rule is needed")
    matches = F.col("found")
    matches_by_rule = F.create_map(
        *(item for name in rules for item in (F.lit(name), matches[name]))
    )
    non_empty_values = F.filter(F.transform("values", strip), lambda value: value != "")
    return (
        pages.select("page_id", html.select(F.col("html"), rules).alias("found"))
        .select("page_id", F.explode(matches_by_rule).alias("rule_name", "values"))
        .select(
            "page_id",
            "rule_name",
            F.posexplode(non_empty_values).alias("position", "match_value"),
        )
        .select(
            "page_id",
            "rule_name",
            (F.col("position") + 1).alias("match_no"),
            "match_value",
        )
    )
