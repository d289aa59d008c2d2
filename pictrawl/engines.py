"""Supported sites ("engines") and the rules for extracting their results and image URLs.

Any parameter that takes engines accepts both names from ``ENGINES`` and custom ``Engine``
instances.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from pictrawl.functions import urls
from pictrawl.functions.documents import json_records, string_value
from pictrawl.functions.html import FIRST_TEXT, Rule
from pictrawl.sources import photo_api


class Page(NamedTuple):
    """A captured page as passed to an engine: its body, page number and the values extracted by the rules."""

    body: Column
    number: Column
    found: Column


class PageCountRule(NamedTuple):
    """Rule for extracting the page count from a site's first page, with the surrounding text to ignore."""

    rule: Rule
    ignored: tuple[str, ...] = ()


@dataclass(frozen=True)
class Engine:
    """Parsing configuration for one site's result pages.

    ``rules`` are applied to pages whose number satisfies ``is_html``. ``results`` returns one string per
    result in document order, or null for an unparseable page; it defaults to the matches of the rule named
    ``results``. ``image_url`` converts a result to a URL or null, for sites whose results are not already URLs.
    ``captions`` is aligned by index with ``results``.
    """

    name: str
    rules: Mapping[str, Rule] = field(default_factory=dict)
    results: Callable[[Page], Column] | None = None
    image_url: Callable[[Column], Column] | None = None
    captions: Callable[[Page], Column] | None = None
    is_html: Callable[[Column], Column] | None = None
    page_total: PageCountRule | None = None


def _extract_json_strings(text: Column, array_key: str, field_name: str) -> Column:
    records = json_records(text, [array_key], f"struct<{field_name}: variant>")
    return F.transform(records, lambda record: string_value(record[field_name]))


def _extract_list_api_results(page: Page) -> Column:
    """Extract results from JSON, which is embedded in a script on page 0 and is the entire body of later pages."""
    text = F.when(page.number == 0, F.get(page.found["embedded"], 0)).otherwise(
        page.body
    )
    return _extract_json_strings(text, "list", "img")


def _extract_gallery_results(page: Page) -> Column:
    current_results = page.found["results"]
    legacy_results = page.found["older_layout"]
    return F.when(F.size(current_results) > 0, current_results).otherwise(
        legacy_results
    )


def _extract_alt_texts(page: Page) -> Column:
    return F.transform(
        page.found["alts"], lambda alt: F.coalesce(alt, F.lit("untitled"))
    )


# The selectors, JSON keys, URL parameters and hosts below must match each site's markup.
_CAPTIONED_IMAGE_SELECTOR = "img.MosaicAsset-module__thumb___yvFP5"
NEXT_BUTTON_SELECTOR = 'button[class="PaginationRow-module__button___QQbMu PaginationRow-module__nextButton___gH3HZ"]'

_BUILT_IN_ENGINES = (
    Engine(
        "anchor",
        {"results": Rule('a[class="iusc"]', "href")},
        image_url=lambda href: urls.extract_wrapped_url(href, "mediaurl", "exph"),
    ),
    Engine(
        "itemapi",
        results=lambda page: _extract_json_strings(page.body, "items", "picUrl"),
    ),
    Engine(
        "listapi",
        {"embedded": Rule("script#initData")},
        results=_extract_list_api_results,
        is_html=lambda page_number: page_number == 0,
    ),
    Engine(
        "scroll",
        {"results": Rule("ul > li img", "src")},
        image_url=lambda src: F.when(src.contains(".jpg"), src),
    ),
    Engine(
        "redirect",
        {"results": Rule('a[class="wXeWr islib nfEiy mM5pbd"]', "href")},
        image_url=lambda href: urls.extract_wrapped_url(href, "imgurl", "imgrefurl"),
    ),
    Engine("grid", {"results": Rule('table[class="GpQGbf"] td > a img', "src")}),
    Engine(
        "preview",
        {"results": Rule('div#content div[class*="z_g_63ded"] a', "href")},
        image_url=lambda href: urls.preview_url(href, "https://image.preview.example"),
        page_total=PageCountRule(
            Rule('div[class="b_aE_c6506"]', FIRST_TEXT), ignored=("of", ",")
        ),
    ),
    Engine(
        "mosaic",
        {"results": Rule("div#main_container_mosaic > div > a > div > img", "src")},
        page_total=PageCountRule(
            Rule('span[class="padding-mini horizontal-right"]', FIRST_TEXT)
        ),
    ),
    Engine(
        "marker",
        results=lambda page: F.transform(
            urls.extract_marker_windows(page.body, "_b.jpg", 70), urls.window_url
        ),
    ),
    Engine(
        "caption",
        {
            "results": Rule(_CAPTIONED_IMAGE_SELECTOR, "src"),
            "alts": Rule(_CAPTIONED_IMAGE_SELECTOR, "alt"),
        },
        image_url=urls.with_scheme_unless_http,
        captions=_extract_alt_texts,
    ),
    Engine(
        "gallery",
        {
            "results": Rule("img.gallery-asset-image", "src"),
            "older_layout": Rule(".gallery-mosaic-asset img", "src"),
        },
        results=_extract_gallery_results,
        image_url=urls.with_scheme,
    ),
    Engine(
        "thumb",
        {"results": Rule('img[src*="cdn.thumb.example"]', "src")},
        image_url=urls.large_thumbnail,
    ),
    Engine(
        "figure",
        {"results": Rule('figure[data-cy="resource-thumbnail"]', "src", inner="img")},
    ),
    Engine(
        "photoapi",
        results=lambda page: F.transform(
            photo_api.photos(page.body), photo_api.best_url
        ),
    ),
)
ENGINES = {engine.name: engine for engine in _BUILT_IN_ENGINES}

# Variant of the gallery engine that returns one result per tile, regardless of which layout its image uses.
GALLERY_TILES_ENGINE = Engine(
    "gallery",
    {"results": Rule(".gallery-mosaic-asset", "src", inner="img")},
    image_url=urls.with_scheme,
)

SEARCH_ENGINES = ("anchor", "itemapi", "listapi", "scroll", "redirect")
FILTERED_SEARCH_ENGINES = ("anchor", "itemapi", "listapi", "scroll")
MANIFEST_ENGINES = (*SEARCH_ENGINES, "grid")
WEB_ENGINES = (*MANIFEST_ENGINES, "marker")
COUNTED_ENGINES = ("preview", "mosaic")
PAGED_ENGINES = ("caption", "gallery", "thumb", "figure")
STOCK_ENGINES = (*PAGED_ENGINES, "photoapi")

Engines = Collection[str | Engine]


def resolve(engines: Engines) -> list[Engine]:
    """Resolve engine names to ``Engine`` instances, passing existing instances through."""
    try:
        resolved = [
            engine if isinstance(engine, Engine) else ENGINES[engine]
            for engine in engines
        ]
    except KeyError as exc:
        raise ValueError(
            f"unknown engine {exc}; known are {', '.join(ENGINES)}"
        ) from None
    if not resolved:
        raise ValueError("at least one engine is needed")
    return resolved
