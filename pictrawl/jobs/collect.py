"""Collect jobs: paginate through a stock site's landed captures and write its images to ``{output}/assets``.

Each job selects one capture per page, applies the site's pagination stop conditions, keeps results with a
successful download, and applies the site's file naming scheme. A failed download does not affect other results.
File name collisions are resolved in favour of the latest capture, then the last result within that capture.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pictrawl.engines import GALLERY_TILES_ENGINE
from pictrawl.functions import names, responses
from pictrawl.functions.urls import basename, is_link, replace_spaces
from pictrawl.operators import extraction
from pictrawl.operators.crawls import (
    MAX_BLOCKED_REQUESTS,
    LAST_PAGE,
    reached_empty_page_limit,
    get_reachable_pages,
)
from pictrawl.operators.downloads import latest_successes, prefilter_downloads
from pictrawl.operators.feeds import (
    MAX_WINDOW_GROUP_LIMIT,
    earliest_per_key,
    top_n_per_key,
    latest_per_key,
)
from pictrawl.operators.joins import lookup_join
from pictrawl.operators.keywords import filter_by_keywords
from pictrawl.operators.ordered import with_row_number
from pictrawl.schemas import CAPTURE_ORDER, CRAWL_KEY, URL_KEY
from pictrawl.sinks.assets import ASSET_KEY, write_assets
from pictrawl.sources import photo_api
from pictrawl.sources.keywords import Keywords
from pictrawl.workspace import materialize

_PAGE_KEY = (*CRAWL_KEY, "page")
_PAGE_VALUES = (*CAPTURE_ORDER, "image_urls", "captions")
_RESULT_ORDER = ("page", "position")


def _filter_page_range(captures: DataFrame, last_page: int) -> DataFrame:
    return captures.filter(F.col("page").between(1, last_page))


def _paginate_until_exhausted(pages: DataFrame, last_page: int) -> DataFrame:
    """Paginate, stopping before a page with no body or after three consecutive empty pages."""
    return get_reachable_pages(
        pages.filter("image_urls IS NOT NULL"),
        last_page,
        reached_empty_page_limit(F.size("image_urls")),
    )


def _get_downloaded_results(
    pages: DataFrame, downloads: DataFrame, with_format: bool = False
) -> DataFrame:
    """Return one row per result in ``pages`` whose URL was successfully downloaded for the page's keyword."""
    results = materialize(
        pages.select("*", F.posexplode("image_urls").alias("position", "url"))
        .filter("url IS NOT NULL")
        .select(
            *_PAGE_KEY,
            *CAPTURE_ORDER,
            "position",
            "url",
            F.get("captions", "position").alias("caption"),
        )
    )
    return lookup_join(
        results,
        latest_successes(prefilter_downloads(downloads, results), with_format),
        URL_KEY,
    )


def _deduplicate_by_path(
    results: DataFrame, file_name: Column, folder: Column | None = None
) -> DataFrame:
    """Keep the latest result for each ``folder`` (default: the keyword) and ``file_name``."""
    named = results.withColumns(
        {
            "folder": F.col("keyword") if folder is None else folder,
            "file_name": file_name,
        }
    )
    return materialize(
        latest_per_key(
            named,
            ASSET_KEY,
            [*CAPTURE_ORDER, "position"],
            ["url", "download_id", "n_bytes"],
        )
    )


def _store_files(
    files: DataFrame, downloads: DataFrame, output: str, folder_name: str = "keyword"
) -> DataFrame:
    write_assets(files, downloads, f"{output}/assets", by_keyword=True)
    return files.select(
        F.col("folder").alias(folder_name), "file_name", "url", "n_bytes"
    )


def _limit_results_per_crawl(results: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` results per crawl, with their row number in ``number``."""
    if limit <= MAX_WINDOW_GROUP_LIMIT:
        return top_n_per_key(results, CRAWL_KEY, _RESULT_ORDER, limit, "number")
    return with_row_number(
        materialize(results), CRAWL_KEY, _RESULT_ORDER, "number"
    ).filter(F.col("number") <= limit)


def collect_captioned(
    captures: DataFrame,
    downloads: DataFrame,
    output: str,
    keywords: Keywords | None = None,
    last_page: int = LAST_PAGE,
) -> DataFrame:
    """Paginate via the next button until the end-of-results heading, and name each image after its caption."""
    rules = extraction.HEADING_RULE | extraction.NEXT_BUTTON_RULE
    pages = extraction.read_good_pages(
        _filter_page_range(captures, last_page), ["caption"], rules, keywords
    )
    flags = {
        "ended": responses.is_end_heading(extraction.heading()),
        "is_last": ~extraction.has_next(),
    }
    earliest = earliest_per_key(
        pages.withColumns(flags), _PAGE_KEY, CAPTURE_ORDER, [*_PAGE_VALUES, *flags]
    )
    results = _get_downloaded_results(
        get_reachable_pages(earliest.filter("NOT ended"), last_page, F.col("is_last")),
        downloads,
    )
    return _store_files(
        _deduplicate_by_path(results, names.name_from_caption(F.col("caption"))),
        downloads,
        output,
    )


def collect_thumbnails(
    captures: DataFrame,
    downloads: DataFrame,
    output: str,
    keywords: Keywords | None = None,
    last_page: int = LAST_PAGE,
) -> DataFrame:
    """Paginate until results are exhausted or a page is not found, and store each large thumbnail by photo ID."""
    pages = extraction.read_pages(
        _filter_page_range(captures, last_page),
        ["thumb"],
        extraction.TITLE_RULE,
        keywords,
    )
    flagged = pages.withColumn("ended", responses.is_end_title(extraction.title()))
    latest = latest_per_key(flagged, _PAGE_KEY, CAPTURE_ORDER, [*_PAGE_VALUES, "ended"])
    results = _get_downloaded_results(
        _paginate_until_exhausted(latest.filter("NOT ended"), last_page), downloads
    )
    return _store_files(
        _deduplicate_by_path(results, names.name_from_photo_id(F.col("url"))),
        downloads,
        output,
    )


def collect_figures(
    captures: DataFrame,
    downloads: DataFrame,
    output: str,
    keywords: Keywords | None = None,
    last_page: int = LAST_PAGE,
) -> DataFrame:
    """Paginate until results are exhausted, and store each tile's image under the file name from its URL."""
    pages = extraction.read_pages(
        _filter_page_range(captures, last_page), ["figure"], keywords=keywords
    )
    latest = latest_per_key(pages, _PAGE_KEY, CAPTURE_ORDER, _PAGE_VALUES)
    results = _get_downloaded_results(
        _paginate_until_exhausted(latest, last_page), downloads
    )
    return _store_files(
        _deduplicate_by_path(results, names.name_from_url(F.col("url"))),
        downloads,
        output,
    )


def collect_gallery(
    captures: DataFrame,
    downloads: DataFrame,
    output: str,
    keywords: Keywords | None = None,
    last_page: int = LAST_PAGE,
    images: int | None = None,
) -> DataFrame:
    """Paginate through a gallery, stopping at a page that is blocked five times, and name files by URL.

    If ``images`` is set, each crawl stops after completing the page on which it reaches that count.
    """
    flagged = _filter_page_range(captures, last_page).withColumn(
        "blocked", responses.is_blocked()
    )
    parsed = extraction.read_pages(flagged, [GALLERY_TILES_ENGINE], keywords=keywords)
    requests = parsed.select(*_PAGE_KEY, *_PAGE_VALUES, "blocked").distinct()
    allowed_attempts = top_n_per_key(
        requests, _PAGE_KEY, CAPTURE_ORDER, MAX_BLOCKED_REQUESTS, "try_no"
    )
    pages = earliest_per_key(
        allowed_attempts.filter("NOT blocked"), _PAGE_KEY, CAPTURE_ORDER, _PAGE_VALUES
    )
    results = _get_downloaded_results(
        _paginate_until_exhausted(pages, last_page), downloads
    )
    if images is not None:
        results = materialize(results)
        running_total = F.sum("count").over(
            Window.partitionBy(*CRAWL_KEY).orderBy("page")
        )
        page_counts = (
            results.groupBy(*_PAGE_KEY)
            .count()
            .withColumn("before", running_total - F.col("count"))
        )
        results = results.join(
            page_counts.filter(F.col("before") < images), list(_PAGE_KEY), "left_semi"
        )
    return _store_files(
        _deduplicate_by_path(results, names.name_from_url(F.col("url"))),
        downloads,
        output,
    )


def collect_numbered(
    captures: DataFrame,
    downloads: DataFrame,
    output: str,
    keywords: Keywords | None = None,
    last_page: int = LAST_PAGE,
    *,
    images: int,
) -> DataFrame:
    """Store each gallery crawl's first ``images`` results as ``image{number}.jpg`` in ``{keyword}/{crawl_id}``."""
    unblocked = _filter_page_range(captures, last_page).filter(~responses.is_blocked())
    parsed = extraction.read_pages(unblocked, ["gallery"], keywords=keywords)
    pages = earliest_per_key(parsed, _PAGE_KEY, CAPTURE_ORDER, _PAGE_VALUES)
    results = _get_downloaded_results(
        get_reachable_pages(pages.filter("image_urls IS NOT NULL"), last_page),
        downloads,
    )
    files = materialize(
        _limit_results_per_crawl(results, images).withColumns(
            {
                "folder": F.format_string("%s/%d", "keyword", "crawl_id"),
                "file_name": F.format_string("image%d.jpg", "number"),
            }
        )
    )
    write_assets(files, downloads, f"{output}/assets", by_keyword=True)
    return files.select("crawl_id", "keyword", "file_name", "page", "url", "n_bytes")


def collect_api_photos(
    captures: DataFrame,
    downloads: DataFrame,
    output: str,
    keywords: Keywords | None = None,
    images: int | None = None,
) -> DataFrame:
    """Paginate the photo API and store up to ``images`` photos per crawl (default: all), preferring originals.

    A missing file extension is inferred from the content; if that content is not an image, the photo is skipped.
    """
    listings = extraction.read_good_pages(
        captures.filter("page >= 1"), ["photoapi"], keywords=keywords
    )
    parsed = earliest_per_key(listings, _PAGE_KEY, CAPTURE_ORDER, _PAGE_VALUES).filter(
        "image_urls IS NOT NULL"
    )
    # The API has no page limit, so a crawl may have too many pages for a single window partition.
    pages = with_row_number(materialize(parsed), CRAWL_KEY, ["page"], "place").filter(
        "place = page"
    )
    stem = names.replace_wildcards(basename(F.col("url")))
    file_format = F.col("format")
    photos = _get_downloaded_results(pages, downloads, with_format=True)
    valid_photos = photos.filter(
        names.suffix(stem).isNotNull() | file_format.isNotNull()
    )
    selected = (
        valid_photos
        if images is None
        else _limit_results_per_crawl(valid_photos, images)
    )
    files = _deduplicate_by_path(
        selected,
        names.with_format_suffix(stem, file_format),
        replace_spaces(F.col("keyword"), "_"),
    )
    return _store_files(files, downloads, output, folder_name="folder")


def collect_api_samples(
    captures: DataFrame,
    downloads: DataFrame,
    output: str,
    keywords: Keywords | None = None,
    *,
    images: int,
) -> DataFrame:
    """Store the first ``images`` photos of each search as ``{place}.jpg`` (zero-based) in ``{keyword}/samples``.

    Intended as a quick preview of a keyword's results: only the latest usable first page is read, and the small
    rendition is preferred over the best one. A photo with no download keeps its position, with a null ``n_bytes`` and
    the small rendition's ``url``.
    """
    first_pages = captures.filter("engine = 'photoapi' AND page = 1").filter(
        responses.is_usable_capture()
    )
    listings = first_pages.withColumn(
        "photos", F.slice(photo_api.photos(F.col("body")), 1, images)
    )
    latest = filter_by_keywords(
        latest_per_key(listings, ["keyword"], CAPTURE_ORDER, ["photos"]), keywords
    )
    photo = F.col("photo")
    rendition_urls = F.array(
        photo_api.rendition_url(photo, "http", ""), photo_api.best_url(photo)
    )
    candidates = materialize(
        latest.select("keyword", F.posexplode("photos").alias("place", "photo"))
        .select("keyword", "place", F.posexplode(rendition_urls).alias("size", "url"))
        .filter(is_link(F.col("url")))
    )
    joined = lookup_join(
        candidates,
        latest_successes(prefilter_downloads(downloads, candidates)),
        URL_KEY,
        "left",
    )
    flagged = joined.withColumn("is_missing", F.col("n_bytes").isNull())
    samples = earliest_per_key(
        flagged,
        ["keyword", "place"],
        ["is_missing", "size"],
        ["url", "download_id", "n_bytes"],
    )
    path_columns = {
        "folder": F.format_string("%s/samples", "keyword"),
        "file_name": F.format_string("%d.jpg", "place"),
    }
    return _store_files(
        materialize(samples.withColumns(path_columns)),
        downloads,
        output,
        folder_name="folder",
    )


COLLECTORS: dict[str, Callable[..., DataFrame]] = {
    "caption": collect_captioned,
    "thumb": collect_thumbnails,
    "figure": collect_figures,
    "gallery": collect_gallery,
    "gallery-numbered": collect_numbered,
    "photoapi": collect_api_photos,
    "photoapi-samples": collect_api_samples,
}
