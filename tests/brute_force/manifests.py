"""Brute-force reference queries that build image URL manifests."""

import re

from tests.brute_force import results, tables
from tests.brute_force.results import image_urls, parse_json_list, get_distinct_urls
from tests.brute_force.tables import read_captures, read_valid_captures, group_by, read

SEARCH_ENGINES = ("anchor", "itemapi", "listapi", "scroll", "redirect")


def _build_manifest(keyword: str, urls: list[str], **extra_fields) -> dict:
    return {
        "keyword": keyword,
        "image_count": len(urls),
        "image_urls": urls,
        **extra_fields,
    }


def _group_captures_by_keyword(folder, engine):
    return group_by(read_valid_captures(folder, engine), "keyword").items()


def read_current_manifests(folder) -> list[dict]:
    """Return the ``engine``, ``keyword`` and set of ``urls`` from the latest version of each manifest file."""
    files = []
    for (keyword, name), versions in group_by(
        read(folder, "manifest_files"), "keyword", "file_name"
    ).items():
        engine_match = re.match("pic_([^_]+)_", name)
        entries = (
            parse_json_list(versions[-1]["body"].split("\n")[0], "图片链接列表") or []
        )
        urls = {entry for entry in entries if isinstance(entry, str) and entry}
        files.append(
            {
                "engine": engine_match and engine_match[1],
                "keyword": keyword,
                "urls": urls,
            }
        )
    return files


def harvest_anchor_manifests(folder):
    for keyword, captures in _group_captures_by_keyword(folder, "anchor"):
        hrefs = {href for capture in captures for href in results.results(capture)}
        yield _build_manifest(
            keyword,
            sorted(filter(None, (results.image_url("anchor", href) for href in hrefs))),
        )


def harvest_listapi_manifests(folder):
    for keyword, captures in group_by(
        read_captures(folder, "listapi"), "keyword"
    ).items():
        urls = get_distinct_urls(list(filter(tables.is_good, captures)))
        yield _build_manifest(
            keyword, sorted(urls), blocked_pages=sum(map(tables.is_blocked, captures))
        )


def harvest_scroll_manifests(folder):
    return [
        _build_manifest(keyword, sorted(get_distinct_urls(captures)))
        for keyword, captures in _group_captures_by_keyword(folder, "scroll")
    ]


def harvest_redirect_manifests(folder):
    return [
        _build_manifest(keyword, image_urls(captures[-1]))
        for keyword, captures in _group_captures_by_keyword(folder, "redirect")
    ]


def harvest_grid_manifests(folder):
    for keyword, captures in _group_captures_by_keyword(folder, "grid"):
        pages = group_by(captures, "page")
        yield _build_manifest(
            keyword,
            [url for page in sorted(pages) for url in image_urls(pages[page][-1])],
        )


def _build_counted_manifests(folder, engine):
    for keyword, captures in _group_captures_by_keyword(folder, engine):
        if first_pages := group_by(captures, "page")[1]:
            total_pages = max(1, results.parse_total_count(first_pages[-1]))
            urls = get_distinct_urls(
                [capture for capture in captures if 1 <= capture["page"] <= total_pages]
            )
            yield _build_manifest(keyword, sorted(urls), total_pages=total_pages)


def harvest_preview_manifests(folder):
    return _build_counted_manifests(folder, "preview")


def harvest_mosaic_manifests(folder):
    return _build_counted_manifests(folder, "mosaic")


def manifest_merge(folder):
    files = [
        file
        for file in read_current_manifests(folder)
        if file["engine"] in (*SEARCH_ENGINES, "grid")
    ]
    manifests_by_key = group_by(files, "engine", "keyword")
    captures_by_key = group_by(
        read_valid_captures(folder, *SEARCH_ENGINES, "grid"), "engine", "keyword"
    )
    for engine, keyword in manifests_by_key.keys() | captures_by_key.keys():
        existing_urls = {
            url for file in manifests_by_key[engine, keyword] for url in file["urls"]
        }
        incoming_urls = get_distinct_urls(captures_by_key[engine, keyword])
        yield _build_manifest(
            keyword,
            sorted(existing_urls | incoming_urls),
            engine=engine,
            n_old=len(existing_urls),
            n_added=len(incoming_urls - existing_urls),
        )


def manifest_urls(folder):
    for manifest in manifest_merge(folder):
        for position, url in enumerate(manifest["image_urls"], 1):
            yield dict(
                tables.select_fields(manifest, "engine", "keyword", "image_count"),
                position=position,
                url=url,
            )


def stream_manifests(folder):
    for (engine, keyword), captures in group_by(
        read_valid_captures(folder, *SEARCH_ENGINES), "engine", "keyword"
    ).items():
        yield _build_manifest(
            keyword,
            sorted(get_distinct_urls(captures)),
            engine=engine,
            last_fetched_at=captures[-1]["fetched_at"],
        )


def multi_engine_search(folder):
    by_keyword = group_by(read_valid_captures(folder, *SEARCH_ENGINES), "keyword")
    for keyword in tables.read_distinct_keywords(folder):
        urls_by_engine = {
            engine: get_distinct_urls(captures)
            for engine, captures in group_by(by_keyword[keyword], "engine").items()
        }
        urls = sorted(get_distinct_urls(by_keyword[keyword]))
        workers = sorted([0, 1, 2] * (len(urls) // 4)) + [3] * len(urls)
        for url, worker in zip(urls, workers):
            attempts = zip(("first", "retry"), tables.tries(folder)[keyword, url])
            successes = (
                (outcome, len(row["body"]))
                for outcome, row in attempts
                if row["body"] is not None
            )
            outcome, n_bytes = next(successes, ("failed", None))
            engines = sorted(
                engine for engine in urls_by_engine if url in urls_by_engine[engine]
            )
            yield dict(
                keyword=keyword,
                url=url,
                engines=engines,
                worker=worker,
                outcome=outcome,
                n_bytes=n_bytes,
            )
