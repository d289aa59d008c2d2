"""Brute-force reference queries for search result pages."""

import math
import re
from datetime import timedelta
from itertools import combinations, takewhile
from urllib.parse import quote

import numpy as np

from tests.brute_force import results, tables
from tests.brute_force.manifests import read_current_manifests
from tests.brute_force.results import image_urls, get_distinct_urls
from tests.brute_force.tables import (
    read_captures,
    read_valid_captures,
    group_by,
    is_good,
    select_fields,
    read,
)
from tests.brute_force.tree import parse

CRAWL_KEYS = ("crawl_id", "engine", "keyword")
FACETED_ENGINES = ("anchor", "itemapi", "listapi", "scroll")
PAGINATED_ENGINES = ("caption", "gallery", "thumb", "figure")


def capture_labels(folder):
    status_classes = {200: "ok", 403: "blocked", None: "none"} | dict.fromkeys(
        (429, 500, 502, 503, 504), "retry"
    )
    for capture in read_captures(folder):
        labels = {
            "blocked": tables.is_blocked(capture) or capture["status"] == 403,
            "failed": not tables.is_successful(capture),
            "end": results.has_end_heading(capture) or results.has_end_title(capture),
            "ok": True,
        }
        title = results.find_first_text(capture, "title")
        heading = results.find_first_text(capture, "h1")
        yield {
            "capture_id": capture["capture_id"],
            "status_class": status_classes.get(capture["status"], "error"),
            "title": title and title.strip(),
            "heading": heading and heading.strip(),
            "has_next": results.has_next(capture),
            "label": next(filter(labels.get, labels)),
        }


def extract_image_urls(folder):
    for capture in read_valid_captures(folder):
        url_alt_pairs = [(url, None) for url in image_urls(capture)]
        if capture["engine"] == "caption":
            images = [
                img
                for img in results.find_captioned_images(capture)
                if results.image_url("caption", img["src"])
            ]
            url_alt_pairs = zip(
                image_urls(capture),
                (image.attributes.get("alt", "untitled") for image in images),
            )
        page = select_fields(capture, "capture_id", "engine", "keyword", "page")
        yield from (
            dict(page, result_no=number, image_url=url, alt=alt)
            for number, (url, alt) in enumerate(url_alt_pairs, 1)
        )


def stream_url_dedup(folder):
    for (engine, keyword), captures in group_by(
        read_valid_captures(folder), "engine", "keyword"
    ).items():
        yield from (
            {"engine": engine, "keyword": keyword, "image_url": url}
            for url in get_distinct_urls(captures)
        )


def extract_by_rules(folder):
    for row in read(folder, "pages"):
        page = parse(row["html"] or "")
        nav_items = [
            item
            for item in page.all("li")
            if item.parent.tag == "ul" and item.parent.above("nav")
        ]
        matches_by_rule = {
            "nav_link": [
                link["href"] or ""
                for link in page.all("a")
                if set(nav_items) & set(link.ancestors)
            ],
            "title": [title.text for title in page.all("title")],
            "heading": [
                heading.text
                for heading in page.all("h1")
                if heading.parent.tag == "article"
            ],
            "advert": [div.text for div in page.all("div") if div.has_class("ad")],
            "script": [script.text for script in page.all("script")],
        }
        for rule, texts in matches_by_rule.items():
            for number, text in enumerate(filter(None, map(str.strip, texts)), 1):
                yield {
                    "page_id": row["page_id"],
                    "rule_name": rule,
                    "match_no": number,
                    "match_value": text,
                }


def _build_request(template: dict, keyword: str, page: int) -> dict:
    substitutions = {"keyword": keyword, "quoted": quote(keyword), "page": page}
    substitutions |= {
        "slug": keyword.replace(" ", "_"),
        "plus": keyword.replace(" ", "+"),
    }
    substitutions["offset"] = template["offset_base"] + template["offset_step"] * page
    url = re.sub(
        r"\{(\w+)\}",
        lambda match: str(substitutions.get(match[1], match[0])),
        template["url_template"],
    )
    return dict(
        select_fields(template, "template_id", "engine"),
        keyword=keyword,
        page=page,
        url=url,
    )


def plan_next_page_requests(folder):
    searches = group_by(read_captures(folder), "engine", "keyword")
    for template in (
        row
        for row in read(folder, "request_templates")
        if row["engine"] in PAGINATED_ENGINES
    ):
        for keyword in tables.read_distinct_keywords(folder):
            captures = searches[template["engine"], keyword]
            page, reason = _find_crawl_stop(captures)
            trailing_failures = takewhile(
                lambda capture: not is_good(capture), reversed(captures)
            )
            latest_crawl_failures = [
                capture
                for capture in trailing_failures
                if capture["crawl_id"] == captures[-1]["crawl_id"]
            ]
            abandoned = (
                sum(
                    tables.is_blocked(capture) or capture["status"] == 403
                    for capture in latest_crawl_failures
                )
                >= 5
            )
            in_range = template["first_page"] <= page <= (template["last_page"] or page)
            if reason == "missing" and in_range and not abandoned:
                yield _build_request(template, keyword, page) | select_fields(
                    template, "facet"
                )


def get_pending_requests(folder) -> dict[tuple[str, str, str], int]:
    """Return the attempt count for each (kind, keyword, URL) the next fetch pass must consider."""
    captures = group_by(read_captures(folder), "url")
    templates = [
        row for row in read(folder, "request_templates") if row["last_page"] is not None
    ]
    pages = {
        (keyword, _build_request(template, keyword, page)["url"])
        for template in templates
        for keyword in tables.read_distinct_keywords(folder)
        for page in range(template["first_page"], template["last_page"] + 1)
    }
    images = {
        (file["keyword"], url)
        for file in read_current_manifests(folder)
        for url in file["urls"]
    }
    completed_urls = {capture["url"] for capture in read_valid_captures(folder)}
    attempt_counts = {
        ("page", keyword, url): len(captures[url])
        for keyword, url in pages
        if url not in completed_urls
    }
    images -= tables.stored_bodies(folder).keys()
    return attempt_counts | {
        ("image", *key): len(tables.tries(folder)[key]) for key in images
    }


def plan_counted_requests(folder):
    first_pages = [
        row
        for row in read_valid_captures(folder, "preview", "mosaic")
        if row["page"] == 1
    ]
    templates = group_by(
        (row for row in read(folder, "request_templates") if row["last_page"] is None),
        "engine",
    )
    for (engine, keyword), captures in group_by(
        first_pages, "engine", "keyword"
    ).items():
        total_pages = results.parse_total_count(captures[-1])
        for template in templates[engine]:
            for page in range(template["first_page"], total_pages + 1):
                yield _build_request(template, keyword, page) | {
                    "total_pages": total_pages
                }


def link_coverage(folder):
    link_occurrences = [
        {
            "engine": capture["engine"],
            "link": "/".join(capture["url"].split("/")[:3]) + href,
        }
        for capture in read_valid_captures(folder)
        for href in {
            link["href"] or ""
            for link in parse(capture["body"]).all("a")
            if link.above("nav")
        }
        if href.startswith("/") and not href.startswith("//")
    ]
    captured_urls = {capture["url"] for capture in read_captures(folder)}
    for (engine, link), pages in group_by(link_occurrences, "engine", "link").items():
        yield {
            "engine": engine,
            "link": link,
            "n_pages": len(pages),
            "known": link in captured_urls,
        }


def running_distinct_urls(folder):
    for captures in group_by(
        read_valid_captures(folder, *FACETED_ENGINES, "redirect"), "engine", "keyword"
    ).values():
        seen = set()
        for capture in captures:
            urls = set(image_urls(capture))
            counts = {
                "n_urls": len(urls),
                "n_new": len(urls - seen),
                "set_size": len(urls | seen),
            }
            yield select_fields(capture, "capture_id", "engine", "keyword") | counts
            seen |= urls


def page_download_counts(folder):
    for captures in group_by(
        read_valid_captures(folder, *PAGINATED_ENGINES, "photoapi"), *CRAWL_KEYS
    ).values():
        total_stored = 0
        for _, (*_, capture) in sorted(group_by(captures, "page").items()):
            is_stored = [
                (capture["keyword"], url) in tables.stored_bodies(folder)
                for url in image_urls(capture)
            ]
            total_stored += sum(is_stored)
            yield dict(
                select_fields(capture, *CRAWL_KEYS, "page"),
                n_found=len(is_stored),
                n_stored=sum(is_stored),
                total_stored=total_stored,
            )


def _find_crawl_stop(captures):
    pages = group_by(filter(is_good, captures), "page")
    empty_pages = 0
    for page in range(1, 101):
        if not pages[page]:
            return page, "missing"
        capture = pages[page][-1]
        empty_pages = 0 if results.results(capture) else empty_pages + 1
        if results.has_end_heading(capture) or results.has_end_title(capture):
            return page, "end_notice"
        if capture["engine"] == "caption" and not results.has_next(capture):
            return page, "no_next"
        if capture["engine"] != "caption" and empty_pages == 3:
            return page, "empty"
    return 100, "page_cap"


def crawl_stop_reasons(folder):
    for captures in group_by(
        read_captures(folder, *PAGINATED_ENGINES), *CRAWL_KEYS
    ).values():
        page, reason = _find_crawl_stop(captures)
        extra_captures = sum(capture["page"] > page for capture in captures)
        yield dict(
            select_fields(captures[0], *CRAWL_KEYS),
            stop_page=page,
            reason=reason,
            extra_captures=extra_captures,
        )


def engine_overlap(folder):
    urls_by_engine = {}
    for engine in sorted((*FACETED_ENGINES, "redirect", "grid")):
        by_keyword = group_by(read_valid_captures(folder, engine), "keyword")
        urls_by_engine[engine] = {
            keyword: urls
            for keyword, captures in by_keyword.items()
            if (urls := get_distinct_urls(captures))
        }
    for a, b in combinations(urls_by_engine, 2):
        if common_keywords := urls_by_engine[a].keys() & urls_by_engine[b].keys():
            left, right = (
                {
                    (keyword, url)
                    for keyword in common_keywords
                    for url in urls_by_engine[side][keyword]
                }
                for side in (a, b)
            )
            counts = {
                "n_keywords": len(common_keywords),
                "n_a": len(left),
                "n_b": len(right),
                "n_both": len(left & right),
            }
            yield {
                "engine_a": a,
                "engine_b": b,
                "jaccard": len(left & right) / len(left | right),
            } | counts


def facet_yield(folder):
    def get_keyword_url_pairs(captures):
        return {
            (capture["keyword"], url)
            for capture in filter(is_good, captures)
            for url in image_urls(capture)
        }

    for (engine, facet), captures in group_by(
        read_captures(folder, *FACETED_ENGINES), "engine", "facet"
    ).items():
        exclusive_pairs = get_keyword_url_pairs(captures) - get_keyword_url_pairs(
            row for row in read_captures(folder, engine) if row["facet"] != facet
        )
        counts = {
            "n_requests": len(captures),
            "n_urls": len(get_keyword_url_pairs(captures)),
            "n_only_here": len(exclusive_pairs),
        }
        yield {
            "engine": engine,
            "facet": facet,
            "only_here_per_request": len(exclusive_pairs) / len(captures),
        } | counts


def keyword_funnel(folder):
    by_keyword = group_by(read_captures(folder), "keyword")
    bodies = tables.stored_bodies(folder)
    for keyword in tables.read_distinct_keywords(folder):
        valid_captures = list(filter(is_good, by_keyword[keyword]))
        stored = [
            bodies[keyword, url]
            for url in get_distinct_urls(valid_captures)
            if (keyword, url) in bodies
        ]
        yield {
            "keyword": keyword,
            "n_pages": len(by_keyword[keyword]),
            "n_good": len(valid_captures),
            "n_results": sum(len(image_urls(capture)) for capture in valid_captures),
            "n_urls": len(get_distinct_urls(valid_captures)),
            "n_tried": sum(
                bool(tables.tries(folder)[keyword, url])
                for url in get_distinct_urls(valid_captures)
            ),
            "n_stored": len(stored),
            "n_images": sum(
                tables.detect_image_format(body) is not None for body in stored
            ),
        }


def page_yield_model(folder):
    for engine, pages in group_by(
        filter(image_urls, read_valid_captures(folder, *FACETED_ENGINES)), "engine"
    ).items():
        x, y = [], []
        for captures in group_by(pages, *CRAWL_KEYS).values():
            for index, capture in enumerate(captures):
                x.append(math.log(index + 1))
                y.append(
                    len(
                        get_distinct_urls([capture])
                        - get_distinct_urls(captures[:index])
                    )
                    / len(get_distinct_urls([capture]))
                )
        fit_summary = dict.fromkeys(("slope", "intercept", "rmse"))
        if len(set(x)) > 1:
            coefficients = np.polyfit(x, y, 1)
            fit_summary = dict(
                zip(
                    fit_summary,
                    [
                        *coefficients.tolist(),
                        math.sqrt(np.mean((np.polyval(coefficients, x) - y) ** 2)),
                    ],
                )
            )
        yield {"engine": engine, "n_pages": len(x)} | fit_summary


def stream_download_delay(folder):
    for capture in read_valid_captures(folder, *PAGINATED_ENGINES, "photoapi"):
        for url in get_distinct_urls([capture]):
            match = {"download_id": None, "delay_seconds": None}
            for download in reversed(tables.tries(folder)[capture["keyword"], url]):
                delay = download["fetched_at"] - capture["fetched_at"]
                if tables.is_successful(download) and timedelta(
                    0
                ) <= delay <= timedelta(hours=1):
                    match = {
                        "download_id": download["download_id"],
                        "delay_seconds": delay.total_seconds(),
                    }
            yield dict(select_fields(capture, "capture_id", "keyword"), url=url) | match
