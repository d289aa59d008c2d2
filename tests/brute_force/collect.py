"""Brute-force reference queries for image collection, processing each stock-site crawl page by page."""

import re
import unicodedata
from itertools import count, islice

from tests.brute_force import images, results, tables
from tests.brute_force.images import get_extension
from tests.brute_force.tables import (
    read_captures,
    group_by,
    is_blocked,
    select_fields,
    read,
    stored_bodies,
)
from tests.brute_force.tree import parse


def _group_crawl_pages(folder, engine):
    """Yield each crawl's captures grouped by page, for pages 1 to 100."""
    for captures in group_by(
        read_captures(folder, engine), "crawl_id", "keyword"
    ).values():
        pages = group_by(captures, "page")
        yield [pages[page] for page in range(1, 101)]


def _get_downloaded_results(folder, capture, values):
    """Yield a page's downloaded results, each with a sort key (``place``) that gives the write order."""
    for position, value in enumerate(values):
        url = results.image_url(capture["engine"], value)
        body = stored_bodies(folder).get((capture["keyword"], url))
        if body is not None:
            sort_key = (capture["fetched_at"], capture["capture_id"], position)
            yield capture | {
                "url": url,
                "content": body,
                "n_bytes": len(body),
                "position": position,
                "place": sort_key,
            }


def _paginate_until_exhausted(pages, select_capture, extract_values=results.results):
    empty_pages = 0
    for captures in pages:
        capture = select_capture(captures) if captures else None
        if capture is None or capture["body"] is None or empty_pages == 3:
            return
        empty_pages = 0 if extract_values(capture) else empty_pages + 1
        yield capture, extract_values(capture)


def _resolve_output_files(writes, get_file_name, *extra_fields):
    files = {
        (write["keyword"], get_file_name(write)): write
        for write in sorted(writes, key=lambda write: write["place"])
    }
    return [
        dict(
            select_fields(write, "keyword", "url", "n_bytes", *extra_fields),
            file_name=name,
        )
        for (_, name), write in files.items()
    ]


def _ensure_image_extension(name: str) -> str:
    return name if name.lower().endswith((".jpg", ".jpeg", ".png")) else name + ".jpg"


def _file_name_from_url(write: dict) -> str:
    return _ensure_image_extension(write["url"].rpartition("/")[2].partition("?")[0])


def caption_name(caption: str) -> str:
    transliterated = caption.translate(
        str.maketrans({"ß": "ss", "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE", "’": "'"})
    )
    ascii_text = (
        unicodedata.normalize("NFKD", transliterated).encode("ascii", "ignore").decode()
    )
    sanitized = "".join(
        char if char.isalnum() or char in "., " else "_" for char in ascii_text
    )
    normalized = " ".join(re.split("_+", sanitized.replace("_ ", " "))).replace(
        "  ", " "
    )
    stem, dot, _ = normalized.rpartition(".")
    return (stem if dot else normalized)[:250] + ".jpg"


def collect_caption_images(folder):
    writes = []
    for pages in _group_crawl_pages(folder, "caption"):
        for captures in pages:
            capture = next(filter(tables.is_good, captures), None)
            if capture is None or results.has_end_heading(capture):
                break
            writes += _get_downloaded_results(folder, capture, results.results(capture))
            if not results.has_next(capture):
                break

    def get_file_name(write):
        return caption_name(
            results.find_captioned_images(write)[write["position"]].attributes.get(
                "alt", "untitled"
            )
        )

    return _resolve_output_files(writes, get_file_name)


def _collect_until_exhausted(folder, engine, select_capture):
    pages = (
        page
        for crawl in _group_crawl_pages(folder, engine)
        for page in _paginate_until_exhausted(crawl, select_capture)
    )
    return [
        write
        for capture, values in pages
        for write in _get_downloaded_results(folder, capture, values)
    ]


def collect_figure_images(folder):
    return _resolve_output_files(
        _collect_until_exhausted(folder, "figure", lambda captures: captures[-1]),
        _file_name_from_url,
    )


def collect_thumb_images(folder):
    writes = _collect_until_exhausted(
        folder,
        "thumb",
        lambda captures: None if results.has_end_title(captures[-1]) else captures[-1],
    )
    return _resolve_output_files(
        writes,
        lambda write: _ensure_image_extension(
            write["url"].rpartition("/thumb/")[2].partition("/w/")[0]
        ),
    )


def _find_first_unblocked(captures):
    return next((capture for capture in captures if not is_blocked(capture)), None)


def collect_gallery_images(folder):
    def extract_tile_sources(capture):
        elements = parse(capture["body"]).descendants
        return [
            results.find_first_image_src(element)
            for element in elements
            if element.has_class("gallery-mosaic-asset")
        ]

    writes = []
    for pages in _group_crawl_pages(folder, "gallery"):
        crawl_writes = []
        for capture, values in _paginate_until_exhausted(
            pages,
            lambda captures: _find_first_unblocked(captures[:5]),
            extract_tile_sources,
        ):
            if len(crawl_writes) < 20:
                crawl_writes += _get_downloaded_results(folder, capture, values)
        writes += crawl_writes
    return _resolve_output_files(writes, _file_name_from_url)


def collect_gallery_numbered(folder):
    def iter_writes(pages):
        for capture in map(_find_first_unblocked, pages):
            if capture is None or capture["body"] is None:
                return
            yield from _get_downloaded_results(
                folder, capture, results.results(capture)
            )

    for pages in _group_crawl_pages(folder, "gallery"):
        for number, write in enumerate(islice(iter_writes(pages), 20), 1):
            yield dict(
                select_fields(write, "crawl_id", "keyword", "page", "url", "n_bytes"),
                file_name=f"image{number}.jpg",
            )


def _collect_api_files(folder, max_per_crawl):
    def iter_writes(pages):
        for page in count(1):
            capture = next(filter(tables.is_good, pages[page]), None)
            if (
                capture is None
                or results.parse_json_list(capture["body"], "photos", "photo") is None
            ):
                return
            for write in _get_downloaded_results(
                folder, capture, results.results(capture)
            ):
                name = re.sub(
                    "[%*~()]", "_", write["url"].rpartition("/")[2].replace("%20", "_")
                ).partition("?")[0]
                image_format = tables.detect_image_format(
                    stored_bodies(folder)[write["keyword"], write["url"]]
                )
                if get_extension(name) or image_format:
                    name = name if get_extension(name) else f"{name}.{image_format}"
                    yield write | {
                        "name": name,
                        "keyword": write["keyword"].replace(" ", "_"),
                    }

    crawls = group_by(read_captures(folder, "photoapi"), "crawl_id", "keyword").values()
    writes = [
        write
        for captures in crawls
        for write in islice(iter_writes(group_by(captures, "page")), max_per_crawl)
    ]
    return _resolve_output_files(writes, lambda write: write["name"], "content")


def collect_and_clean_photos(folder):
    files = {
        f"images/{file['keyword']}/{file['file_name']}": file
        for file in _collect_api_files(folder, None)
    }
    classified_files = []
    for path, pixels in zip(
        sorted(files),
        images.decode_all([files[path]["content"] for path in sorted(files)]),
    ):
        rejection_checks = {
            "bad_suffix": get_extension(files[path]["file_name"]).lower()
            not in images.ACCEPTED_EXTENSIONS,
            "corrupt": pixels is None,
            "too_small": pixels is not None and min(pixels.shape[:2]) < 10,
        }
        row = dict(
            file_path=path,
            folder=files[path]["keyword"],
            url=files[path]["url"],
            duplicate_of=None,
        )
        classified_files.append(
            row
            | {
                "verdict": next(filter(rejection_checks.get, rejection_checks), "ok"),
                "pixels": pixels,
            }
        )
    return [
        select_fields(row, *row.keys() - {"pixels"})
        for row in images.mark_duplicates(classified_files)
    ]


def collect_photoapi_samples(folder):
    for (keyword, page), captures in group_by(
        tables.read_valid_captures(folder, "photoapi"), "keyword", "page"
    ).items():
        photos = (
            results.parse_json_list(captures[-1]["body"], "photos", "photo")
            if page == 1
            else None
        )
        for position, (photo, largest_url) in enumerate(
            zip((photos or [])[:10], results.results(captures[-1]))
        ):
            url_parts = list(
                map(
                    (photo if isinstance(photo, dict) else {}).get,
                    ("farm", "server", "id", "secret"),
                )
            )
            small_url = (
                None
                if None in url_parts
                else "http://farm{}.photoapi.example/{}/{}_{}.jpg".format(*url_parts)
            )
            candidate_urls = filter(
                None, (small_url, results.image_url("photoapi", largest_url))
            )
            candidates = [
                (url, stored_bodies(folder).get((keyword, url)))
                for url in candidate_urls
            ]
            for url, body in sorted(
                candidates, key=lambda candidate: candidate[1] is None
            )[:1]:
                n_bytes = None if body is None else len(body)
                yield dict(
                    folder=f"{keyword}/samples",
                    file_name=f"{position}.jpg",
                    url=url,
                    n_bytes=n_bytes,
                )


def _build_full_log(folder, engine, rows, files, minimum):
    entries = group_by(
        _build_log_entries(folder, engine, rows, files, minimum),
        "row_number",
        "keyword",
    )
    captured_keywords = {
        capture["keyword"] for capture in tables.read_valid_captures(folder, engine)
    }
    nonempty_folders = {f"downloads/{file['keyword']}" for file in files}
    null_fields = dict.fromkeys(
        ("folder_path", "start_time", "end_time", "image_count", "total_bytes")
    )
    for row in (row for row in rows if row["keyword"] is not None):
        (entry,) = entries[row["row_number"], row["keyword"]] or [
            null_fields | {"status": "open", "replaced": False}
        ]
        if (
            entry["status"] != "open"
            and row["keyword"] not in captured_keywords
            and entry["folder_path"] not in nonempty_folders
        ):
            entry |= {
                "status": "failed",
                "folder_path": f"downloads/{row['keyword']}_failed",
            }
        yield select_fields(row, "row_number", "keyword") | entry


def _build_log_entries(folder, engine, rows, files, minimum):
    files, captures = group_by(files, "keyword"), group_by(
        read_captures(folder, engine), "keyword"
    )
    existing_entries = group_by(
        read(folder, "run_log"), "engine", "keyword", "row_number"
    )
    for row in (row for row in rows if row["keyword"] in captures):
        keyword = row["keyword"]
        folder_name = keyword.replace(" ", "_") if engine == "photoapi" else keyword
        n_images = sum(
            _ensure_image_extension(file["file_name"]) == file["file_name"]
            for file in files[folder_name]
        )
        yield select_fields(row, "row_number", "keyword") | {
            "status": "failed" if n_images < minimum else "success",
            "folder_path": f"downloads/{folder_name}",
            "start_time": captures[keyword][0]["fetched_at"],
            "end_time": captures[keyword][-1]["fetched_at"],
            "image_count": n_images,
            "total_bytes": sum(file["n_bytes"] for file in files[folder_name]),
            "replaced": (engine, keyword, row["row_number"]) in existing_entries,
        }


def batch_collect_and_log(folder):
    return _build_log_entries(
        folder, "thumb", read(folder, "keywords"), collect_thumb_images(folder), 0
    )


def batch_collect_api_photos(folder):
    return _build_full_log(
        folder,
        "photoapi",
        read(folder, "keywords"),
        _collect_api_files(folder, 5000),
        5000,
    )


def batch_recollect_figures(folder):
    def is_incomplete(row):
        return (
            row["status"] == "failed"
            or row["image_count"] == 0
            or (row["status"] == "success" and (row["image_count"] or 1500) < 1500)
        )

    rows = list(
        filter(is_incomplete, group_by(read(folder, "run_log"), "engine")["figure"])
    )
    return _build_full_log(
        folder,
        "figure",
        rows or read(folder, "keywords"),
        collect_figure_images(folder),
        1500,
    )
