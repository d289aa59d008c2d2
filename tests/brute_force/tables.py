"""Helpers for reading and querying a folder of Parquet tables as Python lists."""

from collections import defaultdict
from collections.abc import Iterable
from functools import cache
from operator import itemgetter
from pathlib import Path

import pyarrow.parquet as pq

_FEED_SORT_KEYS = {
    "captures": ("fetched_at", "capture_id"),
    "downloads": ("fetched_at", "download_id"),
    "manifest_files": ("written_at", "manifest_id"),
}


@cache
def read(folder: Path, name: str) -> list[dict]:
    """Read a table's rows. Feed tables are deduplicated and sorted by timestamp and ID, oldest first."""
    rows = pq.read_table(folder / f"{name}.parquet").to_pylist()
    if name not in _FEED_SORT_KEYS:
        return rows
    rows_by_key = {itemgetter(*_FEED_SORT_KEYS[name])(row): row for row in rows}
    return [rows_by_key[key] for key in sorted(rows_by_key)]


def group_by(rows: Iterable[dict], *keys: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*keys)(row)].append(row)
    return groups


def select_fields(row: dict, *names: str) -> dict:
    return {name: row[name] for name in names}


def is_successful(row: dict) -> bool:
    return row["status"] == 200 and row["body"] is not None


def is_blocked(capture: dict) -> bool:
    final_url = capture["final_url"] or ""
    return (
        "bot-wall" in final_url
        or "sign-in" in final_url
        or "异常访问" in (capture["body"] or "")
    )


def is_good(capture: dict) -> bool:
    return is_successful(capture) and not is_blocked(capture)


def read_captures(folder: Path, *engines: str) -> list[dict]:
    return [
        row
        for row in read(folder, "captures")
        if not engines or row["engine"] in engines
    ]


def read_valid_captures(folder: Path, *engines: str) -> list[dict]:
    return list(filter(is_good, read_captures(folder, *engines)))


def read_distinct_keywords(folder: Path) -> set[str]:
    return {row["keyword"] for row in read(folder, "keywords")} - {None}


@cache
def tries(folder: Path) -> dict[tuple[str, str], list[dict]]:
    return group_by(read(folder, "downloads"), "keyword", "url")


@cache
def stored_bodies(folder: Path) -> dict[tuple[str, str], bytes]:
    """Return the body of the latest successful download for each keyword and URL."""
    return {
        (row["keyword"], row["url"]): row["body"]
        for row in read(folder, "downloads")
        if is_successful(row)
    }


def detect_image_format(body: bytes) -> str | None:
    magic_bytes = {
        b"\xff\xd8\xff": "jpeg",
        b"\x89PNG\r\n\x1a\n": "png",
        b"GIF8": "gif",
        b"BM": "bmp",
    }
    magic_bytes |= {
        b"II*\0": "tiff",
        b"MM\0*": "tiff",
        b"RIFF" + body[4:8].ljust(4) + b"WEBP": "webp",
    }
    return next(
        (name for prefix, name in magic_bytes.items() if body.startswith(prefix)), None
    )
