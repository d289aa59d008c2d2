"""Reference implementations of the CSV queries, using the standard library's parser."""

import csv
import io
import re
from datetime import datetime

from tests.brute_force.tables import read


def _parse_csv_records(text: str) -> list[list[str]]:
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


def _get_rejection_reason(file: dict) -> str | None:
    try:
        text = file["body"].decode("utf-8-sig")
    except UnicodeDecodeError:
        return "not_utf8"
    if file["file_path"].endswith(".csv") and "keyword" not in next(
        iter(_parse_csv_records(text)), []
    ):
        return "no_keyword_column"
    return None


def rejected_keyword_files(folder):
    for file in read(folder, "keyword_files"):
        if file["file_path"].endswith((".csv", ".txt")) and (
            reason := _get_rejection_reason(file)
        ):
            yield {"file_path": file["file_path"], "reason": reason}


def read_keyword_csv(folder):
    for file in read(folder, "keyword_files"):
        if file["file_path"].endswith(".csv") and not _get_rejection_reason(file):
            header, *records = _parse_csv_records(file["body"].decode("utf-8-sig"))
            for row_number, record in enumerate(records, 1):
                keyword = dict(zip(header, record)).get("keyword") or None
                yield {
                    "file_path": file["file_path"],
                    "row_number": row_number,
                    "keyword": keyword,
                }


_TEXT_PARSER = ("(?s).*", str)
_INTEGER_PARSER = (r"[0-9]+(\.0)?", lambda text: int(text.removesuffix(".0")))
_DECIMAL_PARSER = (r"[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?", float)
_TIMESTAMP_PARSER = (r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", datetime.fromisoformat)
_LOG_FIELDS = {
    "keyword": _TEXT_PARSER,
    "row_number": _INTEGER_PARSER,
    "status": _TEXT_PARSER,
    "folder_path": _TEXT_PARSER,
    "start_time": _TIMESTAMP_PARSER,
    "end_time": _TIMESTAMP_PARSER,
    "duration_minutes": _DECIMAL_PARSER,
    "image_count": _INTEGER_PARSER,
    "total_size_mb": _DECIMAL_PARSER,
    "error_message": _TEXT_PARSER,
}


def _parse_log_record(record: list[str]) -> dict | str:
    if len(record) != len(_LOG_FIELDS):
        return "field_count"
    if not all(record[:2]):
        return "missing_key"
    entry = {}
    for text, (name, (pattern, convert)) in zip(record, _LOG_FIELDS.items()):
        try:
            entry[name] = convert(re.fullmatch(pattern, text)[0]) if text else None
        except (TypeError, ValueError):
            return f"bad_{name}"
    return entry


def _iter_log_records(folder):
    for file in read(folder, "log_files"):
        for record_no, record in enumerate(
            _parse_csv_records(file["body"].decode(errors="replace"))[1:], 1
        ):
            yield file["file_path"], record_no, _parse_log_record(record)


def read_run_logs(folder):
    for path, _, entry in _iter_log_records(folder):
        if isinstance(entry, dict):
            yield {"file_path": path, "engine": path.split("/")[1]} | entry


def invalid_log_records(folder):
    for path, record_no, problem in _iter_log_records(folder):
        if isinstance(problem, str):
            yield {"file_path": path, "record_no": record_no, "problem": problem}


def merge_machine_logs(folder):
    entries = sorted(
        read_run_logs(folder),
        key=lambda entry: (entry["end_time"] or datetime.min, entry["file_path"]),
    )
    latest_entries = {
        (entry["engine"], entry["keyword"], entry["row_number"]): entry
        for entry in entries
    }
    rows = sorted(
        (row["row_number"], row["keyword"])
        for row in read(folder, "keywords")
        if row["keyword"] is not None
    )
    for engine, min_images in {"thumb": 0, "figure": 1500, "photoapi": 5000}.items():
        pending_ranges = []
        for row_number, keyword in rows:
            if entry := latest_entries.get((engine, keyword, row_number)):
                is_below_minimum = (
                    entry["status"] == "success"
                    and (entry["image_count"] or min_images) < min_images
                )
                if (
                    entry["status"] != "failed"
                    and entry["image_count"] != 0
                    and not is_below_minimum
                ):
                    continue
            if not pending_ranges or pending_ranges[-1]["end_row"] != row_number - 1:
                pending_ranges.append(
                    dict(engine=engine, start_row=row_number, n_unlogged=0, n_retry=0)
                )
            pending_ranges[-1]["end_row"] = row_number
            pending_ranges[-1]["n_retry" if entry else "n_unlogged"] += 1
        yield from pending_ranges
