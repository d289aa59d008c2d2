"""Tests for reading directories and literal input."""

import os
from datetime import datetime
from pathlib import Path

import pytest

from pictrawl.jobs.keywords import load_keyword_csv, load_term_lists
from pictrawl.sinks.tables import load_table
from pictrawl.sources.files import read_files, read_image_tree, read_manifest_tree
from pictrawl.sources.keywords import as_keyword_list, read_keyword_file
from pictrawl.sources.log_files import parse_log_files, read_log_files, valid_entries
from pictrawl.sources.manifests import get_latest_files, explode_listed_urls
from tests.support.compare import values
from tests.support.rows import make_manifest_body


def write_tree(root: Path, files: dict[str, bytes]) -> str:
    for name, body in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(body)
        os.utime(root / name, (86_400, 86_400))
    return str(root)


def test_read_image_tree_includes_hidden_and_empty_files(spark, tmp_path):
    files = {
        "owl/_DSC1.JPG": b"1",
        "owl/.hidden": b"2",
        "owl/a/b/empty": b"",
        "a:b %20*/猫.gz": b"3",
        "loose": b"4",
    }
    images_df = read_image_tree(spark, write_tree(tmp_path / "downloads", files))
    keywords = ["owl", "owl", "owl", "a:b %20*", "downloads"]
    expected = [
        (f"downloads/{name}", keyword, files[name])
        for name, keyword in zip(files, keywords)
    ]
    assert values(images_df, "file_path", "keyword", "body") == sorted(expected)
    assert set(values(images_df, "modified_at")) == {datetime(1970, 1, 2)}


def test_glob_pattern_filters_files_but_not_directories(spark, tmp_path):
    root = write_tree(tmp_path / "tree", {"a/b.png": b"", "a/b": b"", "c": b""})
    assert values(read_files(spark, root, "*.*"), "file_path") == ["tree/a/b.png"]


def test_missing_directory_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_files(spark, str(tmp_path / "missing"))


def test_loads_keyword_directory_and_reports_rejected_files(spark, tmp_path, output):
    files = {
        "a.csv": b"keyword\nowl\nNA",
        "b.csv": b"term\nowl",
        "c.txt": b"x\n\ny\n",
        "d.txt": "x".encode("utf-16"),
    }
    files_df = read_files(spark, write_tree(tmp_path / "lists", files))
    assert values(load_keyword_csv(files_df, output), "row_number", "keyword") == [
        (1, "owl"),
        (2, "NA"),
    ]
    assert values(load_table(spark, f"{output}/rejected")) == [
        ("lists/b.csv", "no_keyword_column")
    ]
    assert values(load_term_lists(files_df, output), "row_number", "keyword") == [
        (1, "x"),
        (2, ""),
        (3, "y"),
    ]
    assert values(load_table(spark, f"{output}/rejected")) == [
        ("lists/d.txt", "not_utf8")
    ]
    with pytest.raises(ValueError, match="no_keyword_column"):
        read_keyword_file(spark, str(tmp_path / "lists" / "b.csv"))


def test_reads_log_directory_and_treats_missing_directory_as_empty(spark, tmp_path):
    root = write_tree(
        tmp_path / "logs",
        {"thumb/m1/log.csv": b"header\nowl,1,failed,,,,,,,", "thumb/notes": b"x\ny"},
    )
    log_df, missing_log_df = (
        valid_entries(parse_log_files(read_log_files(spark, path)))
        for path in (root, f"{root}/none")
    )
    assert values(log_df, "engine", "keyword", "row_number") == [("thumb", "owl", 1)]
    assert missing_log_df.isEmpty() and missing_log_df.dtypes == log_df.dtypes


def test_literal_keywords_get_sequential_row_numbers(spark):
    assert values(as_keyword_list(spark, ["owl", "", "owl"])) == [
        (1, "owl"),
        (2, ""),
        (3, "owl"),
    ]
    assert values(as_keyword_list(spark, "owl")) == [(1, "owl")]


def test_parses_only_first_line_of_manifest_file(spark, tmp_path):
    body = (
        make_manifest_body("猫", ["a", "a", "b"])
        + "\n"
        + make_manifest_body("猫", ["c"])
    )
    files_df = read_manifest_tree(
        spark,
        write_tree(
            tmp_path, {"猫/pic_grid_猫.txt": body.encode(), "猫/pic/1.jpg": b""}
        ),
    )
    urls_df = explode_listed_urls(get_latest_files(files_df))
    assert values(urls_df, "engine", "keyword", "url") == [
        ("grid", "猫", "a"),
        ("grid", "猫", "b"),
    ]
