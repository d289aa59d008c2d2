"""End-to-end CLI tests, from input files to exported files."""

import json

import pytest

from pictrawl.cli import main
from pictrawl.sinks.run_logs import RunLog
from pictrawl.sinks.tables import load_table
from tests.support.compare import values
from tests.support.odd_tables import write_tables
from tests.support.pictures import make_noise_image, encode_png
from tests.support.result_pages import render_result_page
from tests.support.rows import make_capture, download, make_keyword_rows


@pytest.fixture
def run(spark, tmp_path, output):
    captures = [
        make_capture(n, engine, render_result_page(engine, ["a.jpg"]))
        for n, engine in enumerate(["anchor", "figure"])
    ]
    tables = {
        "keywords": make_keyword_rows("owl"),
        "captures": captures,
        "downloads": [download(1, "a.jpg", b"A")],
    }
    data_dir = write_tables(tmp_path, tables)
    return lambda *args: main(
        [*map(str, args), "--data", str(data_dir), "--output", output]
    )


def read_file_tree(folder) -> dict[str, bytes]:
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }


def test_search_and_export(run, tmp_path):
    run("search", "--terms", "owl", "cat")
    run("export", "assets", tmp_path / "files")
    run("export", "manifests", tmp_path / "files")
    files = read_file_tree(tmp_path / "files")
    assert (
        files.keys() == {"owl/owl_3_1.jpg", "owl/pic_anchor_owl.txt"}
        and files["owl/owl_3_1.jpg"] == b"A"
    )
    assert json.loads(files["owl/pic_anchor_owl.txt"])["图片链接列表"] == ["a.jpg"]


def test_commands_reuse_output_of_previous_commands(run, tmp_path):
    run("harvest", "anchor")
    run("download", "--workers", 1)
    run("collect", "figure")
    run("export", "assets", tmp_path / "files")
    assert read_file_tree(tmp_path / "files") == {
        "owl/owl_0_1.jpg": b"A",
        "owl/a.jpg": b"A",
    }


def test_batch_loads_keyword_file_and_existing_log(spark, run, tmp_path, capsys):
    (tmp_path / "list.csv").write_text("keyword\ncat\nowl\n")
    (tmp_path / "old.csv").write_text("header\ncat,1,failed,,,,,0,0,\n")
    run(
        "batch",
        "figure",
        "--keywords",
        tmp_path / "list.csv",
        "--log",
        tmp_path / "old.csv",
        "--minimum",
        1,
    )
    log_path = capsys.readouterr().out.splitlines()[0].partition("--log ")[2]
    assert values(RunLog(spark, log_path).load(), "row_number", "status") == [
        (1, "failed"),
        (2, "success"),
    ]


def test_clean_preserves_source_files_and_exports_cleaned_images(run, tmp_path):
    source_files = {
        "owl/a(1).png": encode_png(make_noise_image(1)),
        "owl/a_1_.png": encode_png(make_noise_image(2)),
        "owl/copy.png": encode_png(make_noise_image(1)),
        "owl/x": b"",
    }
    (tmp_path / "tree/owl").mkdir(parents=True)
    for name, body in source_files.items():
        (tmp_path / "tree" / name).write_bytes(body)
    run("clean", tmp_path / "tree", "--remove")
    run("export", "images", tmp_path / "files")
    assert read_file_tree(tmp_path / "tree") == source_files
    assert sorted(read_file_tree(tmp_path / "files").values()) == sorted(
        [encode_png(make_noise_image(1)), encode_png(make_noise_image(2))]
    )


def test_runs_queries_and_streams_by_name(spark, run, output, capsys):
    run("query", "keyword_distinct")
    assert values(load_table(spark, f"{output}/keyword_distinct")) == [("owl", 1, 1, 1)]
    run("stream", "throughput")
    assert "merged" in capsys.readouterr().out
