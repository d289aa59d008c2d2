"""Tests for the physical plan properties that determine how the jobs scale to large tables."""

import pytest

from pictrawl.operators import downloads, extraction, images
from pictrawl.plans.requests import plan_requests
from pictrawl.reports import downloads as download_reports
from pictrawl.reports import pages as page_reports
from pictrawl.sinks.assets import write_assets
from pictrawl.sinks.tables import OutputTable
from pictrawl.sources import tables
from tests.support.plans import steps

BODY_READERS = {
    "numbered_results": (extraction.numbered_results, ["captures"]),
    "label_captures": (extraction.label_captures, ["captures"]),
    "listed_pages": (
        lambda captures, keywords: extraction.read_pages(captures, keywords=keywords),
        ["captures", "keywords"],
    ),
    "funnel": (page_reports.funnel, ["keywords", "captures", "downloads"]),
    "settle_urls": (downloads.settle_urls, ["downloads"]),
    "working_tries": (downloads.working_tries, ["downloads"]),
    "latest_successes": (downloads.latest_successes, ["downloads"]),
    "host_health": (download_reports.host_health, ["downloads"]),
    "signatures": (images.signatures, ["image_files"]),
    "folder_totals": (images.folder_totals, ["image_files"]),
}


@pytest.fixture(scope="module")
def table(spark, data_root):
    """Return a table reader with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return lambda name: tables.read_table(session, str(data_root / "sf0.001"), name)


@pytest.mark.parametrize("name", BODY_READERS)
def test_bodies_are_scanned_once_and_never_shuffled(table, name):
    operator, inputs = BODY_READERS[name]
    result = operator(*map(table, inputs))
    assert sum("body#" in scan for scan in steps(result, "Scan parquet")) == len(
        set(inputs) - {"keywords"}
    )
    assert len(steps(result, "ArrowEvalPython")) <= 1
    assert not any("body#" in exchange for exchange in steps(result, "Exchange"))


def test_write_assets_prefilters_bodies_and_shuffles_them_once(
    table, output, monkeypatch
):
    written_dfs = []
    monkeypatch.setattr(OutputTable, "append", lambda self, df: written_dfs.append(df))
    files = table("downloads").selectExpr(
        "download_id", "url", "keyword folder", "url file_name", "1L n_bytes"
    )
    write_assets(files, table("downloads"), output, by_keyword=True)
    assert (
        sum(
            "body#" in exchange or "first#" in exchange
            for exchange in steps(*written_dfs, "Exchange")
        )
        == 1
    )
    assert "LeftSemi" in steps(*written_dfs, "BroadcastHashJoin")[0]


def test_engine_and_status_filters_are_pushed_down(table):
    (scan,) = steps(
        extraction.read_good_pages(table("captures"), ["anchor"]).select("image_urls"),
        "Scan parquet",
    )
    assert "EqualTo(engine,anchor)" in scan and "EqualNullSafe(status,200)" in scan
    assert "fetched_at" not in scan


def test_json_engines_and_image_signatures_use_no_python_udfs(table):
    assert not steps(
        extraction.numbered_results(table("captures"), ["itemapi", "photoapi"]),
        "ArrowEvalPython",
    )
    assert not steps(images.signatures(table("image_files")), "ArrowEvalPython")


def test_attempt_limit_is_applied_before_shuffle_by_url(table):
    assert any(
        "Partial" in limit
        for limit in steps(
            downloads.settle_urls(table("downloads")), "WindowGroupLimit"
        )
    )


def test_requests_are_expanded_after_the_last_shuffle(table):
    requests = plan_requests(table("keywords"), table("request_templates"))
    assert not any(
        " url#" in exchange or " page#" in exchange
        for exchange in steps(requests, "Exchange")
    )


def test_only_small_tables_are_repartitioned_for_parsing(spark, data_root, monkeypatch):
    assert steps(
        tables.read_for_parsing(spark, str(data_root / "sf0.001"), "captures"),
        "Exchange",
    )
    monkeypatch.setattr(tables, "ROW_GROUP_BYTES", 1)
    assert not steps(
        tables.read_for_parsing(spark, str(data_root / "sf0.001"), "captures"),
        "Exchange",
    )
