"""Tests for the output and extension points of the harvest and download jobs."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pictrawl.engines import Engine
from pictrawl.functions.html import Rule
from pictrawl.operators.extraction import (
    apply_rules,
    numbered_results,
    rules_from_table,
)
from pictrawl.sinks.assets import read_assets
from pictrawl.sinks.manifests import fragments_to_lists, manifest_table
from tests.support.compare import values
from tests.support.result_pages import render_result_page
from tests.support.rows import (
    timestamp_at,
    make_capture,
    download,
    make_manifest,
    table,
)


def make_captures_df(spark, *pages):
    rows = [
        make_capture(n, engine, render_result_page(engine, urls), keyword)
        for n, (engine, keyword, urls) in enumerate(pages)
    ]
    return table(spark, "captures", rows)


def read_saved_manifests(spark, output):
    return values(
        fragments_to_lists(manifest_table(spark, f"{output}/manifests").read()),
        "engine",
        "keyword",
        "image_urls",
    )


def stored(spark, output):
    return values(read_assets(spark, f"{output}/assets"), "folder", "file_name", "body")


def test_rules_from_table_has_no_row_limit(spark):
    rules = spark.range(10_001).selectExpr(
        "string(id) AS rule_name", "'a' AS selector", "'href' AS value"
    )
    assert len(rules_from_table(rules)) == 10_001


def test_custom_engine_works_alongside_built_in_engines(spark):
    rules = {"results": Rule("li.work", "data-id")}
    custom_engine = Engine(
        "museum", rules, image_url=lambda work_id: F.concat(work_id, F.lit(".tif"))
    )
    rows = [
        make_capture(1, "museum", '<li class="work" data-id="7"><li>'),
        make_capture(2, "grid", render_result_page("grid", ["a"])),
    ]
    assert values(
        numbered_results(table(spark, "captures", rows), [custom_engine, "grid"]),
        "image_url",
    ) == ["7.tif", "a"]
    with pytest.raises(ValueError, match="unknown engine 'museum'"):
        numbered_results(table(spark, "captures", rows), ["museum"])


def test_apply_rules_accepts_rules_dataframe(spark):
    rules = [("a.b", "p > a", "href"), ("words", "p", "#text")]
    pages = table(spark, "pages", [{"page_id": 1, "html": "<p>see <a href=x>this</a>"}])
    matches = apply_rules(
        pages,
        spark.createDataFrame(rules, "rule_name string, selector string, value string"),
    )
    assert values(matches) == [(1, "a.b", 1, "x"), (1, "words", 1, "see this")]
