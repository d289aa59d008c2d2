"""Tests for the fetch jobs, using stubbed HTTP responses."""

import io
import json
from dataclasses import replace
from http.client import HTTPResponse
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace
from urllib.error import HTTPError, URLError

import pytest

from pictrawl.jobs import fetch
from pictrawl.plans.requests import plan_next_pages
from pictrawl.sinks.tables import OutputTable, load_table
from pictrawl.sources import web
from pictrawl.sources.manifests import get_latest_files
from pictrawl.sources.web import Fetcher, Response, http_get
from tests.support.compare import values
from tests.support.plans import steps
from tests.support.result_pages import render_result_page
from tests.support.rows import (
    make_capture,
    make_keyword_rows,
    make_manifest,
    table,
    make_template,
)


def make_stub_fetcher(responses: dict[str, tuple[int, str]]) -> Fetcher:
    """Return a fetcher that serves the given responses without delay and times out on any other URL."""

    def get(url: str, timeout_seconds: float) -> Response:
        if url not in responses:
            return Response(error_message="timed out")
        return Response(responses[url][0], url, responses[url][1].encode())

    return Fetcher(pause_seconds=0, backoff_seconds=0, tries=2, get=get)


def test_retries_only_transient_failures_with_backoff(spark):
    fetcher = make_stub_fetcher(
        {"x://a/ok": (200, ""), "x://a/gone": (404, ""), "x://b/busy": (503, "")}
    )
    requests = spark.createDataFrame(
        [("x://a/ok",), ("x://a/gone",), ("x://b/busy",), ("x://c/slow",)], "url string"
    )
    backoff_fetcher = replace(fetcher, tries=3, pause_seconds=0.1, backoff_seconds=0.1)
    attempts = values(backoff_fetcher.fetch(requests), "fetched_at", "url")

    def get_delays(host: str) -> list[float]:
        times = [time for time, url in attempts if url.startswith(f"x://{host}")]
        return [(later - earlier).total_seconds() for earlier, later in pairwise(times)]

    assert [len(get_delays(host)) for host in "abc"] == [1, 2, 2]
    assert (
        get_delays("a")[0] >= 0.09
        and get_delays("b")[0] >= 0.19
        and get_delays("b")[1] >= 0.29
    )


def test_pagination_follows_totals_and_stop_rules_until_complete(spark, output):
    responses = {
        f"f/owl/{page}": (200, render_result_page("figure", ["a"] if page == 1 else []))
        for page in range(1, 100)
    }
    responses |= {
        f"m/owl/{page}": (200, '<span class="padding-mini horizontal-right">3')
        for page in range(1, 100)
    }
    responses |= {"i/owl/1": (200, json.dumps({"items": []}))}
    templates = [
        make_template(1, "figure", "f/{keyword}/{page}", 1, 100),
        make_template(2, "mosaic", "m/{keyword}/{page}"),
        make_template(3, "mosaic", "m/{keyword}/{page}", 2, None),
        make_template(4, "itemapi", "i/{keyword}/{page}"),
    ]
    inputs = table(spark, "keywords", make_keyword_rows("owl", "owl")), table(
        spark, "request_templates", templates
    )
    urls_per_pass = [
        values(
            fetch.fetch_pages(
                *inputs, output, None, make_stub_fetcher(responses), None, 2
            ),
            "url",
        )
        for _ in range(3)
    ]
    assert urls_per_pass == [
        ["f/owl/1", "f/owl/2", "i/owl/1", "m/owl/1"],
        ["f/owl/3", "f/owl/4", "m/owl/2", "m/owl/3"],
        [],
    ]
    assert (
        len(
            set(
                values(
                    fetch.landing_table(spark, output, "captures").read(), "capture_id"
                )
            )
        )
        == 8
    )


def test_second_image_pass_retries_only_failed_urls_below_attempt_limit(spark, output):
    files = get_latest_files(
        table(spark, "manifest_files", [make_manifest(1, "grid", ["a", "b"])])
    )
    first_pass = fetch.fetch_images(files, output, make_stub_fetcher({"a": (200, "A")}))
    assert values(first_pass, "url", "body", "error_message") == [
        ("a", b"A", None),
        *[("b", None, "timed out")] * 2,
    ]
    assert fetch.fetch_images(
        files, output, replace(make_stub_fetcher({}), give_up_after=2)
    ).isEmpty()
    assert values(load_table(spark, f"{output}/images_given_up"), "url", "n_tries") == [
        ("b", 2)
    ]
    second_pass = fetch.fetch_images(
        files, output, make_stub_fetcher({"a": (200, "A"), "b": (200, "B")})
    )
    assert values(second_pass, "url", "body") == [("b", b"B")]


def test_interrupted_pass_keeps_committed_waves(spark, output, monkeypatch):
    urls = [f"x://a/{number:02}" for number in range(30)]
    files = get_latest_files(
        table(spark, "manifest_files", [make_manifest(1, "grid", urls)])
    )
    fetcher = replace(
        make_stub_fetcher(dict.fromkeys(urls, (200, ""))), requests_per_wave=10
    )
    allowed_appends = iter([OutputTable.append])
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(OutputTable, "append", lambda *args: next(allowed_appends)(*args))
        fetch.fetch_images(files, output, fetcher)
    assert 0 < fetch.fetch_images(files, output, fetcher).count() < 30
    downloads = fetch.landing_table(spark, output, "downloads").read()
    assert (
        values(downloads, "url") == urls
        and len(set(values(downloads, "download_id"))) == 30
    )


def test_search_stops_only_on_rejections_in_current_crawl_since_last_success(spark):
    success = {"body": render_result_page("figure", ["a"])}
    blocked = {"body": "异常访问"}
    forbidden = {"body": "", "status": 403}
    histories = {
        "blocked": [blocked] * 5,
        "forbidden": [forbidden] * 9,
        "reopened": [blocked] * 5 + [success] + [blocked | {"page": 2}] * 4,
        "crawled again": [blocked] * 5 + [blocked | {"crawl_id": 2}],
    }
    attempts = [
        fields | {"keyword": keyword}
        for keyword, history in histories.items()
        for fields in history
    ]
    captures = table(
        spark,
        "captures",
        [make_capture(n, "figure", **fields) for n, fields in enumerate(attempts)] * 2,
    )
    templates = table(
        spark, "request_templates", [make_template(1, "figure", "{page}", 1, 100)]
    )
    planned = plan_next_pages(
        table(spark, "keywords", make_keyword_rows(*histories)), templates, captures
    )
    assert values(planned, "keyword", "page") == [("crawled again", 1), ("reopened", 2)]


def test_pages_with_exhausted_retries_are_reported_and_refetched_in_new_crawl(
    spark, output
):
    templates = table(
        spark, "request_templates", [make_template(1, "grid", "g/{keyword}")]
    )
    inputs = table(spark, "keywords", make_keyword_rows("owl")), templates, output
    failing_fetcher = replace(make_stub_fetcher({}), give_up_after=2)
    assert [
        fetch.fetch_pages(*inputs, fetcher=failing_fetcher).count() for _ in range(2)
    ] == [2, 0]
    assert values(load_table(spark, f"{output}/pages_given_up"), "url") == ["g/owl"]
    assert (
        fetch.fetch_pages(*inputs, fetcher=failing_fetcher, crawl="april").count() == 2
    )


def test_blocked_and_missing_requests_are_queued_for_next_pass(spark, output):
    keywords = table(spark, "keywords", make_keyword_rows("owl"))
    templates = table(
        spark, "request_templates", [make_template(1, "grid", "{page}", 1, 3)]
    )
    captures = table(
        spark,
        "captures",
        [
            make_capture(1, "grid", "", url="1"),
            make_capture(2, "grid", "异常访问", url="2"),
        ],
    )
    fetch.resolve_plan(keywords, templates, captures, output)
    next_pass = load_table(spark, f"{output}/requests").filter("list = 'next_pass'")
    assert values(next_pass, "url", "state") == [("2", "blocked"), ("3", "missing")]


def test_plan_pass_deduplicates_requests_and_writes_many_waves_to_few_files(
    spark, output, small_groups
):
    keywords = table(spark, "keywords", make_keyword_rows("owl"))
    overlapping_templates = [
        make_template(1, "grid", "x://a/{page}", 1, 1500),
        make_template(2, "grid", "x://a/{page}", 1, 2500),
    ]
    attempts = [
        make_capture(1, "grid", "", url="x://a/1"),
        *(make_capture(n, "grid", None, url="x://a/2") for n in (2, 3)),
    ]
    page_inputs = (
        keywords,
        table(spark, "request_templates", overlapping_templates),
        table(spark, "captures", attempts),
    )
    image_inputs = get_latest_files(table(spark, "manifest_files", [])), table(
        spark, "downloads", []
    )
    planned = fetch.plan_pass(*page_inputs, *image_inputs, output, wave_size=1)

    urls = sorted(f"x://a/{page}" for page in range(3, 2501))
    assert values(planned.filter("state = 'open'"), "wave", "url") == list(
        enumerate(urls)
    )
    assert values(planned.filter("state = 'given_up'"), "url", "n_tries") == [
        ("x://a/2", 2)
    ]
    assert len(list(Path(output, "open").rglob("*.parquet"))) < 10
    wave = fetch.filter_wave(load_table(spark, f"{output}/open"), 1234)
    (scan,) = steps(wave, "Scan parquet")
    assert values(wave, "url") == [urls[1234]]
    assert (
        "(span#" in scan.partition("PartitionFilters")[2]
        and "EqualTo(wave,1234)" in scan
    )


@pytest.mark.parametrize(
    ("url", "error", "expected"),
    [
        (
            "http://a.example/b c",
            HTTPError("http://a.example/x", 403, "", {}, io.BytesIO(b"no")),
            (403, b"no", None),
        ),
        (
            "http://a.example/b c",
            URLError("down"),
            (None, None, "URLError: <urlopen error down>"),
        ),
        (
            "file:///etc/hostname",
            AssertionError(),
            (None, None, "ValueError: not an http or https URL"),
        ),
    ],
)
def test_http_get_returns_errors_as_responses(monkeypatch, url, error, expected):
    def failing_urlopen(request, timeout):
        assert (request.full_url, timeout) == ("http://a.example/b%20c", 3)
        raise error

    monkeypatch.setattr(web, "urlopen", failing_urlopen)
    response = http_get(url, 3)
    assert (response.status, response.body, response.error_message) == expected


class InfiniteResponse(io.BytesIO):
    def read1(self, size: int) -> bytes:
        return b"frame"


@pytest.mark.parametrize(
    ("header", "wire", "body"),
    [
        ("Content-Length: 3", io.BytesIO, b"abc"),
        ("Content-Length: 4", io.BytesIO, None),
        ("Via: cam", InfiniteResponse, None),
    ],
)
def test_http_get_requires_complete_body_and_times_out_on_infinite_stream(
    monkeypatch, header, wire, body
):
    def fake_urlopen(request, timeout):
        stream = wire(f"HTTP/1.1 200 OK\r\n{header}\r\n\r\nabc".encode())
        response = HTTPResponse(SimpleNamespace(makefile=lambda mode: stream))
        response.begin()
        response.url = request.full_url
        return response

    monkeypatch.setattr(web, "urlopen", fake_urlopen)
    monkeypatch.setattr(web, "_BYTES_PER_READ", 2)
    assert http_get("http://a.example", 0.05)[:3] == (200, "http://a.example", body)
