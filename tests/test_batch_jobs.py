"""Tests for keyword batch jobs and the run log used to resume them."""

import pytest

from pictrawl.jobs import batch
from pictrawl.operators.keywords import select_row_range
from pictrawl.operators.run_log import select_next_rows
from pictrawl.sinks.run_logs import RunLog
from pictrawl.sinks.tables import load_table
from pictrawl.sources.log_files import parse_log_files, valid_entries
from tests.support.compare import assert_same_rows, collect_records, values
from tests.support.odd_tables import make_edge_case_tables
from tests.support.result_pages import render_result_page
from tests.support.rows import (
    timestamp_at,
    make_attempt,
    make_capture,
    download,
    make_keyword_rows,
    make_log_row,
    table,
)


@pytest.fixture
def keywords(spark):
    return table(spark, "keywords", make_keyword_rows("owl", "cat", None, "dog"))


@pytest.mark.parametrize("bounds", [(0, 2), (1, 5), (3, 2), (5, None), (None, 0)])
def test_select_row_range_rejects_invalid_bounds(keywords, bounds):
    with pytest.raises(ValueError, match="not a range within"):
        select_row_range(keywords, *bounds)


def test_retry_selects_failed_rows_or_falls_back_to_range(spark, keywords):
    log_df = table(
        spark,
        "run_log",
        [make_log_row(1, "old owl", status="failed"), make_log_row(1, engine="thumb")],
    )
    next_rows_df = select_next_rows(
        keywords, log_df, minimums={"figure": 1, "thumb": 1}, start_row=2, end_row=4
    )
    assert values(next_rows_df, "engine", "keyword") == [
        ("figure", "old owl"),
        ("thumb", "cat"),
        ("thumb", "dog"),
    ]


def test_batch_logs_range_and_retries_only_rows_below_minimum(spark, keywords, output):
    page_html = render_result_page("figure", ["a", "b"])
    captures = [
        make_capture(1, "figure", page_html),
        make_capture(2, "figure", "", page=2, fetched_at=timestamp_at(1.5)),
    ]
    captures += [
        make_capture(3, "figure", page_html, "cat"),
        make_capture(4, "figure", "", "dog"),
    ]
    initial_downloads = [
        download(1, "a", bytes(2**17)),
        download(2, "b", b""),
        download(3, "a", keyword="cat"),
    ]
    log = RunLog(spark, f"{output}/log")

    def run_batch(downloads, **options):
        inputs = (
            keywords,
            table(spark, "captures", captures),
            table(spark, "downloads", downloads),
        )
        result_df = batch.collect_and_log(
            *inputs, output, log, 1, 2, engine="figure", minimum=2, **options
        )
        return values(result_df, "keyword", "status", "replaced")

    assert run_batch(initial_downloads) == [
        ("cat", "failed", False),
        ("owl", "success", False),
    ]
    assert values(
        log.load(), "row_number", "duration_minutes", "total_size_mb", "error_message"
    ) == [
        (1, 0.5, 0.12, None),
        (2, 0.0, 0.0, "Only 1 images, below the minimum of 2"),
    ]
    assert run_batch(
        [*initial_downloads, download(4, "b", keyword="cat")], retry=True
    ) == [("cat", "success", True)]
    assert values(log.load(), "status", "error_message") == [("success", None)] * 2


def test_batch_counts_files_from_previous_runs_and_reports_every_row(
    spark, keywords, output
):
    log = RunLog(spark, f"{output}/log")
    downloads_df = table(spark, "downloads", map(download, (1, 2, 3), "abc"))

    def run_batch(links, **options):
        captures = [
            make_capture(1, "figure", render_result_page("figure", links)),
            make_capture(2, "figure", None, "cat", status=None),
        ]
        inputs = keywords, table(spark, "captures", captures), downloads_df
        result_df = batch.collect_and_log(
            *inputs, output, log, engine="figure", minimum=3, every_row=True, **options
        )
        return values(result_df, "keyword", "status", "image_count", "folder_path")

    crashed_row = "cat", "failed", 0, "downloads/cat_failed"
    assert run_batch(["a", "b"]) == [
        crashed_row,
        ("dog", "open", None, None),
        ("owl", "failed", 2, "downloads/owl"),
    ]
    assert run_batch(["c"], retry=True) == [
        crashed_row,
        ("owl", "success", 3, "downloads/owl"),
    ]
    assert values(log.load(), "keyword", "status", "image_count") == [
        ("cat", "failed", 0),
        ("owl", "success", 3),
    ]


def test_merges_machine_logs_into_one_log_per_site(spark, keywords, output):
    def make_log_file(path, *lines):
        return {
            "file_path": f"logs/{path}.csv",
            "body": "\n".join(["header", *lines]).encode(),
        }

    latest_record = "owl,1,success,,,2025-03-02 00:00:00,,5,,"
    undated_record = "owl,1,failed,,,,,,,"
    files = [
        make_log_file("thumb/a/1", latest_record, "gone,9,success,,,,,1,,", "cut"),
        make_log_file("thumb/b/1", undated_record),
    ]
    ranges_df = batch.merge_log_files(
        table(spark, "log_files", files), keywords, output, {"thumb": 0}
    )
    assert values(ranges_df) == [("thumb", 2, 2, 1, 0), ("thumb", 4, 4, 1, 0)]
    merged_df = RunLog(spark, f"{output}/log").load()
    assert values(merged_df, "keyword", "status") == [
        ("gone", "success"),
        ("owl", "success"),
    ]
    assert values(load_table(spark, f"{output}/quarantine"), "file_path", "record") == [
        ("logs/thumb/a/1.csv", "cut")
    ]


def test_log_keyword_outcomes_is_idempotent(spark, keywords, output):
    attempts_df = table(
        spark,
        "run_attempts",
        [
            make_attempt(1, error_message="x"),
            make_attempt(2),
            make_attempt(3, 2, "cat"),
        ],
    )
    initial_log = RunLog(
        spark,
        output,
        initial=table(spark, "run_log", [make_log_row(1), make_log_row(4, "dog")]),
    )
    logged_rows = collect_records(
        batch.log_keyword_outcomes(
            keywords, attempts_df, initial_log, end_row=1, minimums={"figure": 9001}
        )
    )
    assert sorted((row["row_number"], row["status"]) for row in logged_rows) == [
        (1, "failed"),
        (4, "success"),
    ]
    batch.log_keyword_outcomes(
        keywords,
        attempts_df,
        RunLog(spark, output),
        end_row=1,
        minimums={"figure": 9001},
    )
    assert_same_rows(collect_records(RunLog(spark, output).load()), logged_rows)


def test_retry_updates_only_failed_rows_with_final_outcomes(spark, output):
    log_rows = [
        make_log_row(row_number, image_count=0) for row_number in (1, 2, 3, 4)
    ] + [make_log_row(5)]
    attempt_rows = [
        make_attempt(1, 1),
        make_attempt(2, 2, image_count=7),
        make_attempt(3, 4, error_message="x"),
        make_attempt(4, 5),
    ]
    attempts_df = table(
        spark,
        "run_attempts",
        attempt_rows
        + [make_attempt(n, 3, error_message=f"crash {n}") for n in (5, 6, 7)],
    )
    log = RunLog(spark, output, initial=table(spark, "run_log", log_rows))
    assert batch.retry_failed(attempts_df, log, retry=False).isEmpty()
    assert_same_rows(collect_records(log.load()), log_rows)
    outcomes = values(batch.retry_failed(attempts_df, log), "row_number", "outcome")
    assert outcomes == [(1, "success"), (2, "short"), (3, "crashed"), (4, "open")]
    assert values(log.load(), "row_number", "status", "image_count", "folder_path") == [
        (1, "success", 9000, "downloads/owl"),
        (2, "failed", 7, "downloads/owl"),
        (3, "failed", 0, "downloads/owl_failed"),
        (4, "success", 0, "downloads/owl"),
        (5, "success", 2000, "downloads/owl"),
    ]


def test_merge_updates_is_idempotent(spark, output):
    update = make_log_row(1, image_count=None)
    updates_df = table(spark, "log_updates", [update | {"update_id": 1}])
    log = RunLog(spark, output)
    for action in ("inserted", "updated"):
        assert values(batch.merge_updates(log, updates_df), "merge_action") == [action]
        assert collect_records(log.load()) == [update]


def test_plan_restarts_reports_interrupted_batches_and_invalid_ranges(
    spark, keywords, output
):
    interrupted_attempts = [
        make_attempt(
            end_row, 2, "cat", batch_id=end_row, end_row=end_row, end_time=None
        )
        for end_row in (1, 4, 9)
    ]
    remaining_df = batch.plan_restarts(
        keywords, table(spark, "run_attempts", interrupted_attempts), output
    )
    assert values(remaining_df, "batch_id", "keyword") == [
        (4, "cat"),
        (4, "dog"),
        (9, "cat"),
        (9, "dog"),
    ]
    assert values(
        load_table(spark, f"{output}/interrupted"),
        "batch_id",
        "start_row",
        "keyword",
        "range_problem",
    ) == [
        (1, 2, "cat", "ends_before_start"),
        (4, 2, "cat", None),
        (9, 2, "cat", "beyond_list"),
    ]


def test_log_repair_sorts_valid_rows_and_quarantines_invalid_records(spark, output):
    files_df = table(spark, "log_files", make_edge_case_tables()["log_files"])
    entries = collect_records(batch.repair_log_files(files_df, output))
    repaired_df = load_table(spark, f"{output}/logs")
    assert values(repaired_df, "file_path") == values(files_df, "file_path")
    reparsed_df = parse_log_files(repaired_df).filter("record_no > 0")
    assert_same_rows(collect_records(valid_entries(reparsed_df)), entries)
    keys_in_file_order = [
        (path, row_number)
        for path, _, row_number in values(
            reparsed_df, "file_path", "record_no", "row_number"
        )
    ]
    assert keys_in_file_order == sorted(keys_in_file_order) and len(
        keys_in_file_order
    ) == len(entries)
    quarantine_df = load_table(spark, f"{output}/quarantine").filter(
        "problem = 'bad_total_size_mb'"
    )
    assert [record[-14:] for record in values(quarantine_df, "record")] == [
        ",1.0,1500,big,"
    ] * 2
