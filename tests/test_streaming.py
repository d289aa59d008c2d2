"""Tests that each stream produces its expected output regardless of batch boundaries, restarts and replays."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pictrawl.sinks.tables import SHARDS_SETTING
from pictrawl.sources import tables as sources
from pictrawl.streaming import running
from pictrawl.streaming.catalog import STREAMS, start_stream
from pictrawl.streaming.downloads import hourly_throughput
from tests.support.compare import collect_records, values
from tests.support.expected import assert_matches_reference
from tests.support.odd_tables import make_edge_case_tables, write_tables
from tests.support.pictures import make_solid_image, encode_png
from tests.support.result_pages import render_result_page
from tests.support.rows import (
    make_arrow_table,
    timestamp_at,
    make_attempt,
    make_capture,
    download,
    make_image_file,
)


@pytest.fixture(scope="module")
def tables():
    return make_edge_case_tables(seed=3)


@pytest.fixture(scope="module")
def whole(tables, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("whole"), tables)


def write_input_batch(
    input_dir: Path, table_name: str, batch_index: int, rows: list[dict]
) -> None:
    (input_dir / f"{table_name}.parquet").mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        input_dir / f"{table_name}.parquet" / f"{batch_index}.parquet",
    )


def delete_last_commit(output: str) -> None:
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    last_commit = max(
        Path(output, "checkpoint/commits").glob("[0-9]*"),
        key=lambda path: int(path.name),
    )
    for path in last_commit.parent.glob(f"*{last_commit.name}*"):
        path.unlink()


@pytest.mark.parametrize("stream", STREAMS)
def test_output_matches_reference_with_late_data_restarts_and_replays(
    spark, tables, whole, tmp_path, output, monkeypatch, stream
):
    monkeypatch.setattr(running, "MAX_COMMITS", 2)
    write_input_batch(tmp_path, "run_log", 0, tables["run_log"])
    snapshots = []
    for batch_index in range(3):
        for table_name in STREAMS[stream][1].keys() - {"run_log"}:
            write_input_batch(
                tmp_path, table_name, batch_index, tables[table_name][batch_index::3]
            )
        result_df = start_stream(spark, stream, str(tmp_path), output).finish()
        snapshots.append(collect_records(result_df))
        if batch_index == 1:
            delete_last_commit(output)
    assert_matches_reference(f"stream_{stream}", result_df, whole)
    assert snapshots[0] and any(row not in snapshots[0] for row in snapshots[2])
    if stream in ("url_dedup", "image_cleaning"):
        assert all(row in snapshots[2] for row in snapshots[0] + snapshots[1])


def test_batch_rewrites_only_affected_manifests(spark, tmp_path, output):
    write_input_batch(
        tmp_path,
        "captures",
        0,
        [
            make_capture(n, "anchor", render_result_page("anchor", ["a"]), str(n))
            for n in (1, 2)
        ],
    )
    start_stream(spark, "manifests", str(tmp_path), output).finish()
    write_input_batch(
        tmp_path,
        "captures",
        1,
        [make_capture(3, "anchor", render_result_page("anchor", ["b"]), "2")],
    )
    manifests_df = start_stream(spark, "manifests", str(tmp_path), output).finish()
    assert values(manifests_df, "keyword", "image_urls") == [
        ("1", ["a"]),
        ("2", ["a", "b"]),
    ]
    assert values(spark.read.parquet(f"{output}/manifests"), "commit", "keyword") == [
        (1, "1"),
        (1, "2"),
        (2, "2"),
    ]


ROW_FACTORIES = {
    "manifests": (
        "captures",
        lambda n, key: make_capture(
            n, "anchor", render_result_page("anchor", [str(n)]), str(key)
        ),
    ),
    "cooldowns": (
        "run_attempts",
        lambda n, key: make_attempt(n, engine="photoapi", batch_id=key),
    ),
    "image_cleaning": (
        "image_files",
        lambda n, key: make_image_file(
            f"{n}.png", encode_png(make_solid_image([4 + 16 * key] * 3))
        ),
    ),
}


@pytest.mark.parametrize("stream", ROW_FACTORIES)
def test_small_batch_prunes_unrelated_shards(spark, tmp_path, output, stream):
    session, (table_name, make_row) = spark.newSession(), ROW_FACTORIES[stream]
    session.conf.set(SHARDS_SETTING, "6")

    def run_batch(batch_index: int, keys: range) -> set[Path]:
        write_input_batch(
            tmp_path,
            table_name,
            batch_index,
            [make_row(100 * batch_index + key, key) for key in keys],
        )
        start_stream(session, stream, str(tmp_path), output).query.awaitTermination()
        return set(Path(output).glob("*/*/*/shard=*/*.parquet"))

    (target_shard_file,) = run_batch(0, range(1))
    other_shard_files = [
        path
        for path in run_batch(1, range(1, 12))
        if path.parent.name != target_shard_file.parent.name
    ]
    # Corrupt the other shards so that the batch fails if it reads any of them.
    for path in other_shard_files:
        path.write_bytes(b"unreadable")
    assert other_shard_files and any(
        "commit=3" in path.parts for path in run_batch(2, range(1))
    )


def test_backlog_is_split_into_micro_batches(spark, tmp_path, output, monkeypatch):
    monkeypatch.setattr(sources, "BATCH_BYTES_PER_CORE", 1)
    for batch_index in range(4):
        write_input_batch(
            tmp_path,
            "downloads",
            batch_index,
            [
                download(
                    batch_index,
                    "url",
                    fetched_at=timestamp_at(-batch_index * 365 * 24 * 60),
                )
            ]
            * 2,
        )
        os.utime(
            tmp_path / "downloads.parquet" / f"{batch_index}.parquet",
            (batch_index, batch_index),
        )
    stream = hourly_throughput(
        sources.stream_table(spark, str(tmp_path), "downloads"), output
    )
    assert values(stream.finish(), "n_requests") == [1] * 4
    assert [progress.numInputRows for progress in stream.query.recentProgress][:4] == [
        2
    ] * 4
