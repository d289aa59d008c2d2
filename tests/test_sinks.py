"""Tests for sink round trips, including interrupted writes and reruns."""

import csv
import json
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from pictrawl.schemas import LOG_ENTRY_TYPES
from pictrawl.sinks import assets
from pictrawl.sinks.assets import list_assets, read_assets, write_assets
from pictrawl.sinks.export import export_files, export_manifests, with_distinct_names
from pictrawl.sinks.manifests import (
    fragments_to_files,
    fragments_to_lists,
    manifest_entries,
    manifest_table,
    write_manifests,
)
from pictrawl.sinks.run_logs import RunLog
from pictrawl.sinks.tables import SHARDS_SETTING, OutputTable
from pictrawl.sources.manifests import explode_listed_urls
from tests.support.compare import assert_same_rows, collect_records, values
from tests.support.plans import steps
from tests.support.rows import download, make_log_row, table


def test_append_upserts_by_key_and_compaction_preserves_rows(spark, output):
    counts = OutputTable(spark, output, "key string, n int", keys=["key"])
    assert values(counts.read()) == []
    for rows in ([("a", 1), ("b", 1), ("b", 2)], [("b", None), ("c", 3)], []):
        counts.append(spark.createDataFrame(rows, counts.schema))
    assert values(counts.read()) == [("a", 1), ("b", None), ("c", 3)]
    counts.compact()
    assert (
        values(counts.read()) == [("a", 1), ("b", None), ("c", 3)]
        and len(counts.commits()) == 1
    )


def test_deleted_key_is_filtered_on_read_and_purged_by_compaction(spark, output):
    queue = OutputTable(
        spark, output, "key string, done boolean", keys=["key"], deleted_by="done"
    )
    for rows in ([("a", False), ("b", False)], [("a", True)]):
        queue.append(spark.createDataFrame(rows, queue.schema))
    assert values(queue.read(), "key") == ["b"]
    queue.compact()
    assert values(spark.read.parquet(f"{output}/generation=2"), "key") == ["b"]


def test_fold_merges_only_latest_commits_and_preserves_tombstones(spark, output):
    queue = OutputTable(
        spark, output, "key int, done boolean", keys=["key"], deleted_by="done"
    )
    for row in [(1, False), (2, False), (3, False), (1, True), (4, False)]:
        queue.append(spark.sql(f"SELECT {row[0]} AS key, {row[1]} AS done"))
        queue.fold(max_commits=2)
    assert queue.commits() == [(1, 4), (1, 7)] and values(queue.read(), "key") == [
        2,
        3,
        4,
    ]
    assert values(spark.read.parquet(f"{output}/generation=1/commit=7")) == [
        (1, True),
        (4, False),
    ]
    Path(output, "generation=1/commit=7/_SUCCESS").unlink()
    assert queue.commits() == [(1, 4), (1, 5), (1, 6)] and values(
        queue.read(), "key"
    ) == [2, 3, 4]


def test_failed_write_leaves_table_unchanged(spark, output):
    numbers = OutputTable(spark, output, "id bigint")
    numbers.replace(spark.range(2))
    with pytest.raises(SparkRuntimeException):
        numbers.replace(
            spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull())
        )
    assert values(numbers.read()) == [0, 1]
    numbers.replace(numbers.read().select((F.col("id") + 5).alias("id")))
    assert values(numbers.read()) == [5, 6]


def test_manifest_is_single_line_json_with_unescaped_unicode(spark, output):
    rows = [
        ("grid", '猫 "a"\n', "é"),
        ("grid", '猫 "a"\n', "b"),
        ("grid", "empty", None),
    ]
    files_df = write_manifests(
        spark.createDataFrame(rows, "engine string, keyword string, url string"), output
    )
    (_, empty_manifest), (name, body) = values(files_df, "file_name", "text")
    assert name == 'pic_grid_猫 "a"\n.txt' and "\n" not in body and "\\u" not in body
    assert json.loads(body) == {
        "关键词": '猫 "a"\n',
        "图片数量": 2,
        "图片链接列表": ["b", "é"],
    }
    assert json.loads(empty_manifest) == {
        "关键词": "empty",
        "图片数量": 0,
        "图片链接列表": [],
    }


@pytest.mark.parametrize(
    ("n_urls", "options"), [(30, {"urls_per_fragment": 10}), (200_001, {})]
)
def test_fragmented_manifest_exports_as_single_file_with_total_count(
    spark, output, tmp_path, n_urls, options
):
    entries_df = spark.range(n_urls).selectExpr(
        "'grid' engine", "'owl' keyword", "format_string('%06d\"]}', id) url"
    )
    write_manifests(entries_df, output, **options)
    fragments_df = manifest_table(spark, output).read()
    urls = [f'{i:06}"]}}' for i in range(n_urls)]
    assert (
        export_manifests(fragments_df, str(tmp_path / "files"))
        == 1
        < fragments_df.count()
    )
    exported = json.loads((tmp_path / "files/owl/pic_grid_owl.txt").read_text())
    assert exported == {"关键词": "owl", "图片数量": n_urls, "图片链接列表": urls}
    entry_columns = (
        manifest_entries(fragments_df).toArrow().sort_by("position").to_pydict()
    )
    assert entry_columns["url"] == urls and entry_columns["position"] == list(
        range(1, n_urls + 1)
    )
    assert (
        sorted(
            explode_listed_urls(fragments_to_files(fragments_df))
            .toArrow()["url"]
            .to_pylist()
        )
        == urls
    )
    assert values(fragments_to_lists(fragments_df), "image_count", "image_urls") == [
        (n_urls, urls)
    ]


def test_assets_are_sharded_by_keyword_and_only_skewed_shard_is_split(
    spark, output, monkeypatch
):
    monkeypatch.setattr(assets, "BYTES_PER_TASK", 600)
    session = spark.newSession()
    session.conf.set(SHARDS_SETTING, "5")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        download(n, str(n), keyword="hot" if n >= 100 else f"word {n % 20}")
        for n in range(1000)
    ]
    downloads_df = table(session, "downloads", rows).repartition(6)
    files_df = downloads_df.selectExpr(
        "keyword AS folder", "url AS file_name", "url", "download_id", "5L AS n_bytes"
    )
    write_assets(files_df, downloads_df, output, by_keyword=True)
    files_per_shard = sorted(
        len(list(shard.glob("*.parquet"))) for shard in Path(output).glob("*/*/shard=*")
    )
    assert files_per_shard[:-1] == [1] * 4 and files_per_shard[-1] > 1
    folder_df = read_assets(spark, output, "word 3")
    (scan,) = steps(folder_df, "Scan parquet")
    assert folder_df.count() == 5 and "(shard#" in scan.partition("PartitionFilters")[2]
    assert "body" not in steps(list_assets(spark, output), "Scan parquet")[0]


@pytest.mark.parametrize("by_keyword", [True, False])
@pytest.mark.parametrize(
    ("limit", "url", "body"),
    [("BYTES_PER_TASK", "u", b"b" * 1000), ("LISTING_BYTES_PER_TASK", "u" * 1000, b"")],
    ids=["large bodies", "long urls"],
)
def test_large_write_is_split_into_bounded_tasks(
    spark, output, monkeypatch, by_keyword, limit, url, body
):
    monkeypatch.setattr(assets, limit, 100_000, raising=False)
    downloads_df = table(
        spark, "downloads", [download(n, f"{url}{n}", body) for n in range(1500)]
    )
    files_df = downloads_df.selectExpr(
        "*",
        "keyword folder",
        "string(download_id) file_name",
        "bigint(length(body)) n_bytes",
    )
    write_assets(files_df, downloads_df, output, by_keyword)
    assets_df = read_assets(spark, output)
    assert values(assets_df, "download_id", "body") == [(n, body) for n in range(1500)]
    rows_per_task_df = (
        assets_df.select(F.input_file_name().alias("part")).groupBy("part").count()
    )
    assert max(values(rows_per_task_df, "count")) < 150


def test_assets_round_trip_exactly_and_last_write_wins(spark, output):
    bodies = {1: bytes(range(256)), 2: b"", 3: b"new", 4: b"not wanted"}
    downloads_df = table(
        spark,
        "downloads",
        [download(download_id, "url", body) for download_id, body in bodies.items()]
        * 2,
    )

    def write_and_read(*rows):
        files_df = spark.createDataFrame(
            rows, "folder string, file_name string, download_id bigint"
        )
        write_assets(
            files_df.selectExpr("*", "'url' AS url", "0L AS n_bytes"),
            downloads_df,
            output,
        )
        return values(read_assets(spark, output), "folder", "file_name", "body")

    initial_rows = [
        ("", "a", 1),
        ("a/" * 200, "a", 1),
        ("owl", "a", 2),
        ("owl", "failed", None),
    ]
    assert (
        write_and_read(*initial_rows)
        == write_and_read(*initial_rows)
        == [("", "a", bodies[1]), ("a/" * 200, "a", bodies[1]), ("owl", "a", b"")]
    )
    assert len(write_and_read(("owl", "a", 3))) == 3
    assert values(read_assets(spark, output, "owl"), "body") == [b"new"]


def test_missing_log_loads_as_empty_with_all_columns(spark, output):
    log = RunLog.new(spark, output)
    assert Path(log.path).name.removeprefix("download_log_").isdigit()
    assert log.load().columns == ["engine", *LOG_ENTRY_TYPES] and log.load().isEmpty()


def test_log_round_trips_as_csv_partitioned_by_engine_in_list_order(spark, output):
    texts = ['a, "b"\nc\r\nd\\', "", " padded ", "NA", "#猫", '\\"', "\r"]
    rows = [
        make_log_row(20 - i, text, error_message=text, image_count=None)
        for i, text in enumerate(texts)
    ]
    rows += [
        make_log_row(2),
        make_log_row(1, engine="thumb", total_size_mb=12345678.25),
    ]
    RunLog(spark, output).save(table(spark, "run_log", rows))
    assert_same_rows(collect_records(RunLog(spark, output).load()), rows)

    csv_rows = []
    for path in sorted(Path(output).glob("*/*/engine=figure/*.csv")):
        with path.open(newline="") as file:
            csv_rows += csv.DictReader(file)
    assert [row["keyword"] for row in csv_rows] == ["owl", *reversed(texts)]
    assert (
        list(csv_rows[0]) == list(LOG_ENTRY_TYPES)
        and csv_rows[0]["end_time"] == "2025-03-09 00:01:00"
    )


def test_export_prevents_path_traversal_and_name_collisions(spark, tmp_path):
    names = [
        ("owl", "a.jpg"),
        ("owl", "a.jpg"),
        ("..", "../x.jpg"),
        ("/etc", ""),
        ("猫" * 200, "😀" * 200 + ".png"),
    ]
    rows = [(str(i), *name, bytes([i])) for i, name in enumerate(names)]
    files_df = spark.createDataFrame(
        rows, "path string, folder string, file_name string, body binary"
    )
    assert (
        export_files(
            with_distinct_names(files_df, "folder", "file_name", "path"),
            str(tmp_path / "target"),
        )
        == 5
    )
    exported_paths = [path for path in tmp_path.rglob("*") if path.is_file()]
    assert sorted(path.read_bytes()[0] for path in exported_paths) == [0, 1, 2, 3, 4]
    assert all(path.parent.parent == tmp_path / "target" for path in exported_paths)
    assert (tmp_path / "target/owl/a.jpg").read_bytes() == b"\0"
