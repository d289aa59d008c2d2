"""Tolerance and invariant checks for estimates, lossy images, models and decisions with several valid outcomes."""

import math
import re
from bisect import bisect_left, bisect_right
from datetime import timedelta
from itertools import combinations

import numpy as np

from tests.brute_force import images
from tests.brute_force.manifests import read_current_manifests
from tests.brute_force.pages import get_pending_requests
from tests.brute_force.tables import group_by, is_successful, read


def _index_by_key(rows: list[dict], expected_keys, *key: str) -> dict:
    groups = group_by(rows, *key)
    assert groups.keys() == set(expected_keys) and len(groups) == len(rows)
    return {value: group[0] for value, group in groups.items()}


def _pair_rows_with_files(
    rows: list[dict], files: list[dict]
) -> list[tuple[dict, dict]]:
    by_path = _index_by_key(rows, (file["file_path"] for file in files), "file_path")
    return [(by_path[file["file_path"]], file) for file in files]


def _is_within_tolerance(estimate: int, expected: int) -> bool:
    return abs(estimate - expected) <= max(2, 0.05 * expected)


def _read_downloads(folder) -> list[dict]:
    def extract_host(url: str) -> str:
        return re.split("[/?#]", url.partition("://")[2])[0].lower()

    return [
        row
        | {
            "host": extract_host(row["url"]),
            "engine": row["engine"] or "merged",
            "day": row["fetched_at"].date(),
        }
        for row in read(folder, "downloads")
    ]


def approx_distinct_urls(folder, rows):
    by_engine_day = group_by(
        filter(is_successful, _read_downloads(folder)), "engine", "day"
    )
    for (engine, day), row in _index_by_key(
        rows, by_engine_day, "engine", "fetch_day"
    ).items():
        cumulative_urls = {
            download["url"]
            for key in by_engine_day
            if key[0] == engine and key[1] <= day
            for download in by_engine_day[key]
        }
        assert _is_within_tolerance(
            row["day_urls"],
            len({download["url"] for download in by_engine_day[engine, day]}),
        )
        assert _is_within_tolerance(row["total_urls"], len(cumulative_urls))


def approx_manifest_overlap(folder, rows):
    files = group_by(
        (
            file
            for file in read_current_manifests(folder)
            if file["engine"] and file["urls"]
        ),
        "engine",
    )
    url_sets = {
        engine: set().union(*(file["urls"] for file in files[engine]))
        for engine in sorted(files)
    }
    for (a, b), row in _index_by_key(
        rows, combinations(url_sets, 2), "engine_a", "engine_b"
    ).items():
        assert _is_within_tolerance(row["union_urls"], len(url_sets[a] | url_sets[b]))
        assert (
            abs(
                row["jaccard"]
                - len(url_sets[a] & url_sets[b]) / len(url_sets[a] | url_sets[b])
            )
            <= 0.05
        )


def approx_size_quantiles(folder, rows):
    by_host = group_by(filter(is_successful, _read_downloads(folder)), "host")
    for host, row in _index_by_key(rows, by_host, "host").items():
        sizes = sorted(len(download["body"]) for download in by_host[host])
        assert row["n_files"] == len(sizes)
        assert row["p50_bytes"] <= row["p90_bytes"] <= row["p99_bytes"]
        for percentile in (50, 90, 99):
            size = row[f"p{percentile}_bytes"]
            tolerance = 0.005 * len(sizes) + 1
            min_rank = bisect_left(sizes, size) + 1
            max_rank = bisect_right(sizes, size)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= percentile / 100 * len(sizes)
                <= max_rank + tolerance
            )


def download_failure_model(folder, rows):
    downloads = _read_downloads(folder)
    for row in downloads:
        row["failed"] = not is_successful(row)
        row["held_out"] = row["fetched_at"] > downloads[-1]["fetched_at"] - timedelta(
            days=7
        )
    splits = group_by(downloads, "held_out")
    predictions = _index_by_key(
        rows, (row["download_id"] for row in splits[True]), "download_id"
    )
    overall_rate = (sum(row["failed"] for row in splits[False]) + 1) / (
        len(splits[False]) + 2
    )
    host_rates = {
        host: (sum(row["failed"] for row in host_rows) + 10 * overall_rate)
        / (len(host_rows) + 10)
        for host, host_rows in group_by(splits[False], "host").items()
    }
    model_loss = baseline_loss = 0.0
    for download in splits[True]:
        row = predictions[download["download_id"]]
        assert (
            row["failed"] == download["failed"] and 0 < row["failure_probability"] < 1
        )
        model_loss -= math.log(1 - abs(download["failed"] - row["failure_probability"]))
        baseline_loss -= math.log(
            1 - abs(download["failed"] - host_rates.get(download["host"], overall_rate))
        )
    assert model_loss <= 1.05 * baseline_loss


def resize_images(folder, rows):
    for row, file in _pair_rows_with_files(rows, images.read_usable_files(folder)):
        height, width, _ = file["pixels"].shape
        assert (row["width"], row["height"], row["resized"]) == (
            width,
            height,
            max(width, height) > 1920,
        )
        assert (row["new_width"], row["new_height"]) == images.compute_scaled_size(
            file["pixels"]
        )
        error = images.signature(file["pixels"])[:3] - [
            row["mean_r"],
            row["mean_g"],
            row["mean_b"],
        ]
        assert np.abs(error).max() <= (2 if row["resized"] else 1e-9)


def clean_convert_to_jpg(folder, rows):
    files_with_extensions = [
        (file, images.get_extension(images.get_file_name(file)))
        for file in images.read_usable_files(folder)
    ]
    pairs = _pair_rows_with_files(
        rows,
        [
            file
            for file, extension in files_with_extensions
            if extension.lower() in images.ACCEPTED_EXTENSIONS
        ],
    )
    for (row, file), pixels in zip(
        pairs, images.decode_all([row["jpeg_bytes"] for row, _ in pairs])
    ):
        name = images.get_file_name(file)
        assert row["new_name"] == name.replace(images.get_extension(name), ".jpg")
        assert row["jpeg_bytes"].startswith(b"\xff\xd8\xff")
        assert (
            (row["width"], row["height"])
            == images.compute_scaled_size(file["pixels"])
            == pixels.shape[1::-1]
        )
        assert (
            np.abs(images.signature(pixels) - images.signature(file["pixels"]))[
                :3
            ].max()
            <= 4
        )


def stream_image_cleaning(folder, rows):
    usable = images.read_usable_files(folder)
    index_by_path = {file["file_path"]: index for index, file in enumerate(usable)}
    is_similar = images.compute_pairwise_distances(usable) < 0.2
    canonical_indices = sorted(
        index_by_path[row["file_path"]] for row in rows if row["kept"]
    )
    assert is_similar[canonical_indices][:, canonical_indices].sum() == len(
        canonical_indices
    )
    for row, file in _pair_rows_with_files(rows, images.files_in(folder)):
        assert row["verdict"] == (
            "usable"
            if file["usable"]
            else "corrupt" if file["pixels"] is None else "too_small"
        )
        if file["usable"] and not row["kept"]:
            assert (
                index_by_path[row["duplicate_of"]] in canonical_indices
                and is_similar[
                    index_by_path[row["duplicate_of"]], index_by_path[row["file_path"]]
                ]
            )
        else:
            assert row["duplicate_of"] is None


def plan_fetch_pass(folder, rows):
    attempt_counts = get_pending_requests(folder)
    for key, row in _index_by_key(
        rows, attempt_counts, "kind", "keyword", "url"
    ).items():
        assert (row["n_tries"], row["state"]) == (
            attempt_counts[key],
            "open" if attempt_counts[key] < 2 else "given_up",
        )
        assert (
            row["host"] == re.split("[/?#]", row["url"].partition("://")[2])[0].lower()
        )
    for (kind, _, state), requests in group_by(rows, "kind", "host", "state").items():
        n_lanes, by_lane_wave = 1 if kind == "page" else 4, group_by(
            requests, "lane", "wave"
        )
        if state == "given_up":
            assert by_lane_wave.keys() == {(None, None)}
            continue
        assert {wave for _, wave in by_lane_wave} == set(
            range(math.ceil(len(requests) / (1000 * n_lanes)))
        )
        assert all(
            0 <= lane < n_lanes and len(lane_requests) <= 1000
            for (lane, _), lane_requests in by_lane_wave.items()
        )
