"""Tests for distributed near-duplicate detection against a brute-force pairwise comparison."""

import numpy as np
import pytest

from pictrawl.operators import near_duplicates, similarity
from pictrawl.operators.near_duplicates import with_canonical_path
from pictrawl.operators.similarity import similarity_self_join, with_threshold
from pictrawl.schemas import SIGNATURE
from tests.brute_force.images import assign_representatives
from tests.support.compare import values

random = np.random.default_rng(0)
POINT_CLOUDS = {
    "scattered": random.random((300, 6)) * 255,
    "crowded on cell borders": random.random((400, 6)) * 1.2 + 6.5,
    "a third in one spot": np.r_[
        random.normal(50, 0.02, (150, 6)), random.normal(50, 0.4, (300, 6))
    ][::-1],
    "a chain in path order": np.outer(np.arange(150), [0.3, 0, 0, 0, 0, 0.1]),
    "a dense chain": np.outer(np.arange(300), [0.02] * 6) + 4,
    "interleaved groups of copies": (random.random((9, 6)) * 0.6)[
        random.integers(0, 9, 250)
    ],
}


def make_signatures_df(spark, points):
    rows = [(f"{index:04}", *map(float, point)) for index, point in enumerate(points)]
    return spark.createDataFrame(rows, ["file_path", *SIGNATURE])


def compute_adjacency_matrix(points: np.ndarray) -> np.ndarray:
    return np.square(points[:, None] - points).sum(axis=2) < 0.2


@pytest.mark.parametrize("name", POINT_CLOUDS)
def test_canonical_paths_match_sequential_reference(spark, name):
    actual = values(
        with_canonical_path(make_signatures_df(spark, POINT_CLOUDS[name])),
        "file_path",
        "keeper",
    )
    assert [
        int(canonical_path) for _, canonical_path in actual
    ] == assign_representatives(compute_adjacency_matrix(POINT_CLOUDS[name]))


@pytest.mark.parametrize(
    "name", ["crowded on cell borders", "a third in one spot", "a dense chain"]
)
def test_oversized_tiles_do_not_change_canonical_paths(spark, monkeypatch, name):
    monkeypatch.setattr(near_duplicates, "POINTS_PER_TILE", 100)
    actual = values(
        with_canonical_path(make_signatures_df(spark, POINT_CLOUDS[name])),
        "file_path",
        "keeper",
    )
    assert [
        int(canonical_path) for _, canonical_path in actual
    ] == assign_representatives(compute_adjacency_matrix(POINT_CLOUDS[name]))


def test_large_near_duplicate_cluster_resolves_in_one_pass(spark, monkeypatch):
    calls = []
    original_one_pass = near_duplicates._one_pass
    monkeypatch.setattr(
        near_duplicates,
        "_one_pass",
        lambda *args: calls.append(args) or original_one_pass(*args),
    )
    signatures = spark.range(60_000).selectExpr(
        "string(id) AS file_path", *(f"id / 1e6 AS {name}" for name in SIGNATURE)
    )
    assert values(with_canonical_path(signatures).groupBy("keeper").count()) == [
        ("0", 60_000)
    ]
    assert len(calls) == 1


def test_distance_threshold_is_exclusive(spark):
    points = [[0] * 6, [0.5] + [0] * 5, [0.5] + [0] * 5]
    assert values(
        with_canonical_path(make_signatures_df(spark, points), threshold=0.25), "keeper"
    ) == ["0000", "0001", "0001"]


@pytest.mark.parametrize("name", POINT_CLOUDS)
def test_similarity_self_join_returns_each_matching_pair_once(spark, monkeypatch, name):
    monkeypatch.setattr(similarity, "POINTS_PER_LANE", 16)
    pairs = values(
        similarity_self_join(
            with_threshold(make_signatures_df(spark, POINT_CLOUDS[name]), 0.2)
        ),
        "file_path",
        "other_file_path",
    )
    assert [[int(a), int(b)] for a, b in pairs] == np.argwhere(
        np.triu(compute_adjacency_matrix(POINT_CLOUDS[name]), 1)
    ).tolist()
