import math
import random
from operator import mul

import duckdb
import pytest

from pictrawl.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from pictrawl.llm.search import build_index, quantize, search_shard, top_k
from tests.llm.support import make_df
from tests.support.compare import values


def _brute_force_top_k(rows: list[tuple], k: int) -> list[tuple]:
    vectors = {vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in rows}
    hits = []
    for query_id, query in vectors.items():
        scores = [
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        hits += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(hits)


def _search(spark, rows: list[tuple], k: int) -> list[tuple]:
    vectors_df = quantize(make_df(spark, rows, "embeddings"))
    return values(
        top_k(
            build_index(vectors_df, block_size=4, shard_size=20),
            vectors_df,
            k,
            batch_size=70,
        )
    )


@pytest.mark.parametrize("magnitude", [1 / 512, 64, 2**19 + 1])
def test_top_k_matches_brute_force_with_ties_across_magnitudes(spark, magnitude):
    rng = random.Random(0)
    rows = [
        (
            n - 20,
            [rng.randint(-3, 3) * magnitude for _ in range(rng.choice([0, 2, 4, 4]))],
        )
        for n in range(200)
    ]
    invalid_rows = [
        (None, [1.0]),
        (900, None),
        (901, [1.0, None]),
        (902, [math.nan]),
        (903, [-math.inf]),
    ]
    assert _search(spark, rows + rows[:10] + invalid_rows, 5) == _brute_force_top_k(
        rows, 5
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, [1.0])], [(1, []), (2, [])], [(1, [1.0]), (2, [-1.0]), (3, [0.5])]],
)
def test_returns_all_candidates_when_fewer_than_k(spark, rows):
    assert _search(spark, rows, 5) == _brute_force_top_k(rows, 5)


def test_prunes_blocks_with_low_upper_bound(spark):
    rng = random.Random(0)
    rows = [
        (vec_id, [(axis == vec_id // 100) + rng.gauss(0, 0.02) for axis in range(20)])
        for vec_id in range(2000)
    ]
    vectors_df = quantize(make_df(spark, rows, "embeddings"))
    blocks = build_index(vectors_df).toArrow()
    queries = vectors_df.filter("vec_id % 50 = 0").toArrow()
    hits, n_scored = search_shard(blocks, queries, 5)
    assert len(hits) == 5 * len(queries) and n_scored < 0.1 * len(blocks) * len(queries)


def test_nearest_vectors_match_sql_on_sample_embeddings(spark, sample):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample}/embeddings.parquet").create_view("embeddings")
        assert values(nearest_vectors(spark, sample)) == sorted(
            conn.sql(NEAREST_VECTORS_SQL).fetchall()
        )
