import random

import pytest

from pictrawl.llm.corpus import whole_text
from pictrawl.llm.sieve import build_window_prefilter
from tests.llm import brute_force
from tests.llm.support import make_df, make_edge_case_rows, make_text, words
from tests.support.compare import values


def _get_candidate_ids(spark, rows: list[tuple], items: list[tuple]) -> list:
    prefilter = build_window_prefilter(make_df(spark, items, "benchmark"), 10)
    return values(
        make_df(spark, rows).coalesce(2).filter(prefilter(whole_text())), "doc_id"
    )


def test_prefilter_selects_exactly_the_documents_with_matching_ngrams(spark):
    rng = random.Random(0)
    items = [
        (size, " ".join(f"q{word}" for word in words(size, seed=size)))
        for size in range(16)
    ]
    rows = []
    for doc_id in range(300):
        excerpt = (
            rng.choice(items)[1]
            .replace("q", "Q")
            .split()[rng.randint(0, 1) : rng.randint(5, 16)]
        )
        rows.append(
            (
                doc_id,
                ", ".join(
                    [*words(doc_id % 3, doc_id), *excerpt, *words(doc_id % 2, doc_id)]
                ),
                "a",
            )
        )
    expected = [
        row[0] for row in brute_force.compute_benchmark_overlap(rows, items) if row[-1]
    ]
    assert (
        _get_candidate_ids(spark, rows, items) == expected and 50 < len(expected) < 250
    )


@pytest.mark.parametrize(
    "items",
    [[], [(1, "?!")], [(1, "ends here starts there")], [(1, make_text(30, seed=77))]],
)
def test_prefilter_excludes_edge_case_rows_and_cross_document_ngrams(spark, items):
    assert (
        _get_candidate_ids(
            spark,
            [
                (1, "it ends here", "a"),
                (2, "starts there", "a"),
                *make_edge_case_rows(),
            ],
            items,
        )
        == []
    )
