from collections import Counter, defaultdict

import pytest

from pictrawl.llm.mixing import Recipe, mix_sources, plan_mix
from pictrawl.llm.queries import MIX_CONFIG, source_mix
from tests.llm.brute_force import compute_mix_targets
from tests.llm.support import make_df, make_edge_case_rows, make_text, read_rows
from tests.support.compare import collect_records, values


def _assert_on_target(plan_rows: list[dict], rows: list[tuple]) -> None:
    by_source = defaultdict(list)
    targets = compute_mix_targets(rows)
    for row in plan_rows:
        by_source[row["source"]].append(row)
    assert Counter(row["doc_id"] for row in plan_rows) == Counter(
        row[0] for row in rows
    )
    for source, (size, target) in targets.items():
        source_rows = by_source[source]
        assert all(
            row["source_size"] == size and row["target"] == pytest.approx(target)
            for row in source_rows
        )
        sampled_size = sum(row["size"] * row["copies"] for row in source_rows)
        assert (
            abs(sampled_size - target)
            <= max(row["size"] for row in source_rows) / 2 + 1e-6
        )
        copy_counts = {row["copies"] for row in source_rows}
        assert max(copy_counts) <= min(3, min(copy_counts) + 1)


def test_edge_case_rows_meet_targets_regardless_of_partitioning(spark, small_groups):
    rows = [
        (
            doc_id,
            make_text(doc_id % 90, doc_id),
            f"s{doc_id % 13}" if doc_id % 3 else "b",
        )
        for doc_id in range(900)
    ]
    rows += make_edge_case_rows()
    plan_rows = collect_records(plan_mix(make_df(spark, rows), MIX_CONFIG))
    _assert_on_target(plan_rows, rows)

    documents_df = make_df(spark, rows[::-1]).repartition(7)
    mixed_df = mix_sources(documents_df, MIX_CONFIG)
    expected_copies = Counter()
    for row in plan_rows:
        expected_copies[row["doc_id"], row["source"]] += row["copies"]
    assert mixed_df.columns == documents_df.columns
    assert Counter(values(mixed_df, "doc_id", "source")) == +expected_copies


def test_inclusion_probability_follows_preference_and_is_capped_at_one(spark):
    sizes = [1] * 3000 + [3] * 1000 + [40] * 50
    rows = [(doc_id, "w " * size, "sampled") for doc_id, size in enumerate(sizes)]
    rows += [(-1, "w " * 2000, "repeated"), (-2, "", "unnamed")]
    config = Recipe({"sampled": 44, "repeated": 56}, preference=lambda size: size)
    avg_copies = dict(
        values(plan_mix(make_df(spark, rows), config).groupBy("size").avg("copies"))
    )
    # The 40-word documents are always included and supply 2,000 of the 4,400 target words,
    # leaving an inclusion probability of 0.2 per word for the shorter ones.
    assert avg_copies == pytest.approx({0: 0, 1: 0.2, 3: 0.6, 40: 1, 2000: 3}, abs=0.03)


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(make_df(spark, []), MIX_CONFIG).count() == 0


@pytest.mark.parametrize(
    "settings",
    [{"weights": ()}, {"weights": (1, -1)}, {"weights": (1,), "max_copies": 0}],
)
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        Recipe(**settings)


def test_mix_meets_targets_on_sample_corpus(spark, sample):
    plan_rows = collect_records(source_mix(spark, sample))
    _assert_on_target(plan_rows, read_rows(sample))
    assert all(row["taken"] == row["size"] * row["copies"] for row in plan_rows)
