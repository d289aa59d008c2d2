import random
from collections import Counter

import pytest

from pictrawl.llm.decontamination import drop_contaminated, find_contamination
from pictrawl.llm.queries import benchmark_overlap
from tests.llm import brute_force
from tests.llm.support import (
    make_df,
    make_edge_case_rows,
    make_text,
    read_rows,
    write_tables,
)
from tests.support.compare import collect_records, values
from tests.support.plans import steps

QUESTION = "Which of the twelve moons of the planet is the largest one?"


def _make_random_tables() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(0)

    def make_random_text(n_words: int) -> str:
        return "".join(
            rng.choice(["a", "A", "ab", "é"]) + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(n_words)
        )

    items = [
        (item_id, make_random_text(rng.choice([4, 7, 10, 30]))) for item_id in range(25)
    ]
    items += [
        (3, make_random_text(5)),
        (None, make_random_text(5)),
        (40, None),
        (41, "..."),
        (42, "negative ID"),
        items[0],
    ]
    return [
        (doc_id, make_random_text(rng.randint(0, 60))) for doc_id in range(300)
    ] + make_edge_case_rows(), items


@pytest.mark.parametrize(
    "with_documents, with_items", [(True, True), (True, False), (False, True)]
)
def test_report_matches_brute_force(spark, tmp_path, with_documents, with_items):
    rows, items = _make_random_tables()
    rows = rows * with_documents
    items = items * with_items
    report_df = benchmark_overlap(
        spark, write_tables(tmp_path, documents=rows, benchmark=items)
    )
    assert Counter(values(report_df)) == Counter(
        brute_force.compute_benchmark_overlap(rows, items)
    )


def test_multi_pass_result_matches_single_pass(spark):
    rows, items = _make_random_tables()
    documents_df = make_df(spark, rows)
    benchmark_df = make_df(spark, items, "benchmark")
    single_pass = collect_records(find_contamination(documents_df, benchmark_df))
    multi_pass = collect_records(
        find_contamination(documents_df, benchmark_df, max_automaton_bytes=500)
    )
    assert sorted(map(repr, single_pass)) == sorted(map(repr, multi_pass))


def test_question_and_answer_spans_use_original_text_offsets(spark):
    benchmark_df = spark.createDataFrame(
        [("q1", QUESTION, "Große Luna")], ["item_id", "question", "answer"]
    )
    excerpt = "OF the twelve -- moons of the\nplanet, is the (largest"
    text = f"🙂 {make_text(40_000, 1)}: {excerpt}). It is große  LUNA!"
    (row,) = collect_records(
        find_contamination(
            make_df(spark, [(1, text)]), benchmark_df, fields=("question", "answer")
        )
    )
    assert [text[span["start"] : span["end"]] for span in row["spans"]] == [
        excerpt,
        "große  LUNA",
    ]
    assert row["item_ids"] == ["q1"]


def test_drops_only_full_ngram_matches_without_shuffle(spark):
    clean_rows = [
        (1, QUESTION[:25]),
        (2, QUESTION[25:]),
        (3, " ".join(QUESTION.split()[:9])),
        *make_edge_case_rows(),
    ]
    documents_df = make_df(spark, [*clean_rows, (4, QUESTION.upper())]).coalesce(1)
    clean_df = drop_contaminated(
        documents_df, make_df(spark, [(1, QUESTION)], "benchmark")
    )
    assert Counter(values(clean_df)) == Counter(values(make_df(spark, clean_rows)))
    assert (
        not steps(clean_df, "Exchange") and len(steps(clean_df, "ArrowEvalPython")) == 1
    )


def test_report_matches_brute_force_on_sample_corpus(spark, sample):
    expected = brute_force.compute_benchmark_overlap(
        read_rows(sample), read_rows(sample, "benchmark")
    )
    assert values(benchmark_overlap(spark, sample)) == sorted(expected) and any(
        row[-1] for row in expected
    )
