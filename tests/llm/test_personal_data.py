import random
from collections import Counter

import pytest

from pictrawl.llm.personal_data import find_personal_data
from pictrawl.llm.queries import personal_data_spans
from tests.llm import brute_force
from tests.llm.support import make_df, make_edge_case_rows, read_rows
from tests.support.compare import collect_records, values

# All addresses and numbers here are synthetic test data.
STRICT_MATCH_TEXTS = [
    "🙂 write to Ann.Lee+x@mail.example.org, or a@b.c_d@e.f; not to nobody@localhost",
    "10.0.0.255 and 10.0.0.256 and 1.2.3.4.5.6.7.8 and 0000000000001.2.3.4 and 99999999999999999999.1.1.1",
    "4111 1111 1111 1111, 4111-1111-1111-1112, 4111  1111 1111 1111, 7 4111111111111111",
    "+1 (555) 010-9999 and +1 555 and +49 30 1234 5678 9012 3456 and +44 20.30.40.50 9",
    "7" * 6000 + " then " + "1 " * 20_000 + "1and x@" + "a." * 20_000 + "b",
    " ".join(f"u{number}@h.example" for number in range(3000)),
]


def _make_name(number: int) -> str:
    return "".join(chr(ord("a") + int(digit)) for digit in str(number))


@pytest.fixture(scope="module")
def found(spark):
    rng = random.Random(0)
    parts = ["1", "25", "4111", ".", ".", "@", "+", " ", "-", "(", "a", "é"]
    noise = ["".join(rng.choices(parts, k=60)) for _ in range(300)]
    seed_texts = [
        f"{_make_name(number)} call me on +1 555 010 {1000 + number} {_make_name(number)}"
        for number in range(120)
    ]
    local_phone_texts = [
        f"{_make_name(n)} call me on 555-{2000 + n}; {_make_name(n)} fax 555-{2000 + n}"
        for n in range(30)
    ]
    rows = [
        *enumerate(
            STRICT_MATCH_TEXTS
            + noise
            + seed_texts
            + local_phone_texts
            + ["please ring +1 555 010 7777"] * 40,
            100,
        ),
        (1, "Or else CALL ME ON 555 0199, please"),
        (2, "new fax 555-3333"),
        (3, "order number 555-4444, and ring 555-5555"),
        (4, "it reads 555 0199"),
        *make_edge_case_rows(),
    ]
    return rows, collect_records(find_personal_data(make_df(spark, rows)))


def _spans_to_tuples(spans: list[dict]) -> tuple:
    return tuple((span["kind"], span["start"], span["end"]) for span in spans)


def _get_non_seed_matches(found, doc_id: int) -> list[tuple]:
    (row,) = (row for row in found[1] if row["doc_id"] == doc_id)
    return [
        (span["kind"], span["value"])
        for span in row["spans"]
        if span not in row["seeds"]
    ]


def test_seed_matches_equal_brute_force(found):
    rows, result = found
    expected = Counter(
        (row[0], tuple(brute_force.spans(row[1], brute_force.PII_RULES)))
        for row in rows
    )
    assert (
        Counter((row["doc_id"], _spans_to_tuples(row["seeds"])) for row in result)
        == expected
    )
    assert all(
        set(_spans_to_tuples(row["seeds"])) <= set(_spans_to_tuples(row["spans"]))
        for row in result
    )


def test_number_detected_by_learned_context_is_matched_across_documents(found):
    assert (
        _get_non_seed_matches(found, 1)
        == _get_non_seed_matches(found, 4)
        == [("phone", "555 0199")]
    )


def test_new_matches_bootstrap_additional_contexts(found):
    assert _get_non_seed_matches(found, 2) == [("phone", "555-3333")]


def test_duplicate_seeds_and_unrelated_contexts_add_no_matches(found):
    assert _get_non_seed_matches(found, 3) == []


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(make_df(spark, [])).count() == 0


def test_report_matches_brute_force_on_sample_corpus(spark, sample):
    report_df = personal_data_spans(spark, sample)
    expected = sorted(
        brute_force.build_span_reports(
            read_rows(sample), brute_force.PII_RULES, by_start=False
        )
    )
    assert values(report_df.drop("spans")) == [(*row, 0) for row in expected]
