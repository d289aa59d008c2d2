import random
from collections import Counter

import pytest

from pictrawl.llm.credentials import find_credentials
from pictrawl.llm.queries import credential_spans
from tests.llm import brute_force
from tests.llm.support import make_df, make_edge_case_rows, read_rows
from tests.support.compare import collect_records, values

# All keys, passwords and hosts here are synthetic test data.
FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
HIGH_ENTROPY_TOKEN = "mAdeUp7Qz3Lk9Wv2Xn5Rt8Yb1Hc4Jf6Gs0PoIuT"
WEAK_MATCH_CASES = {
    f"🙂 {FAKE_ACCESS_KEY} goes with {HIGH_ENTROPY_TOKEN}": [
        ("random", HIGH_ENTROPY_TOKEN)
    ],
    f"on its own {HIGH_ENTROPY_TOKEN} means nothing": [],
    f"{FAKE_ACCESS_KEY}\n\n{HIGH_ENTROPY_TOKEN}": [],
    f"{FAKE_ACCESS_KEY}{' ' * 200}{HIGH_ENTROPY_TOKEN}": [
        ("random", HIGH_ENTROPY_TOKEN)
    ],
    f"{FAKE_ACCESS_KEY}{' ' * 201}{HIGH_ENTROPY_TOKEN}": [],
    "user = ann\nhost = db.example": [],
    "user = ann\npwd = s3!\nhost = db": [
        ("account", "user = ann"),
        ("passphrase", "pwd = s3!"),
        ("host", "host = db"),
    ],
    "[one]\nuser = ann\n[two]\npassword = not-a-real-one\nlogin: bob": [
        ("account", "login: bob")
    ],
    "postgres://ann:pw@db.example/x": [("url_user", "ann"), ("url_password", "pw")],
    "token=not-a-real-one at https://api.site.example/v1": [
        ("service", "https://api.site.example")
    ],
}
STRONG_MATCH_TEXTS = [
    f"PassWord\" :  'abcdef' API_KEY=abcde apikey=a.b/c=+ token=secret=x {FAKE_ACCESS_KEY} {FAKE_ACCESS_KEY[:-1]} AKIA{FAKE_ACCESS_KEY}",
    f"secret={'a1' * 12} {'f' * 23} é{'0' * 5000} paſſword=abcdefg",
    "token=abcdefg user=u " * 2000,
]


@pytest.fixture(scope="module")
def found(spark):
    rng = random.Random(0)
    parts = [
        "token",
        "SECRET",
        "=",
        ":",
        " ",
        '"',
        "abcdef012345",
        "AKIA",
        "Z9Z9Z9Z9",
        "\n",
        "é",
    ]
    noise = ["".join(rng.choices(parts, k=40)) for _ in range(300)]
    rows = [
        *enumerate([*WEAK_MATCH_CASES, *STRONG_MATCH_TEXTS, *noise]),
        (None, FAKE_ACCESS_KEY),
        (None, HIGH_ENTROPY_TOKEN),
        *make_edge_case_rows(),
    ]
    return rows, collect_records(find_credentials(make_df(spark, rows)))


def _get_weak_matches(row: dict) -> list[tuple]:
    return [
        (span["kind"], span["value"])
        for span in row["spans"]
        if span not in row["strong"]
    ]


def test_strong_matches_equal_brute_force(found):
    rows, result = found
    matches = (
        (row[0], brute_force.spans(row[1], brute_force.SECRET_RULES)) for row in rows
    )
    expected = (
        (doc_id, sorted(spans, key=lambda span: span[1])) for doc_id, spans in matches
    )
    actual = (
        (
            row["doc_id"],
            [(span["kind"], span["start"], span["end"]) for span in row["strong"]],
        )
        for row in result
    )
    assert Counter(map(repr, actual)) == Counter(map(repr, expected))


@pytest.mark.parametrize(
    "doc_id, text", list(enumerate(WEAK_MATCH_CASES)), ids=range(len(WEAK_MATCH_CASES))
)
def test_weak_match_requires_nearby_partner_in_same_scope(found, doc_id, text):
    assert [_get_weak_matches(row) for row in found[1] if row["doc_id"] == doc_id] == [
        WEAK_MATCH_CASES[text]
    ]


def test_links_reference_nearest_partner(found):
    (row,) = (row for row in found[1] if row["doc_id"] == 0)
    links = [(link["part"]["value"], link["partner"]["value"]) for link in row["links"]]
    assert links == [
        (FAKE_ACCESS_KEY, HIGH_ENTROPY_TOKEN),
        (HIGH_ENTROPY_TOKEN, FAKE_ACCESS_KEY),
    ]


def test_matches_are_not_linked_across_rows_with_same_id(found):
    assert not any(_get_weak_matches(row) for row in found[1] if row["doc_id"] is None)


def test_empty_input_returns_no_rows(spark):
    assert find_credentials(make_df(spark, [])).count() == 0


def test_report_matches_brute_force_on_sample_corpus(spark, sample):
    expected = sorted(
        brute_force.build_span_reports(
            read_rows(sample), brute_force.SECRET_RULES, by_start=True
        )
    )
    assert values(credential_spans(spark, sample).drop("spans", "n_added")) == expected
