import os
import random
from collections import Counter

import pyarrow as pa
import pytest

from pictrawl.llm.corpus import read_tokenizer
from pictrawl.llm.queries import token_counts
from pictrawl.llm.token_counts import count_tokens, running_counts
from pictrawl.llm.transducer import CountingTransducer, compile_rules
from tests.llm.brute_force import encode_text
from tests.llm.support import (
    make_tokenizer_edge_cases,
    make_df,
    make_edge_case_rows,
    make_text,
    read_rows,
)
from tests.support.compare import values
from tests.support.plans import steps


@pytest.fixture(scope="module")
def machine():
    return CountingTransducer(*compile_rules(read_tokenizer()))


def _assert_exact_counts(
    transducer: CountingTransducer, texts: list[str], chunk_chars: int
) -> None:
    counts = running_counts(transducer, pa.array(texts), chunk_chars).to_pylist()
    assert [prefix_counts[-1] for prefix_counts in counts] == [
        len(encode_text(text)) for text in texts
    ]


@pytest.mark.parametrize("chunk_chars", [1, 3, 256])
def test_counts_match_reference_tokenizer_across_chunk_sizes(machine, chunk_chars):
    _assert_exact_counts(machine, make_tokenizer_edge_cases(4000), chunk_chars)


def test_character_classes_match_reference_tokenizer_across_unicode_planes(machine):
    rng = random.Random(0)
    code_points = [*range(0xD800), *range(0xE000, 0x32000), 0x10FFFF]
    _assert_exact_counts(
        machine,
        [
            f"{chr(code_point)}'s {chr(code_point)}1"
            for code_point in rng.sample(code_points, 5000)
        ],
        256,
    )


def test_scan_propagates_states_that_never_synchronize(machine):
    repetitive_texts = [
        "b" + "a" * 30_000,
        "-" * 20_001,
        " " * 9000 + "x",
        "\n" * 9001,
        "ha" * 7000,
        "1" + "000" * 5000,
    ]
    _assert_exact_counts(machine, repetitive_texts, 250)


def test_running_counts_match_sequential_prefix_counts(machine):
    text = make_text(300, seed=3)
    per_char, per_chunk = (
        running_counts(machine, pa.array([text]), size).to_pylist()[0]
        for size in (1, 100)
    )
    assert (
        per_char == sorted(per_char)
        and per_chunk[:-1] == per_char[99::100][: len(per_chunk) - 1]
    )


def test_transition_table_resets_when_full(machine, monkeypatch):
    monkeypatch.setattr("pictrawl.llm.token_counts.MAX_TRANSITIONS", 10)
    for texts in (make_tokenizer_edge_cases(50), ["so short"]):
        _assert_exact_counts(machine, texts, 4)
    assert machine.n_transitions < 30


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError):
        compile_rules(
            read_tokenizer(
                os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
            )
        )


def _compute_expected_counts(rows: list[tuple]) -> list[tuple]:
    return [
        (doc_id, len((text or "").encode()), len(encode_text(text)))
        for doc_id, text, _ in rows
    ]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_counts_tokens_for_every_row_without_shuffle(spark, rows):
    counts_df = count_tokens(make_df(spark, rows))
    assert Counter(values(counts_df, "doc_id", "n_bytes", "n_tokens")) == Counter(
        _compute_expected_counts(rows)
    )
    assert not steps(counts_df, "Exchange")


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    invalid_utf8_df = spark.sql("select 1 as doc_id, cast(x'61ff62' as string) as text")
    assert values(count_tokens(invalid_utf8_df), "n_tokens") == [
        len(encode_text("a\ufffdb"))
    ]


def test_counts_match_reference_tokenizer_on_sample_corpus(spark, sample):
    assert values(token_counts(spark, sample)) == sorted(
        (*row, row[2] > 1024) for row in _compute_expected_counts(read_rows(sample))
    )
