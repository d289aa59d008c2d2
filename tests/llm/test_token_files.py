import os
from collections import Counter
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pictrawl.llm.corpus import read_tokenizer
from pictrawl.llm.huffman import CanonicalCode, code_lengths
from pictrawl.llm.queries import token_stream
from pictrawl.llm.token_files import read_token_range, read_tokens, write_tokens
from pictrawl.llm.tokenizing import CachingTokenizer
from tests.llm import brute_force
from tests.llm.support import (
    make_tokenizer_edge_cases,
    make_df,
    make_edge_case_rows,
    make_text,
    read_rows,
)
from tests.support.compare import collect_records, values


@settings(deadline=None)
@given(st.lists(st.integers(1, 10_000), min_size=2, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    codes = (
        code
        for code in product(range(1, max_bits + 1), repeat=len(counts))
        if sum(0.5**n for n in code) <= 1
    )
    lengths = code_lengths(np.array(counts), max_bits)
    assert lengths.max() <= max_bits and (0.5**lengths).sum() == 1
    assert np.dot(lengths, counts) == min(np.dot(code, counts) for code in codes)


def test_rejects_too_many_symbols_for_max_bits():
    with pytest.raises(ValueError):
        code_lengths(np.ones(9, np.int64), 3)


def test_code_words_are_canonical():
    bits, _ = CanonicalCode.of(np.array([3, 1, 0, 3, 2], np.uint8)).encode(
        np.array([1, 4, 0, 3]), 4
    )
    assert f"{int.from_bytes(bits):016b}" == "0" "10" "110" "111" "0000000"


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 39), min_size=1, max_size=300),
    st.integers(1, 20),
    st.sampled_from([6, 13, 20]),
)
def test_blocks_decode_independently_from_checkpoints(symbols, block_size, max_bits):
    code = CanonicalCode.of(code_lengths(2 ** np.arange(40), max_bits))
    bits, checkpoints = code.encode(np.array(symbols), block_size)
    assert (
        code.decode(bits, checkpoints, block_size)[: len(symbols)].tolist() == symbols
    )
    last_block = symbols[(len(checkpoints) - 1) * block_size :]
    assert (
        code.decode(bits, checkpoints[-1:], block_size)[: len(last_block)].tolist()
        == last_block
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_tokenizer_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr("pictrawl.llm.tokenizing.MAX_CACHE_BYTES", 100_000)
    tokenizer_json = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))
    texts = make_tokenizer_edge_cases(3000)
    expected = [
        encoding.ids
        for encoding in Tokenizer.from_str(tokenizer_json).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    tokenizer = CachingTokenizer(tokenizer_json, "uint16")
    for _ in range(2):
        ids, offsets = tokenizer.encode(pa.array(texts))
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_edge_case_rows_round_trip_in_doc_id_order(spark, output):
    rows = [(i * 7 % 200, make_text(i, i)) for i in range(200)] + make_edge_case_rows()
    write_tokens(
        make_df(spark, rows),
        output,
        70_000,
        max_code_bits=9,
        block_ids=16,
        frame_ids=500,
        shard_ids=9000,
    )
    stored_rows = sorted(
        collect_records(read_tokens(spark, output)), key=lambda row: row["start"]
    )
    token_ids = [
        tuple(np.frombuffer(row["ids"], "<u4").tolist()) for row in stored_rows
    ]
    doc_ids = [row["doc_id"] for row in stored_rows]
    assert Counter(zip(doc_ids, token_ids)) == Counter(
        (row[0], (*brute_force.encode_text(row[1]), 70_000)) for row in rows
    )
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is not None, doc_id))
    assert [row["start"] + row["n_tokens"] for row in stored_rows] == list(
        accumulate(map(len, token_ids))
    )

    stream = [token_id for document in token_ids for token_id in document]
    for start, stop in [
        (0, 1),
        (37, 20_011),
        (len(stream) - 5, len(stream) + 5),
        (9, 9),
    ]:
        parts = values(read_token_range(spark, output, start, stop))
        assert [token_id for _, part in parts for token_id in part] == stream[
            start:stop
        ]


def test_write_overwrites_existing_stream(spark, output):
    write_tokens(make_df(spark, [(1, None), (2, "")]), output, end_id=2)
    assert values(read_tokens(spark, output), "doc_id", "start", "n_tokens") == [
        (1, 0, 1),
        (2, 1, 1),
    ]
    write_tokens(make_df(spark, []), output, end_id=2)
    assert read_tokens(spark, output).count() == 0


def test_token_stream_matches_brute_force_on_sample_corpus(spark, sample):
    assert values(token_stream(spark, sample)) == brute_force.build_token_stream(
        read_rows(sample)
    )
