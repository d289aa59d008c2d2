"""Exact token counts without materializing tokens, by running the tokenizer as a counting transducer.

Each text is split into fixed-length chunks regardless of token boundaries. A chunk's state map gives the exit state
and token count for each state in which it may be entered. The maps of thousands of chunks are computed in parallel,
and since map composition is associative, a parallel prefix scan combines them in a logarithmic number of steps
(Mytkowicz, Musuvathi and Schulte, "Data-Parallel Finite-State Machines", 2014). No text is shuffled.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pictrawl.llm.arrays import (
    to_code_points,
    distinct,
    to_list_column,
    lengths_to_offsets,
    offsets_to_parent_indices,
    cache_per_worker,
    concat_ranges,
    make_sliced_udf,
)
from pictrawl.llm.corpus import read_tokenizer, whole_text
from pictrawl.llm.transducer import END, START, CountingTransducer, compile_rules

CHUNK_CHARS = 256
# A worker resets its transition table once it exceeds this many entries (about 200 MB).
MAX_TRANSITIONS = 1_000_000

_LOOKBACK_CHARS = 16
_LANES = 1 << 14
_SLICE_BYTES = 3 * 1024 * 1024
_STATE_BITS = 32
_STATE_MASK = (1 << _STATE_BITS) - 1


def _run_state_machine(
    transducer: CountingTransducer,
    symbols: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    entry_states: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run all segments of ``symbols`` in lockstep from their entry states, returning exit states and token counts."""
    exit_states = entry_states.copy()
    counts = np.zeros(len(entry_states), np.int64)
    longest_first = np.argsort(-lengths, kind="stable")
    for lanes in np.array_split(longest_first, len(entry_states) // _LANES + 1):
        lane_starts = starts[lanes]
        lane_states = entry_states[lanes]
        lane_counts = np.zeros(len(lanes), np.int64)
        for step, n_active in enumerate(
            np.searchsorted(-lengths[lanes], -np.arange(lengths[lanes].max(initial=0)))
        ):
            lane_states[:n_active], n_tokens = transducer.advance(
                lane_states[:n_active], symbols[step:].take(lane_starts[:n_active])
            )
            lane_counts[:n_active] += n_tokens
        exit_states[lanes], counts[lanes] = lane_states, lane_counts
    return exit_states, counts


def _build_state_maps(
    transducer: CountingTransducer,
    symbols: np.ndarray,
    chunk_bounds: np.ndarray,
    text_chunk_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the chunks' state maps as sorted (chunk, entry state) keys, with each key's exit state and token count.

    Each map covers the entry state predicted from the preceding characters, plus every exit state of the previous
    chunk's map. The state resets at each word boundary, so a chunk rarely has more than one entry state.
    """
    starts = chunk_bounds[:-1]
    lengths = np.diff(chunk_bounds)
    text_indices = offsets_to_parent_indices(text_chunk_offsets)
    lookback = np.minimum(
        starts - starts[text_chunk_offsets[text_indices]], _LOOKBACK_CHARS
    )
    predicted_states, _ = _run_state_machine(
        transducer, symbols, starts - lookback, lookback, np.full(len(starts), START)
    )
    pending_keys = np.arange(len(starts)) << _STATE_BITS | predicted_states
    state_maps = np.empty((3, 0), np.int64)
    for iteration in count():
        chunks = pending_keys >> _STATE_BITS
        exit_states, counts = _run_state_machine(
            transducer,
            symbols,
            starts[chunks],
            lengths[chunks],
            pending_keys & _STATE_MASK,
        )
        state_maps = np.hstack([state_maps, [pending_keys, exit_states, counts]])
        # A state can persist through a very long word, so speculate on exponentially more of the following chunks.
        n_following = np.minimum(
            text_chunk_offsets[text_indices[chunks] + 1] - chunks - 1,
            1 << min(2 * iteration, _STATE_BITS),
        )
        required_keys = (chunks + 1) << _STATE_BITS | exit_states
        missing = np.flatnonzero(
            (n_following > 0) & ~np.isin(required_keys, state_maps[0])
        )
        if not len(missing):
            return tuple(state_maps[:, np.argsort(state_maps[0])])
        _, first_indices = np.unique(
            text_indices[chunks[missing]] << _STATE_BITS | exit_states[missing],
            return_index=True,
        )
        first_indices = missing[first_indices][
            : max(
                1,
                np.searchsorted(
                    np.cumsum(n_following[missing[first_indices]]), len(starts)
                ),
            )
        ]
        speculative_keys = concat_ranges(
            chunks[first_indices] + 1, n_following[first_indices]
        ) << _STATE_BITS | exit_states[first_indices].repeat(n_following[first_indices])
        pending_keys = distinct(
            np.append(
                required_keys[missing],
                speculative_keys[~np.isin(speculative_keys, state_maps[0])],
            )
        )


def _prefix_scan_counts(
    keys: np.ndarray,
    exit_states: np.ndarray,
    counts: np.ndarray,
    text_chunk_offsets: np.ndarray,
) -> np.ndarray:
    """Return the cumulative token count within each text at the end of each chunk.

    Each step composes every state map with its successor (pointer jumping), doubling the range it covers, and
    extends the known prefix counts by that distance.
    """
    chunks, sentinel = keys >> _STATE_BITS, len(keys)
    successors = np.searchsorted(keys, (chunks + 1) << _STATE_BITS | exit_states)
    successors = np.append(
        np.where(np.isin(chunks + 1, text_chunk_offsets), sentinel, successors),
        sentinel,
    )
    range_counts = np.append(counts, 0)
    visited = np.searchsorted(keys, text_chunk_offsets[:-1] << _STATE_BITS | START)
    prefix_counts = np.zeros(len(visited), np.int64)
    while (has_successor := successors[visited] != sentinel).any():
        prefix_counts = np.append(
            prefix_counts, (prefix_counts + range_counts[visited])[has_successor]
        )
        visited = np.append(visited, successors[visited][has_successor])
        range_counts = range_counts + range_counts[successors]
        successors = successors[successors]
    return (prefix_counts + counts[visited])[np.argsort(visited)]


def running_counts(
    transducer: CountingTransducer, texts: pa.Array, chunk_chars: int
) -> pa.ListArray:
    """Return each text's cumulative token count at the end of each chunk. The last value is the text's total."""
    if transducer.n_transitions > MAX_TRANSITIONS:
        transducer.forget()
    code_points, offsets = to_code_points(texts)
    symbols = np.insert(code_points, offsets[1:], END)
    offsets = offsets + np.arange(len(offsets))
    text_chunk_offsets = lengths_to_offsets(-(-np.diff(offsets) // chunk_chars))
    starts = (offsets - text_chunk_offsets * chunk_chars)[
        offsets_to_parent_indices(text_chunk_offsets)
    ] + np.arange(text_chunk_offsets[-1]) * chunk_chars
    state_maps = _build_state_maps(
        transducer, symbols, np.append(starts, len(symbols)), text_chunk_offsets
    )
    return to_list_column(
        _prefix_scan_counts(*state_maps, text_chunk_offsets), text_chunk_offsets
    )


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_bytes`` in UTF-8, ``n_tokens``, and the ``running_tokens`` array.

    ``n_tokens`` matches the ``tokenizers`` library without special tokens, truncation or padding; an added token that
    appears literally in a text counts as one. ``running_tokens`` is the cumulative count of complete tokens after every
    ``chunk_chars`` characters, which shows where a text exceeds a limit. The tokenizer must be byte-level BPE.

    Each input row produces one output row, even with a null or duplicate id. Null and empty texts have zero bytes and
    zero tokens, texts are never truncated, and other columns are ignored.
    """
    if chunk_chars < 1:
        raise ValueError(f"a chunk must have at least 1 character, not {chunk_chars}")
    get_transducer = cache_per_worker(
        documents.sparkSession,
        CountingTransducer,
        *compile_rules(read_tokenizer(tokenizer_path)),
    )
    counts_udf = make_sliced_udf(
        lambda texts: running_counts(get_transducer(), texts, chunk_chars),
        "array<bigint>",
        _SLICE_BYTES,
    )
    return documents.select("doc_id", whole_text().alias("text")).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.element_at(counts_udf("text"), -1).alias("n_tokens"),
        counts_udf("text").alias("running_tokens"),
    )
