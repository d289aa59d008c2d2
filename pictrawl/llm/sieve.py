"""A compact prefilter for texts that may contain an n-gram from a benchmark item. It has no false negatives.

The prefilter uses eight bytes per n-gram, compared with about a thousand for an automaton. A single pass over the
corpus can therefore select the few candidate texts for dozens of automata, which then scan only those candidates.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from pictrawl.llm.arrays import (
    ODD_MULTIPLIER,
    Words,
    distinct,
    concat_ranges,
    make_sliced_udf,
    iter_slices,
)


def _iter_ngram_hashes(
    words: Words, window_size: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram length up to ``window_size`` with the hashes of the n-grams starting at each word."""
    ngram_hashes = word_hashes = words.hashes()
    for length in range(1, window_size + 1):
        yield length, ngram_hashes
        ngram_hashes = (
            ngram_hashes[:-1] * np.uint64(ODD_MULTIPLIER) + word_hashes[length:]
        )


def _window_hashes(items: DataFrame, window_size: int) -> dict[int, np.ndarray]:
    """Return the items' sorted n-gram hashes, keyed by length. An item shorter than ``window_size`` is one n-gram."""

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            batch["text"][rows]
            for batch in batches
            for rows in iter_slices(batch["text"])
        ):
            words = Words.of(texts)
            starts = words.offsets[:-1]
            word_counts = np.diff(words.offsets)
            for length, ngram_hashes in _iter_ngram_hashes(words, window_size):
                matches_length = np.minimum(word_counts, window_size) == length
                hashes = ngram_hashes[
                    concat_ranges(
                        starts[matches_length], word_counts[matches_length] - length + 1
                    )
                ].view(np.int64)
                yield pa.record_batch(
                    {"length": np.full(len(hashes), length, np.int32), "hash": hashes}
                )

    table = (
        items.select("text")
        .mapInArrow(hash_windows, "length int, hash bigint")
        .distinct()
        .toArrow()
    )
    lengths = table["length"].to_numpy()
    hashes = table["hash"].to_numpy().view(np.uint64)
    return {
        length: np.sort(hashes[lengths == length])
        for length in distinct(lengths).tolist()
    }


def build_window_prefilter(
    items: DataFrame, window_size: int
) -> Callable[[Column], Column]:
    """Build a predicate on non-null texts that accepts any with ``window_size`` consecutive words of an item's ``text``.

    The hashes are broadcast. They use at most four bytes per byte of item text, so the caller must bound its size.
    """
    broadcast_hashes = items.sparkSession.sparkContext.broadcast(
        _window_hashes(items, window_size)
    )

    def may_match(texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        is_candidate = np.zeros(len(texts), bool)
        for length, ngram_hashes in _iter_ngram_hashes(words, window_size):
            if length in broadcast_hashes.value:
                item_hashes = broadcast_hashes.value[length]
                match_starts = np.flatnonzero(
                    item_hashes.take(
                        np.searchsorted(item_hashes, ngram_hashes), mode="clip"
                    )
                    == ngram_hashes
                )
                rows = np.searchsorted(words.offsets, match_starts, "right") - 1
                is_candidate[rows[match_starts + length <= words.offsets[rows + 1]]] = (
                    True
                )
        return pa.array(is_candidate)

    return make_sliced_udf(may_match, "boolean")
