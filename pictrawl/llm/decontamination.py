"""Detect n-gram overlap between documents and benchmark questions and answers.

All word windows of the benchmark items are compiled into one Aho-Corasick automaton over the benchmark vocabulary.
Each text is normalised to words and scanned once, and its hits are mapped back to character offsets in the original.
No text is shuffled unless the benchmark is too large for one automaton. In that case, the additional automata scan
only the texts that pass a prefilter built from their windows, and only texts with a hit are shuffled.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import batched, chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pictrawl.llm.arrays import (
    Words,
    get_bytes_and_offsets,
    cache_per_worker,
    make_sliced_udf,
)
from pictrawl.llm.corpus import document_key, stage_to_parquet, whole_text
from pictrawl.llm.sieve import build_window_prefilter
from pictrawl.operators.joins import sparse_lookup_join
from pictrawl.operators.ordered import OrderedGroups
from pictrawl.workspace import materialize

WINDOW_WORDS = 10
# An automaton built from this much benchmark text uses about 300 MB in each Python worker.
MAX_AUTOMATON_BYTES = 2 * 1024 * 1024
# The prefilter for this many automata uses about 90 MB for prose, and 256 MB if every word is a single letter.
AUTOMATA_PER_PREFILTER = 32

_SPAN_FIELDS = ("start", "end", "first_word", "end_word")
_OVERLAP_SCHEMA = (
    f"struct<n_words: bigint, spans: array<struct<{', '.join(f'{name}: int' for name in _SPAN_FIELDS)}>>, "
    "item_ids: array<string>>"
)
_SPANS_ARROW_TYPE = pa.list_(pa.struct([(name, pa.int32()) for name in _SPAN_FIELDS]))
# The automaton searches a state's transitions linearly, so each word is encoded as a few digits in a small base.
_DIGITS = 3


class BenchmarkAutomaton:
    """Matches every occurrence of ``window_size`` consecutive words of an item, or the whole item if it is shorter."""

    def __init__(
        self, item_ids: list[str | None], texts: list[str], window_size: int
    ) -> None:
        words = Words.of(pa.array(texts, pa.string()))
        self._vocabulary = pc.unique(words.column())
        # Each digit position has its own character range, so no match can start mid-word.
        # The last row encodes out-of-vocabulary words.
        base = int((len(self._vocabulary) + 1) ** (1 / _DIGITS)) + 1
        word_ids = np.arange(len(self._vocabulary) + 1)[:, None]
        positions = np.arange(_DIGITS)
        self._spellings = (
            1 + word_ids // base**positions % base + base * positions
        ).astype("<u4")

        encoded = self._spell(words)
        items_by_window = defaultdict(set)
        for item_id, item_start, item_end in zip(
            item_ids, words.offsets[:-1].tolist(), words.offsets[1:].tolist()
        ):
            length = min(window_size, item_end - item_start)
            for start in range(item_start, item_end - length + 1) if length else ():
                items_by_window[
                    encoded[start * _DIGITS : (start + length) * _DIGITS]
                ].add(item_id)
        self._items = [tuple(items - {None}) for items in items_by_window.values()]
        self._lengths = np.array(
            [len(key) // _DIGITS for key in items_by_window], np.int64
        )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for window_id, key in enumerate(items_by_window):
            self._automaton.add_word(key, window_id)
        self._automaton.make_automaton()

    def _spell(self, words: Words) -> str:
        word_ids = pc.index_in(words.column(), self._vocabulary).fill_null(
            len(self._vocabulary)
        )
        return (
            self._spellings.take(word_ids.to_numpy(), axis=0)
            .tobytes()
            .decode("utf-32-le")
        )

    def scan(self, texts: pa.Array, prior_overlap: pa.StructArray) -> pa.StructArray:
        """Compute each text's overlap with these items and merge it with ``prior_overlap`` from other shards."""
        words, (data, text_offsets) = Words.of(texts), get_bytes_and_offsets(texts)
        matches = self._automaton.iter(self._spell(words)) if self._items else ()
        end_positions, window_ids = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        ends = end_positions // _DIGITS + 1
        starts = ends - self._lengths[window_ids]
        rows = np.searchsorted(words.offsets, ends) - 1
        within_text_hits = np.flatnonzero(starts >= words.offsets[rows])

        spans = prior_overlap.field("spans").to_pylist()
        item_ids = prior_overlap.field("item_ids").to_pylist()
        hit_offsets = np.searchsorted(rows[within_text_hits], np.arange(len(texts) + 1))
        for row in np.flatnonzero(np.diff(hit_offsets) + list(map(len, spans))):
            hits = within_text_hits[hit_offsets[row] : hit_offsets[row + 1]]
            first_word = words.offsets[row]
            first_byte = text_offsets[row]
            prior_spans = np.array(
                [(span["first_word"], span["end_word"]) for span in spans[row]],
                np.int64,
            ).reshape(-1, 2)
            start, end = _merge_intervals(
                np.vstack(
                    [
                        np.column_stack([starts[hits], ends[hits]]),
                        prior_spans + first_word,
                    ]
                )
            )
            byte_bounds = (
                words.starts[start],
                words.starts[end - 1] + words.bounds[end] - words.bounds[end - 1],
            )
            char_starts = first_byte + np.flatnonzero(
                data[first_byte : text_offsets[row + 1]] & 0xC0 != 0x80
            )
            fields = (
                *np.searchsorted(char_starts, byte_bounds),
                start - first_word,
                end - first_word,
            )
            spans[row] = [
                dict(zip(_SPAN_FIELDS, span))
                for span in np.column_stack(fields).tolist()
            ]
            item_ids[row] = sorted(
                set(item_ids[row]).union(
                    *(self._items[i] for i in set(window_ids[hits].tolist()))
                )
            )
        columns = (
            np.diff(words.offsets),
            pa.array(spans, _SPANS_ARROW_TYPE),
            pa.array(item_ids, pa.list_(pa.string())),
        )
        return pa.StructArray.from_arrays(columns, ["n_words", "spans", "item_ids"])


def _merge_intervals(intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return the resulting starts and ends."""
    starts, ends = np.sort(intervals, axis=0).T
    has_gap = starts[1:] > ends[:-1]
    return starts[np.append(True, has_gap)], ends[np.append(has_gap, True)]


def _split_benchmark(
    benchmark: DataFrame, fields: Sequence[str], max_bytes: int
) -> list[DataFrame]:
    """Split the benchmark items into shards, each exceeding ``max_bytes`` by less than one item."""
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"),
        F.explode(F.array(*map(whole_text, fields))).alias("text"),
    ).filter("text != ''")
    item_bytes = F.octet_length("text") + F.zeroifnull(F.octet_length("item_id"))
    total_bytes = items.agg(F.zeroifnull(F.sum(item_bytes))).first()[0]
    if total_bytes <= max_bytes:
        return [items]
    with_offsets = materialize(
        OrderedGroups.of(items, [], ["item_id", "text"])
        .running_sum("end", item_bytes)
        .rows()
    )
    shard_id = F.floor((F.col("end") - 1) / max_bytes)
    return [
        with_offsets.filter(shard_id == i).drop("end")
        for i in range((total_bytes - 1) // max_bytes + 1)
    ]


def _make_scan_udf(
    items: DataFrame, window_size: int
) -> Callable[[Column, Column], Column]:
    table = items.toArrow().to_pydict()
    get_automaton = cache_per_worker(
        items.sparkSession,
        BenchmarkAutomaton,
        table["item_id"],
        table["text"],
        window_size,
    )
    return make_sliced_udf(
        lambda texts, prior_overlap: get_automaton().scan(texts, prior_overlap),
        _OVERLAP_SCHEMA,
    )


def _empty_overlap() -> Column:
    return F.struct(F.lit(0), F.array(), F.array()).cast(_OVERLAP_SCHEMA)


def _iter_prefiltered_hits(
    documents: DataFrame, shards: Sequence[DataFrame], window_size: int
) -> Iterator[DataFrame]:
    """For each benchmark shard, yield the ``identity`` key and overlap of the matching documents.

    Each shard runs as a separate job, so no worker holds two automata at once.
    """
    for shard_group in batched(shards, AUTOMATA_PER_PREFILTER):
        prefilter = build_window_prefilter(
            reduce(DataFrame.union, shard_group), window_size
        )
        candidates = stage_to_parquet(
            documents.select(document_key(), whole_text().alias("text")).filter(
                prefilter("text")
            ),
            "suspects",
        )
        for shard in shard_group:
            overlaps = candidates.select(
                "identity",
                F.inline(
                    F.array(
                        _make_scan_udf(shard, window_size)("text", _empty_overlap())
                    )
                ),
            )
            yield materialize(
                overlaps.filter(F.size("spans") > 0).dropDuplicates(["identity"])
            )


def _with_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str],
    window_size: int,
    max_bytes: int,
) -> DataFrame:
    """Return each input row as a ``document`` struct, along with its benchmark ``overlap``."""
    if window_size < 1:
        raise ValueError(f"a window must have at least 1 word, not {window_size}")
    *other_shards, last_shard = _split_benchmark(benchmark, fields, max_bytes)
    df = documents.select(F.struct("*").alias("document"), document_key())
    prior_overlap = _empty_overlap()
    if other_shards:
        agg_exprs = (F.flatten(F.collect_list(name)) for name in ("spans", "item_ids"))
        hits = reduce(
            DataFrame.union,
            _iter_prefiltered_hits(documents, other_shards, window_size),
        ).groupBy("identity")
        hits = materialize(
            hits.agg(
                F.struct(F.lit(0), *agg_exprs).cast(_OVERLAP_SCHEMA).alias("earlier")
            )
        )
        df = sparse_lookup_join(df, hits, ["identity"])
        prior_overlap = F.coalesce("earlier", prior_overlap)
    return df.select(
        "document",
        _make_scan_udf(last_shard, window_size)(
            whole_text("document.text"), prior_overlap
        ).alias("overlap"),
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_size: int = WINDOW_WORDS,
    max_automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words``, matched ``spans`` and matched ``item_ids`` (as strings).

    ``benchmark`` has an ``item_id`` and the text columns named in ``fields``, such as a question and an answer.
    Matching ignores ASCII case, punctuation and whitespace. A span is a maximal run of matched words, given as code
    point offsets in the original text (``start``, ``end``) and as word offsets (``first_word``, ``end_word``), with
    exclusive ends. A benchmark larger than ``max_automaton_bytes`` is sharded across several automata, which does not
    change the result.

    Each input row produces one output row, even with a null or duplicate id. Null and empty texts have no words, texts
    are never truncated, and other columns are ignored. Rows with the same ``item_id`` form one item. An item with a
    null id produces spans but is omitted from ``item_ids``. An item with no words, or an empty benchmark, matches
    nothing.
    """
    df = _with_overlap(
        documents.select("doc_id", "text"),
        benchmark,
        fields,
        window_size,
        max_automaton_bytes,
    )
    return df.select("document.doc_id", "overlap.*")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_size: int = WINDOW_WORDS,
    max_automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Drop documents in which ``find_contamination`` finds a match, preserving all input columns."""
    df = _with_overlap(documents, benchmark, fields, window_size, max_automaton_bytes)
    return df.filter(F.size("overlap.spans") == 0).select("document.*")
