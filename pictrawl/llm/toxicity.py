"""Score toxicity with a linear classifier on character n-grams scaled by their naive Bayes log-count ratios.

Follows Wang and Manning, "Baselines and Bigrams" (2012), with a logistic loss so that the score is a probability.
Character n-grams need no word list, are language-agnostic, and are robust to inflection and misspellings. Each text
is scored independently.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pictrawl.llm.arrays import (
    to_code_points,
    offsets_to_parent_indices,
    run_start_mask,
    make_sliced_udf,
    iter_slices,
)
from pictrawl.llm.corpus import bounded_sample, whole_text
from pictrawl.llm.counted import Counted
from pictrawl.llm.linear import SparseRows, fit_logistic
from pictrawl.workspace import materialize

NGRAM_SIZES = (3, 4, 5)
MAX_NGRAM_SIZE = 12
HASH_BITS = 22
MAX_EXAMPLES = 200_000
MAX_FEATURES = 4096
# Limit the feature count on small training sets to avoid overfitting.
FEATURES_PER_EXAMPLE = 6
# Counts are scaled down beyond roughly this text length, since a long text can contain any n-gram by chance.
PIVOT_CHARS = 1000
THRESHOLD = 0.5

_N_HASH_BUCKETS = 1 << HASH_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SLICE_BYTES = 1 << 18
# N-grams are extracted in chunks of this many characters to limit the memory overhead of very long texts.
_CHUNK_CHARS = 1 << 19
# Fixed-point scale: counts are summed as integers so that the result does not depend on summation order.
_COUNT_UNITS = 1024
_IS_SPACE = np.array(
    [
        code_point <= ord(" ") or chr(code_point) in '.,;:!?"()'
        for code_point in range(129)
    ]
)

# Sorted keys (row index in the high bits, hash bucket in the low bits) and the count of each.
_NgramCounts = tuple[np.ndarray, np.ndarray]


def _extend_hashes(hashes: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> 15) ^ code_points) * _HASH_MULTIPLIER


def _hash_ngrams(
    code_points: np.ndarray, rows: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per size, the row and hash bucket of every n-gram starting in a chunk. Punctuation counts as a space.

    ``code_points`` holds the chunk plus ``MAX_NGRAM_SIZE`` characters of lookahead. Short n-grams are extracted at
    every position. Longer ones start at the space before a word and extend at most to the space after it, which
    distinguishes an insult from a harmless word that contains it.
    """
    is_space = _IS_SPACE.take(code_points, mode="clip")
    code_points = np.where(is_space, ord(" "), code_points)
    hashes = code_points[:_CHUNK_CHARS] * _HASH_MULTIPLIER
    for size in range(2, max(NGRAM_SIZES) + 1):
        last_chars = slice(size - 1, size - 1 + _CHUNK_CHARS)
        hashes = _extend_hashes(
            hashes[: len(code_points[last_chars])], code_points[last_chars]
        )
        if size in NGRAM_SIZES:
            in_same_row = rows[: len(hashes)] == rows[last_chars]
            yield rows[last_chars][in_same_row], hashes[in_same_row] >> (32 - HASH_BITS)
    spaces = np.append(np.flatnonzero(is_space), len(code_points) - 1)
    is_long = (np.diff(spaces) >= max(NGRAM_SIZES)) & (spaces[:-1] < _CHUNK_CHARS)
    starts = spaces[:-1][is_long]
    ends = spaces[1:][is_long]
    hashes = hashes[starts]
    for size in range(max(NGRAM_SIZES) + 1, MAX_NGRAM_SIZE + 1):
        hashes = _extend_hashes(hashes, code_points[starts + size - 1])
        yield rows[starts], hashes >> (32 - HASH_BITS)
        is_long = ends - starts >= size
        starts = starts[is_long]
        ends = ends[is_long]
        hashes = hashes[is_long]


def _count_ngrams_by_chunk(
    texts: pa.Array, bucket_mask: np.ndarray | None
) -> Iterator[_NgramCounts]:
    """Lowercase the texts, pad them with spaces and yield the n-gram counts of each chunk."""
    space = pa.scalar(" ", texts.type)
    separator = pa.scalar("", texts.type)
    code_points, offsets = to_code_points(
        pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, separator)
    )
    for start in range(0, len(code_points), _CHUNK_CHARS):
        end = start + _CHUNK_CHARS + MAX_NGRAM_SIZE
        key_arrays = []
        for rows, buckets in _hash_ngrams(
            code_points[start:end], offsets_to_parent_indices(offsets.clip(start, end))
        ):
            selected = (
                slice(None)
                if bucket_mask is None
                else np.flatnonzero(bucket_mask.take(buckets))
            )
            key_arrays.append(rows[selected] << HASH_BITS | buckets[selected])
        sorted_keys = np.sort(np.concatenate(key_arrays))
        run_starts = np.flatnonzero(run_start_mask(sorted_keys))
        yield sorted_keys[run_starts], np.diff(run_starts, append=len(sorted_keys))


def _added(one: _NgramCounts, other: _NgramCounts) -> _NgramCounts:
    keys, counts = map(np.concatenate, zip(one, other))
    order = np.argsort(keys, kind="stable")
    run_starts = np.flatnonzero(run_start_mask(keys[order]))
    return keys[order[run_starts]], np.add.reduceat(counts[order], run_starts)


def _compute_term_frequencies(
    texts: pa.Array, bucket_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return rows, buckets and length-normalized sublinear term frequencies, filtered by ``bucket_mask`` if given."""
    keys, counts = reduce(_added, _count_ngrams_by_chunk(texts, bucket_mask))
    rows = keys >> HASH_BITS
    buckets = keys & (_N_HASH_BUCKETS - 1)
    length_norms = (1 + pc.utf8_length(texts).to_numpy() / PIVOT_CHARS) ** -0.5
    return rows, buckets, (1 + np.log(counts, dtype=np.float32)) * length_norms[rows]


@dataclass(frozen=True)
class NgramFeatures:
    """The sorted hash buckets (``cells``) selected as features, and their log-count ``ratios``."""

    cells: np.ndarray
    ratios: np.ndarray

    def of(self, texts: pa.Array) -> SparseRows:
        """Vectorize ``texts``. Each feature is an n-gram's term frequency times its log-count ratio."""
        is_feature = np.zeros(_N_HASH_BUCKETS, bool)
        bucket_to_column = np.empty(_N_HASH_BUCKETS, np.int32)
        is_feature[self.cells], bucket_to_column[self.cells] = True, np.arange(
            len(self.cells)
        )
        rows, buckets, term_freqs = _compute_term_frequencies(texts, is_feature)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        columns = bucket_to_column[buckets]
        return SparseRows(
            offsets, columns, term_freqs * self.ratios[columns], len(self.cells)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. Its size depends only on the number of features."""

    features: NgramFeatures
    weights: np.ndarray
    intercept: float

    def score(self, text: Column) -> Column:
        """Return the probability that a non-null ``text`` is toxic."""

        def predict_toxicity(texts: pa.Array) -> pa.Array:
            logits = self.features.of(texts).times(self.weights)[:, 0] + self.intercept
            return pa.array(np.exp(-np.logaddexp(0, -logits)))

        return make_sliced_udf(predict_toxicity, "double", _SLICE_BYTES)(text)


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``text`` and ``label`` for a bounded sample of ids, which is broadcast to avoid shuffling the texts."""
    valid_labels = labels.filter("doc_id is not null and toxic is not null")
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max((F.col("toxic").cast("int") != 0).cast("int")).alias("label")
    )
    sample = materialize(bounded_sample(valid_labels, ["doc_id"], max_examples))
    return (
        documents.select("doc_id", whole_text().alias("text"))
        .join(F.broadcast(sample), "doc_id")
        .drop("doc_id")
    )


def _sum_counts_by_class(examples: DataFrame) -> DataFrame:
    """Sum the term frequencies of each hash bucket (``cell``) separately for ``clean`` and ``toxic`` examples."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(2 * _N_HASH_BUCKETS, np.int64)
        for batch in batches:
            for row_slice in iter_slices(batch["text"], _SLICE_BYTES):
                rows, buckets, term_freqs = _compute_term_frequencies(
                    batch["text"][row_slice]
                )
                labels = batch["label"][row_slice].to_numpy()
                np.add.at(
                    sums,
                    2 * buckets + labels[rows],
                    np.ceil(term_freqs * _COUNT_UNITS).astype(np.int64),
                )
        buckets = np.flatnonzero(np.logical_or(sums[::2], sums[1::2]))
        yield pa.record_batch(
            {
                "cell": buckets,
                "clean": sums[2 * buckets],
                "toxic": sums[2 * buckets + 1],
            }
        )

    partial_counts = examples.mapInArrow(
        count_ngrams, "cell bigint, clean bigint, toxic bigint"
    )
    return partial_counts.groupBy("cell").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )


def _select_top_features(examples: DataFrame, n_features: int) -> NgramFeatures:
    """Select the n-grams whose smoothed relative frequencies diverge most between toxic and clean examples."""
    counts = Counted.of(_sum_counts_by_class(examples)).rows
    smoothed_toxic = F.col("toxic") + _COUNT_UNITS
    smoothed_clean = F.col("clean") + _COUNT_UNITS
    totals = counts.agg(
        *(F.zeroifnull(F.sum(name)) + _COUNT_UNITS for name in ("toxic", "clean"))
    ).first()
    toxic_freq = smoothed_toxic / totals[0]
    clean_freq = smoothed_clean / totals[1]
    log_ratio = F.log(toxic_freq / clean_freq)
    top_features = counts.orderBy(
        ((toxic_freq - clean_freq) * log_ratio).desc(), "cell"
    ).limit(n_features)
    table = (
        top_features.select("cell", log_ratio.alias("ratio")).toArrow().sort_by("cell")
    )
    return NgramFeatures(table["cell"].to_numpy(), table["ratio"].to_numpy())


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
    penalty: float = 1e-4,
) -> ToxicityModel:
    """Train a classifier on the documents that ``labels`` marks as ``toxic`` (1) or clean (0).

    Training uses at most ``max_examples`` labelled ids, sampled by hash, and does not truncate their texts.

    Labels with a null id or value, or with no matching document, are ignored. An id with conflicting labels counts
    as toxic, and every document row with a labelled id is an example. If either class has no examples, or there are
    no n-grams, the model predicts the constant ``n_toxic / (n_toxic + n_clean + 1)``.
    """
    examples = _sample_examples(documents, labels, max_examples)
    n_clean, n_toxic = examples.agg(
        F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)
    ).first()
    features = NgramFeatures(np.zeros(0, np.int64), np.zeros(0))
    if n_clean and n_toxic:
        features = _select_top_features(
            examples, min(max_features, FEATURES_PER_EXAMPLE * min(n_clean, n_toxic))
        )
    if not len(features.cells):
        return ToxicityModel(
            features,
            np.zeros((1, 0)),
            np.log(n_toxic / (n_clean + 1)) if n_toxic else -np.inf,
        )
    weights, (intercept,) = fit_logistic(
        examples, features.of, "binomial", penalty, steps=40
    )
    return ToxicityModel(features, weights, intercept)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a toxicity ``score`` from 0 to 1 for each document.

    Every input row produces one output row, even with a null or duplicate id. Null and empty texts are scored as
    having no features, texts are never truncated, and other columns are ignored.
    """
    return documents.select("doc_id", model.score(whole_text()).alias("score"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that ``score_toxicity`` scores below ``threshold``, preserving all columns."""
    return documents.filter(model.score(whole_text()) < threshold)
