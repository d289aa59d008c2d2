"""Joins for skewed data, such as one key holding a third of all rows, and for rows too large to shuffle."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pictrawl.workspace import materialize

MAX_BROADCAST_ROWS = 500_000
MAX_FILTER_BYTES_SETTING = "spark.pictrawl.maxFilterBytes"
DEFAULT_MAX_FILTER_BYTES = 256 * 1024 * 1024

_FILTER_BYTES_PER_KEY = 4
_MIN_FILTER_BYTES = 1 << 16
_WORDS_PER_PAGE = 16


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with one row per key.

    Adaptive query execution splits a skewed partition only if the join does not share its partitioning with an
    upstream or downstream aggregation. An extra join key that no other step uses guarantees this.
    """
    key_hash = F.xxhash64(*keys)
    left, right = (side.withColumn("_key_hash", key_hash) for side in (df, lookup_df))
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow DataFrame and add a broadcast hint if it is small, to avoid shuffling the other join side."""
    df = materialize(df)
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def _build_bloom_filter(
    keys_df: DataFrame, key: Column, n_keys: int | None
) -> tuple[DataFrame, Column]:
    """Build a Bloom filter from ``keys_df``, returning a broadcast table and the join condition that probes it.

    The filter uses four bytes per key, for a false positive rate below 0.1%, up to the size limit set by
    ``MAX_FILTER_BYTES_SETTING``. At the default limit, a filter of a billion keys still rejects 60% of non-matching
    rows. Words are grouped into pages, which keeps the broadcast under twice the filter size.
    """
    n_keys = keys_df.count() if n_keys is None else n_keys
    max_bytes = int(
        keys_df.sparkSession.conf.get(
            MAX_FILTER_BYTES_SETTING, str(DEFAULT_MAX_FILTER_BYTES)
        )
    )
    n_bytes = min(max(n_keys * _FILTER_BYTES_PER_KEY, _MIN_FILTER_BYTES), max_bytes)
    key_hash = F.xxhash64(key)
    n_probes = min(max(4 * n_bytes // (n_keys + 1), 1), 4)
    page_index = F.shiftrightunsigned(key_hash, 28) % (
        n_bytes // (8 * _WORDS_PER_PAGE) + 1
    )
    word_index = F.shiftright(key_hash, 24).bitwiseAND(_WORDS_PER_PAGE - 1).cast("int")
    bit_offsets = (
        F.shiftright(key_hash, 6 * probe).bitwiseAND(63).cast("int")
        for probe in range(n_probes)
    )
    probe_masks = (
        F.call_function("shiftleft", F.expr("1L"), offset) for offset in bit_offsets
    )
    bitmask = reduce(lambda acc, mask: acc.bitwiseOR(mask), probe_masks)

    words_sql = ", ".join(
        f"bit_or(if(word = {index}, bits, 0))" for index in range(_WORDS_PER_PAGE)
    )
    key_bits = keys_df.filter(key.isNotNull()).select(
        page_index.alias("_page"), word_index.alias("word"), bitmask.alias("bits")
    )
    pages = key_bits.groupBy("_page").agg(F.expr(f"array({words_sql})").alias("_words"))
    return F.broadcast(pages), (page_index == F.col("_page")) & (
        F.get("_words", word_index).bitwiseAND(bitmask) == bitmask
    )


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, key: Column, n_keys: int | None = None
) -> DataFrame:
    """Return the rows whose ``key`` occurs in ``keys_df``, plus a few false positives, without shuffling ``df``.

    Use it to prefilter pages or images before an exact join. ``keys_df`` is counted unless ``n_keys`` is given.
    """
    return df.join(*_build_bloom_filter(keys_df, key, n_keys), "left_semi")


def sparse_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a left ``lookup_join`` optimized for few matches. Rows rejected by a Bloom filter bypass the shuffle.

    Both sides are read more than once.
    """
    key_hash = F.xxhash64(*keys)
    bloom_filter = _build_bloom_filter(
        lookup_df.select(key_hash.alias("_hash")), F.col("_hash"), None
    )
    # The optimizer cannot inline a generator's output, so the keys are hashed once rather than in every probe.
    hashed = df.withColumn("_hash", F.explode(F.array(key_hash)))
    candidates, unmatched = (
        hashed.join(*bloom_filter, how).drop("_hash")
        for how in ("left_semi", "left_anti")
    )
    return lookup_join(candidates, lookup_df, keys, "left").unionByName(
        unmatched, allowMissingColumns=True
    )
