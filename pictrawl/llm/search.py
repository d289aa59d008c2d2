"""Exact top-k search by integer inner product, with block-max pruning (Mallia, Suel and Tonellotto, 2024).

The index splits the id range into blocks. Each dimension yields two terms, one positive and one negative, and each
block stores the maximum of every term alongside a forward index of its vectors. Multiplying a query's weights by
those maxima gives an upper bound on every score in the block. A query visits blocks in descending order of bound and
stops at the first bound below its k-th best score. The more similar adjacent vectors are, the earlier it terminates.

Neither side is broadcast: index shards are cogrouped with query batches, both of bounded size, and each shard-batch
pair emits only its top k hits per query.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pictrawl.llm.arrays import to_list_column
from pictrawl.session import shuffle_partitions
from pictrawl.workspace import materialize

BLOCK_SIZE = 32
SHARD_SIZE = 1 << 14
BATCH_SIZE = 1 << 13

_INDEX_SCHEMA = (
    "shard int, ids array<bigint>, maxima array<bigint>, forward array<array<bigint>>"
)
_HITS_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_id", "vec_id", "score")]
)
_INT64_INFO = np.iinfo(np.int64)
_QUERY_CHUNK_SIZE = 256


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each ``embedding`` with ``floor(scale * x)``, returning ``vec_id`` and the integer ``vector``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are deduplicated by id,
    keeping the greatest vector, and other columns are ignored. Components are clamped to the int64 range.
    """
    embedding = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        embedding, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    valid_embeddings = embeddings.filter(F.col("vec_id").isNotNull() & is_finite)
    vector = F.max(F.transform(embedding, lambda x: F.floor(x * scale)))
    return valid_embeddings.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        vector.alias("vector")
    )


def _to_padded_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to ``width``."""
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _max_vector_length(vectors: pa.ListArray) -> int:
    return pc.max(pc.list_value_length(vectors)).as_py()


def build_index(
    vectors: DataFrame, block_size: int = BLOCK_SIZE, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Index quantized ``vectors`` as one row per block: ``shard``, ``ids``, term ``maxima`` and ``forward`` index.

    The index is an ordinary table, so it can be saved and reused across searches.
    """

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _to_padded_matrix(
                batch["vector"], _max_vector_length(batch["vector"])
            )
            offsets = np.append(np.arange(0, len(matrix), block_size), len(matrix))
            # Use the bitwise complement for the negative term, since negating the minimum int64 overflows.
            maxima = np.maximum.reduceat(
                np.stack([matrix, ~matrix], axis=2), offsets[:-1]
            )
            yield pa.record_batch(
                {
                    "shard": np.full(
                        len(maxima), TaskContext.get().partitionId(), np.int32
                    ),
                    "ids": to_list_column(batch["vec_id"], offsets),
                    "maxima": to_list_column(
                        maxima.ravel(), np.arange(len(offsets)) * maxima[0].size
                    ),
                    "forward": to_list_column(batch["vector"], offsets),
                }
            )

    n_shards = max(
        vectors.count() // shard_size + 1,
        vectors.sparkSession.sparkContext.defaultParallelism,
    )
    sorted_vectors = (
        vectors.select("vec_id", "vector")
        .repartitionByRange(n_shards, "vec_id")
        .sortWithinPartitions("vec_id")
    )
    return materialize(sorted_vectors.mapInArrow(build_blocks, _INDEX_SCHEMA))


def _select_exact_dtype(queries: np.ndarray, vectors: np.ndarray) -> type:
    """Return the fastest dtype that represents every partial sum of an inner product exactly."""
    upper_bound = queries.shape[1] * np.prod(
        [
            np.abs(matrix, dtype=float).max(initial=0) + 1
            for matrix in (queries, vectors)
        ]
    )
    return (
        np.float32
        if upper_bound < 2**24
        else np.float64 if upper_bound < 2**53 else object
    )


def _to_int64_scores(sums: np.ndarray) -> np.ndarray:
    return (
        np.clip(sums, -_INT64_INFO.max, _INT64_INFO.max)
        if sums.dtype == object
        else sums
    ).astype(np.int64)


def search_shard(blocks: pa.Table, queries: pa.Table, k: int) -> tuple[pa.Table, int]:
    """Return each query's top ``k`` hits in ``blocks``, and the total number of blocks scored."""
    forward_index = blocks["forward"].combine_chunks()
    query_vectors = queries["vector"].combine_chunks()
    width = max(
        _max_vector_length(forward_index.flatten()), _max_vector_length(query_vectors)
    )
    block_sizes = pc.list_value_length(forward_index).to_numpy()
    index_matrix = _to_padded_matrix(forward_index.flatten(), width)
    query_matrix = _to_padded_matrix(query_vectors, width)
    dtype = _select_exact_dtype(query_matrix, index_matrix)
    valid_mask = np.arange(block_sizes.max()) < block_sizes[:, None]
    ids = _to_padded_matrix(blocks["ids"].combine_chunks(), block_sizes.max())
    vectors = np.zeros((*valid_mask.shape, width), dtype)
    vectors[valid_mask] = index_matrix.astype(dtype)
    maxima = _to_padded_matrix(blocks["maxima"].combine_chunks(), 2 * width)
    block_max = maxima[:, ::2].T.astype(dtype)
    block_min = (~maxima[:, 1::2]).T.astype(dtype)

    hits, n_scored = [], 0
    for start in range(0, len(queries), _QUERY_CHUNK_SIZE):
        query_chunk = query_matrix[start : start + _QUERY_CHUNK_SIZE].astype(dtype)
        query_ids = queries["vec_id"].to_numpy()[start : start + _QUERY_CHUNK_SIZE]
        upper_bounds = _to_int64_scores(
            np.maximum(query_chunk, 0) @ block_max
            + np.minimum(query_chunk, 0) @ block_min
        )
        best_scores = np.full((len(query_chunk), k), _INT64_INFO.min)
        best_ids = np.zeros((len(query_chunk), k), np.int64)
        active = np.arange(len(query_chunk))
        for next_blocks in np.argsort(-upper_bounds, axis=1, kind="stable").T:
            # A block that can only tie is still scored, since it may contain a smaller id.
            active = active[
                upper_bounds[active, next_blocks[active]] >= best_scores[active, -1]
            ]
            if not len(active):
                break
            block_indices = next_blocks[active]
            n_scored = n_scored + len(active)
            scores = _to_int64_scores(
                (vectors[block_indices] @ query_chunk[active, :, None])[:, :, 0]
            )
            scores[
                ~valid_mask[block_indices]
                | (ids[block_indices] == query_ids[active, None])
            ] = _INT64_INFO.min
            may_improve = scores.max(axis=1) >= best_scores[active, -1]
            rows = active[may_improve]
            all_scores = np.hstack([best_scores[rows], scores[may_improve]])
            all_ids = np.hstack([best_ids[rows], ids[block_indices[may_improve]]])
            top_indices = np.lexsort([all_ids, ~all_scores])[:, :k]
            best_scores[rows], best_ids[rows] = (
                np.take_along_axis(values, top_indices, 1)
                for values in (all_scores, all_ids)
            )
        is_hit = best_scores > _INT64_INFO.min
        hits.append(
            pa.table(
                [
                    query_ids[np.nonzero(is_hit)[0]],
                    best_ids[is_hit],
                    best_scores[is_hit],
                ],
                schema=_HITS_SCHEMA,
            )
        )
    return pa.concat_tables(hits), n_scored


def top_k(
    index: DataFrame, queries: DataFrame, k: int, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Return the top ``k`` inner products per quantized query: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    A query never matches the vector with its own id, and returns all others if there are fewer than ``k``. Ties are
    broken by the smaller id. Missing dimensions are treated as 0, and scores are clamped to the int64 range. The
    result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")

    def explode_range(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def search_cogroup(blocks: pa.Table, batch: pa.Table) -> pa.Table:
        return (
            search_shard(blocks, batch, k)[0]
            if len(blocks) and len(batch)
            else _HITS_SCHEMA.empty_table()
        )

    n_shards = index.agg(F.zeroifnull(F.max("shard"))).first()[0] + 1
    n_batches = queries.count() // batch_size + 1
    batch_id = F.pmod(F.xxhash64("vec_id"), F.lit(n_batches)).cast("int")
    replicated_dfs = (
        index.withColumn("batch", explode_range(n_batches)),
        queries.select(
            "vec_id",
            "vector",
            batch_id.alias("batch"),
            explode_range(n_shards).alias("shard"),
        ),
    )
    # An explicit partition count stops AQE from coalescing by data size, which is a poor proxy for the work here.
    n_partitions = shuffle_partitions(index.sparkSession)
    grouped_blocks, grouped_queries = (
        df.repartition(n_partitions, "shard", "batch").groupBy("shard", "batch")
        for df in replicated_dfs
    )
    hits = grouped_blocks.cogroup(grouped_queries).applyInArrow(
        search_cogroup, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
