"""Store a corpus as a single Huffman-coded stream of token ids, sorted by ``doc_id``.

The stream is partitioned into shards, one file each, and each shard into frames of whole documents. A frame holds its
documents' ids and lengths, the encoded bits, and a checkpoint for every block of token ids: the bit offset at which
the block starts. This allows parallel decoding of blocks and random access to any range of the stream.

Frames are stored as Parquet rows, so that Spark's commit protocol handles failed and retried tasks. The manifest is
written last and points to the frames directory, so an interrupted write leaves the previous stream readable. It
stores the Huffman code, as one code length per token id, and the offset of each shard in the stream.
"""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pictrawl.llm.arrays import (
    to_binary_column,
    get_bytes_and_offsets,
    to_list_column,
    lengths_to_offsets,
    cache_per_worker,
    make_sliced_udf,
    iter_slices,
)
from pictrawl.llm.corpus import read_tokenizer, stage_to_parquet, whole_text
from pictrawl.llm.huffman import CanonicalCode, code_lengths
from pictrawl.llm.tokenizing import CachingTokenizer
from pictrawl.sinks.tables import load_table, save_table

MAX_CODE_BITS = 18
IDS_PER_BLOCK = 256
IDS_PER_FRAME = 1 << 19
IDS_PER_SHARD = 1 << 25
# The manifest stores one offset per shard, so the shard count is capped and shards grow larger instead.
MAX_SHARDS = 1 << 20

_TOKENIZE_SLICE_BYTES = 8 * 1024 * 1024
# Encoded bits do not compress further. Frames are large rows, and a row group is the smallest unit a task can read.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
}
_FRAME_SCHEMA = (
    "shard int, position bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "checkpoints array<bigint>, bits binary"
)


def _tokenize_documents(
    documents: DataFrame, tokenizer_json: str, end_id: int, id_dtype: str
) -> DataFrame:
    get_tokenizer = cache_per_worker(
        documents.sparkSession, CachingTokenizer, tokenizer_json, id_dtype
    )

    def encode_texts(texts: pa.Array) -> pa.Array:
        ids, offsets = get_tokenizer().encode(texts)
        return to_binary_column(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )

    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(whole_text()).alias("text_hash"),
        F.monotonically_increasing_id().alias("row"),
        make_sliced_udf(encode_texts, "binary", _TOKENIZE_SLICE_BYTES)(
            whole_text()
        ).alias("ids"),
    )


def _count_token_ids(tokenized: DataFrame, n_symbols: int, id_dtype: str) -> np.ndarray:
    """Count the occurrences of each token id across the corpus."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_symbols, np.int64)
        for batch in batches:
            for row_slice in iter_slices(batch["ids"]):
                counts += np.bincount(
                    get_bytes_and_offsets(batch["ids"][row_slice])[0].view(id_dtype),
                    minlength=n_symbols,
                )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = tokenized.select("ids").mapInArrow(
        count_partition, "id bigint, n bigint"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_symbols, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _encode_frames(
    shards: DataFrame,
    bit_lengths: np.ndarray,
    id_dtype: str,
    block_ids: int,
    frame_ids: int,
) -> DataFrame:
    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, position = CanonicalCode.of(bit_lengths), 0
        for batch in batches:
            for row_slice in iter_slices(
                batch["ids"], frame_ids * np.dtype(id_dtype).itemsize
            ):
                data, offsets = get_bytes_and_offsets(batch["ids"][row_slice])
                ids = data.view(id_dtype)
                bits, checkpoints = code.encode(ids, block_ids)
                yield pa.record_batch(
                    {
                        "shard": pa.array(
                            [TaskContext.get().partitionId()], pa.int32()
                        ),
                        "position": [position],
                        "n_ids": [len(ids)],
                        "doc_ids": to_list_column(
                            batch["doc_id"][row_slice], np.array([0, len(offsets) - 1])
                        ),
                        "lengths": [np.diff(offsets) // ids.itemsize],
                        "checkpoints": [checkpoints],
                        "bits": [bits],
                    }
                )
                position += len(ids)

    return shards.select("doc_id", "ids").mapInArrow(encode_shard, _FRAME_SCHEMA)


def write_tokens(
    documents: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    max_code_bits: int = MAX_CODE_BITS,
    block_ids: int = IDS_PER_BLOCK,
    frame_ids: int = IDS_PER_FRAME,
    shard_ids: int = IDS_PER_SHARD,
) -> None:
    """Tokenize each text without truncation, append ``end_id`` to it, and write the token stream to ``path``.

    Uses the optimal Huffman code for the corpus-wide token counts, with codewords limited to ``max_code_bits``.

    Every input row is written, including duplicates. Null ``doc_id`` values sort first, and ties are broken by a hash
    of the text. A null or empty text is encoded as just ``end_id``, a text longer than a frame gets its own frame,
    empty input produces an empty stream, and other columns are ignored.
    """
    if end_id < 0:
        raise ValueError(f"the end id cannot be negative: {end_id}")
    spark = documents.sparkSession
    tokenizer_json = read_tokenizer(tokenizer_path)
    n_symbols = 1 + max(
        end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
    )
    id_dtype = "uint16" if n_symbols <= 1 << 16 else "uint32"
    tokenized = stage_to_parquet(
        _tokenize_documents(documents, tokenizer_json, end_id, id_dtype), "token-ids"
    )
    counts = _count_token_ids(tokenized, n_symbols, id_dtype)
    bit_lengths = code_lengths(counts, max_code_bits)

    n_shards = min(
        max(spark.sparkContext.defaultParallelism, int(counts.sum()) // shard_ids + 1),
        MAX_SHARDS,
    )
    # The row id lets range partitioning split duplicate rows across shards.
    sort_keys = "doc_id", "text_hash", "row"
    shards = tokenized.repartitionByRange(n_shards, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    frames_dir = f"frames-{uuid.uuid4().hex[:12]}"
    _encode_frames(shards, bit_lengths, id_dtype, block_ids, frame_ids).write.options(
        **_PARQUET_OPTIONS
    ).parquet(f"{path}/{frames_dir}")

    written_frames = spark.read.schema(_FRAME_SCHEMA).parquet(f"{path}/{frames_dir}")
    totals = written_frames.groupBy("shard").agg(F.sum("n_ids").alias("n")).toArrow()
    shard_sizes = np.zeros(totals["shard"].to_numpy().max(initial=-1) + 1, np.int64)
    shard_sizes[totals["shard"].to_numpy()] = totals["n"].to_numpy()
    manifest = {
        "frames": [frames_dir],
        "end_id": [end_id],
        "block_ids": [block_ids],
        "code_lengths": [bit_lengths.tobytes()],
        "shard_starts": [lengths_to_offsets(shard_sizes)],
    }
    save_table(spark.createDataFrame(pa.table(manifest)), f"{path}/manifest")


def _open(spark: SparkSession, path: str) -> tuple[DataFrame, np.ndarray, int]:
    """Return the frames with their ``start`` offsets in the stream, the code lengths and the number of ids per block."""
    manifest: Row = load_table(spark, f"{path}/manifest").first()
    shard_offsets = {
        "shard": np.arange(len(manifest.shard_starts), dtype=np.int32),
        "shard_start": manifest.shard_starts,
    }
    frames = spark.read.schema(_FRAME_SCHEMA).parquet(f"{path}/{manifest.frames}")
    frames = frames.join(
        F.broadcast(spark.createDataFrame(pa.table(shard_offsets))), "shard"
    )
    frames = frames.withColumn("start", F.col("shard_start") + F.col("position"))
    return (
        frames,
        np.frombuffer(bytes(manifest.code_lengths), np.uint8),
        manifest.block_ids,
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read the stream at ``path`` as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the stream. ``ids`` are little-endian unsigned 32-bit integers.
    """
    frames, bit_lengths, block_ids = _open(spark, path)

    def decode_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = CanonicalCode.of(bit_lengths)
        for frame in (frame for batch in batches for frame in batch.to_struct_array()):
            ids = code.decode(
                frame["bits"].as_py(), frame["checkpoints"].values.to_numpy(), block_ids
            )
            offsets = lengths_to_offsets(frame["lengths"].values.to_numpy())
            yield pa.record_batch(
                {
                    "doc_id": frame["doc_ids"].values,
                    "start": frame["start"].as_py() + offsets[:-1],
                    "n_tokens": frame["lengths"].values,
                    "ids": to_binary_column(ids.astype("<u4", copy=False), offsets),
                }
            )

    return frames.mapInArrow(
        decode_frames, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the token ids at offsets ``[start, stop)``, as one row per frame with ``start`` and an ``ids`` array.

    Only the blocks that overlap the range are decoded.
    """
    frames, bit_lengths, block_ids = _open(spark, path)

    def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = CanonicalCode.of(bit_lengths)
        for frame in (frame for batch in batches for frame in batch.to_struct_array()):
            frame_start = frame["start"].as_py()
            local_start = max(start - frame_start, 0)
            local_stop = min(stop - frame_start, frame["n_ids"].as_py())
            checkpoints = frame["checkpoints"].values.to_numpy()[
                local_start // block_ids : (local_stop - 1) // block_ids + 1
            ]
            ids = code.decode(frame["bits"].as_py(), checkpoints, block_ids)[
                local_start % block_ids :
            ][: local_stop - local_start]
            yield pa.record_batch(
                {"start": [frame_start + local_start], "ids": [ids.astype(np.int64)]}
            )

    overlaps_range = F.greatest("start", F.lit(start)) < F.least(
        F.col("start") + F.col("n_ids"), F.lit(stop)
    )
    # Find the shard range from the metadata columns first, so that predicate pushdown can skip all other files.
    min_shard, max_shard = (
        frames.filter(overlaps_range).agg(F.min("shard"), F.max("shard")).first()
    )
    matching_frames = frames.filter(
        overlaps_range & F.col("shard").between(min_shard, max_shard)
    )
    return matching_frames.mapInArrow(decode_range, "start bigint, ids array<bigint>")
