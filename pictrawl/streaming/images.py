"""Streaming jobs over image files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pictrawl.functions.pixels import with_image
from pictrawl.functions.text import null_as_false
from pictrawl.operators.images import folder_totals, is_usable
from pictrawl.operators.joins import lookup_join
from pictrawl.operators.near_duplicates import distinct_signatures, with_canonical_path
from pictrawl.operators.similarity import (
    DUPLICATE_THRESHOLD,
    sparse_similarity_join,
    with_threshold,
)
from pictrawl.schemas import SIGNATURE
from pictrawl.sinks.tables import OutputTable
from pictrawl.streaming.running import (
    StreamHandle,
    compact_and_append,
    start_foreach_batch,
    start_upsert_stream,
)
from pictrawl.workspace import materialize

_SIGNATURE_SCHEMA = ", ".join(f"{name} double" for name in SIGNATURE)
_DECISIONS_SCHEMA = f"file_path string, verdict string, kept boolean, duplicate_of string, {_SIGNATURE_SCHEMA}, shard int"
# Decisions are sharded by grid cell over the three channel means. Each cell spans this many levels per channel.
_GRID_CELL_SIZE = 8
_MEAN_COLUMNS = SIGNATURE[:3]


def live_folder_totals(
    files: DataFrame, output: str, every: str | None = None
) -> StreamHandle:
    """Keep each keyword folder's file count, image count, size and time of last change."""
    return start_upsert_stream(folder_totals(files), ("keyword",), output, every)


def _grid_cell_key(cell_indices: list[Column]) -> Column:
    """Hash grid cell indices into a key. Files without a signature are distributed by path hash instead."""
    return F.when(cell_indices[0].isNotNull(), F.xxhash64(*cell_indices)).otherwise(
        F.xxhash64("file_path")
    )


def _get_neighbor_cells(files: DataFrame, threshold: float) -> DataFrame:
    """Return the key (``cube``) of every grid cell that could contain one of the files or a near-duplicate."""
    radius = threshold**0.5 * 1.001
    for name in _MEAN_COLUMNS:
        cell_indices = F.sequence(
            F.floor((F.col(name) - radius) / _GRID_CELL_SIZE),
            F.floor((F.col(name) + radius) / _GRID_CELL_SIZE),
        )
        files = files.withColumn(name, F.explode_outer(cell_indices))
    return files.select(_grid_cell_key(list(map(F.col, _MEAN_COLUMNS))).alias("cube"))


def _deduplicate_incrementally(
    new_images: DataFrame, canonical_images: DataFrame, threshold: float
) -> DataFrame:
    """Add the canonical path as ``keeper``: match against ``canonical_images`` first, then deduplicate the rest."""
    signatures = with_threshold(distinct_signatures(new_images), threshold)
    matches = (
        sparse_similarity_join(
            signatures,
            with_threshold(canonical_images.select("file_path", *SIGNATURE), threshold),
        )
        .groupBy(*SIGNATURE)
        .agg(F.min("other_file_path").alias("keeper"))
    )
    joined = materialize(lookup_join(new_images, matches, SIGNATURE, "left"))
    unmatched = with_canonical_path(
        joined.filter("keeper IS NULL").drop("keeper"), threshold
    )
    return joined.filter("keeper IS NOT NULL").unionByName(unmatched)


def live_cleaning(
    files: DataFrame,
    output: str,
    threshold: float = DUPLICATE_THRESHOLD,
    every: str | None = None,
) -> StreamHandle:
    """Append a decision for each file to ``{output}/decisions``, rejecting near-duplicates of retained images.

    Decisions are never revised, so of two near-duplicates the one in the earlier batch is retained. Decisions are
    sharded by colour, and each batch reads only the shards that could contain a match for its images.
    """
    decisions = OutputTable(
        files.sparkSession,
        f"{output}/decisions",
        _DECISIONS_SCHEMA,
        partition_by=["shard"],
    )
    cell_key = _grid_cell_key(
        [F.floor(F.col(name) / _GRID_CELL_SIZE) for name in _MEAN_COLUMNS]
    )

    def classify_batch(batch: DataFrame) -> None:
        batch = materialize(batch)
        neighbor_shards = _get_neighbor_cells(batch, threshold).select(
            decisions.shard_of(F.col("cube"), fix=True).alias("shard")
        )
        prior_decisions = decisions.read_shards_of(neighbor_shards)
        new_files = materialize(
            batch.join(prior_decisions, "file_path", "left_anti").dropDuplicates(
                ["file_path"]
            )
        )
        usable = _deduplicate_incrementally(
            new_files.filter("verdict = 'usable'"),
            prior_decisions.filter("kept"),
            threshold,
        )
        classified = usable.unionByName(
            new_files.filter("verdict != 'usable'"), allowMissingColumns=True
        )
        is_canonical = null_as_false(F.col("keeper") == F.col("file_path")).alias(
            "kept"
        )
        duplicate_of = F.nullif("keeper", "file_path").alias("duplicate_of")
        shard = decisions.shard_of(cell_key).alias("shard")
        compact_and_append(
            decisions,
            classified.select(
                "file_path", "verdict", is_canonical, duplicate_of, *SIGNATURE, shard
            ),
        )

    image = F.col("image")
    verdict = (
        F.when(image.isNull(), "corrupt")
        .when(is_usable(image), "usable")
        .otherwise("too_small")
    )
    validated_files = with_image(files).select(
        "file_path", verdict.alias("verdict"), "image.signature.*"
    )
    return StreamHandle(
        start_foreach_batch(validated_files, classify_batch, output, every),
        lambda: decisions.read().drop(*SIGNATURE, "shard"),
    )
