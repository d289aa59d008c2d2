"""Dry-run reports on near-duplicate removal in an image tree. Signatures are computed at the stored resolution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pictrawl.functions.content import byte_count
from pictrawl.functions.pixels import with_image
from pictrawl.operators.images import is_usable, signatures
from pictrawl.operators.near_duplicates import (
    distinct_signatures,
    join_kept_neighbours,
    with_canonical_path,
)
from pictrawl.operators.similarity import (
    DUPLICATE_THRESHOLD,
    similarity_self_join,
    with_threshold,
)
from pictrawl.schemas import SIGNATURE
from pictrawl.workspace import materialize

SWEEP_THRESHOLDS = (0.05, 0.2, 0.8, 3.2)


def find_similar_pairs(
    files: DataFrame, threshold: float = DUPLICATE_THRESHOLD
) -> DataFrame:
    """Return all image pairs whose signature distance is within ``threshold``.

    Output size is quadratic in the size of a duplicate group. This report is for inspection, and no cleaning
    step uses it; ``find_identical_groups`` and ``find_removals`` describe the duplicates with linear output size.
    """
    image_signatures = materialize(
        signatures(files, "keyword", F.sha2("body", 256).alias("digest"))
    )
    return similarity_self_join(with_threshold(image_signatures, threshold)).selectExpr(
        "file_path AS path_a",
        "other_file_path AS path_b",
        "bround(distance, 6) AS distance",
        "keyword = other_keyword AS same_keyword",
        "digest = other_digest AS same_bytes",
    )


def find_identical_groups(files: DataFrame) -> DataFrame:
    """Return the first path, file and keyword counts, and redundant bytes per group of identical signatures."""
    return (
        signatures(files, "keyword", byte_count(F.col("body")).alias("n_bytes"))
        .groupBy(*SIGNATURE)
        .agg(
            F.min("file_path").alias("first_path"),
            F.count("*").alias("n_files"),
            F.count_distinct("keyword").alias("n_keywords"),
            (F.sum("n_bytes") - F.min_by("n_bytes", "file_path")).alias("spare_bytes"),
        )
        .filter("n_files > 1")
        .drop(*SIGNATURE)
    )


def find_removals(
    files: DataFrame, threshold: float = DUPLICATE_THRESHOLD
) -> DataFrame:
    """Return one row per pair of retained image (``kept_path``) and near-duplicate (``file_path``)."""
    image_signatures = materialize(signatures(files))
    neighbours = join_kept_neighbours(
        with_threshold(distinct_signatures(image_signatures), threshold)
    )
    pairs = image_signatures.join(
        neighbours.select(*SIGNATURE, "kept_path"), list(SIGNATURE)
    )
    return pairs.filter("file_path != kept_path").select("kept_path", "file_path")


def collect_duplicate_lists(
    files: DataFrame, threshold: float = DUPLICATE_THRESHOLD
) -> DataFrame:
    """Aggregate ``find_removals`` into one sorted list of duplicates per retained image, for readability."""
    return (
        find_removals(files, threshold)
        .groupBy("kept_path")
        .agg(
            F.sort_array(F.collect_list("file_path")).alias("duplicates"),
            F.count("*").alias("n_duplicates"),
        )
    )


def threshold_sweep(
    files: DataFrame, thresholds: Sequence[float] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Count the images each threshold would retain, remove and report. All thresholds share the same passes."""
    candidates = with_threshold(distinct_signatures(signatures(files)), *thresholds)
    counts_by_signature = (
        join_kept_neighbours(candidates)
        .groupBy("threshold", "file_path", "n_files")
        .agg(
            F.count("*").alias("n_keepers"),
            F.expr("count_if(kept_path = file_path)").alias("n_kept"),
        )
    )
    totals = counts_by_signature.groupBy("threshold").agg(
        F.sum("n_kept").alias("n_kept"),
        F.sum(F.col("n_files") - F.col("n_kept")).alias("n_removed"),
        F.sum(F.col("n_files") * F.col("n_keepers") - F.col("n_kept")).alias(
            "n_reported"
        ),
    )
    requested_thresholds = with_threshold(
        files.sparkSession.range(1), *thresholds
    ).drop("id")
    return requested_thresholds.join(totals, "threshold", "left").fillna(0)


def loss_by_keyword(
    files: DataFrame, threshold: float = DUPLICATE_THRESHOLD
) -> DataFrame:
    """Count retained, unusable and duplicate files per keyword when cleaning across all folders.

    Duplicates are split by whether their canonical image belongs to the same keyword or a different one.
    """
    size_col = byte_count(F.col("body")).alias("n_bytes")
    usable_col = is_usable(F.col("image")).alias("usable")
    images = materialize(
        with_image(files).select(
            "file_path", "keyword", "image.signature.*", usable_col, size_col
        )
    )
    usable_images = images.filter("usable")
    keyword_lookup = usable_images.selectExpr(
        "file_path AS keeper", "keyword AS keeper_keyword"
    )
    outcome = (
        F.when(F.col("keeper").isNull(), "unusable")
        .when(F.col("keeper") == F.col("file_path"), "kept")
        .when(F.col("keeper_keyword") == F.col("keyword"), "lost_inside")
        .otherwise("lost_outside")
    )
    outcome_names = ("unusable", "lost_inside", "lost_outside", "kept")
    return (
        with_canonical_path(usable_images, threshold)
        .join(keyword_lookup, "keeper")
        .unionByName(images.filter("NOT usable"), allowMissingColumns=True)
        .groupBy("keyword")
        .agg(
            F.count("*").alias("n_files"),
            *(F.count_if(outcome == name).alias(f"n_{name}") for name in outcome_names),
            F.sum(F.when(outcome == "kept", 0).otherwise(F.col("n_bytes"))).alias(
                "bytes_freed"
            ),
        )
    )
