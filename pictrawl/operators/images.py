"""Validation of a directory tree of image files. Pixels are decoded in the scan stage and never shuffled."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pictrawl.functions import names
from pictrawl.functions.content import byte_count, image_format
from pictrawl.functions.pixels import with_image
from pictrawl.functions.text import null_as_false
from pictrawl.operators.joins import lookup_join
from pictrawl.operators.near_duplicates import with_canonical_path
from pictrawl.operators.similarity import DUPLICATE_THRESHOLD
from pictrawl.schemas import SIGNATURE
from pictrawl.workspace import materialize

MIN_SIDE = 10
MAX_SIDE = 1920
CORNERS = ("top_left", "top_right", "bottom_left", "bottom_right")


def is_usable(image: Column) -> Column:
    """Return whether the ``image`` added by ``with_image`` is decodable and large enough. Never null."""
    return null_as_false(F.least(image["width"], image["height"]) >= MIN_SIDE)


def needs_reorientation(orientation: Column) -> Column:
    """Return whether the EXIF ``orientation`` indicates that the image is stored rotated or mirrored. Never null."""
    return null_as_false(orientation.between(2, 8))


def corner_brightness(image: Column) -> Column:
    """Compute the mean brightness per quadrant of a usable ``image`` with ``rgb`` content, to show its orientation."""

    def compute_quadrant_means(contents: pa.Array, widths: pa.Array) -> pa.Array:
        means = np.zeros((len(contents), len(CORNERS)))
        for row, (content, width) in enumerate(zip(contents, widths.to_pylist())):
            pixels = np.frombuffer(content.as_buffer(), np.uint8).reshape(-1, width, 3)
            halves = pixels[: len(pixels) // 2], pixels[-(len(pixels) // 2) :]
            means[row] = [
                quadrant.mean()
                for half in halves
                for quadrant in (half[:, : width // 2], half[:, -(width // 2) :])
            ]
        return pa.StructArray.from_arrays(list(means.T), CORNERS)

    result_type = f"struct<{', '.join(f'{corner}: double' for corner in CORNERS)}>"
    return F.arrow_udf(compute_quadrant_means, result_type)(
        image["content"], image["new_width"]
    )


def original_file_name() -> Column:
    """Return the unmodified file name from ``file_path``."""
    return names.file_name(F.col("file_path"))


def new_name() -> Column:
    """Return the file name, repaired using the detected image format."""
    return names.repair_file_name(original_file_name(), image_format(F.col("body")))


def scan(files: DataFrame) -> DataFrame:
    """Return each file's size, suffix, detected format and dimensions, and whether it is decodable and usable."""
    body, image = F.col("body"), F.col("image")
    return with_image(files).select(
        "file_path",
        "keyword",
        byte_count(body).alias("n_bytes"),
        F.lower(names.suffix(original_file_name())).alias("suffix"),
        image_format(body).alias("format"),
        image.isNotNull().alias("decodable"),
        "image.width",
        "image.height",
        is_usable(image).alias("usable"),
    )


def signatures(files: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``file_path``, the signature at the stored size and any extra ``columns`` for each usable file."""
    return (
        with_image(files)
        .filter(is_usable(F.col("image")))
        .select("file_path", "image.signature.*", *columns)
    )


def rename_plan(files: DataFrame) -> DataFrame:
    """Return each file's repaired path and the number of files that would share that path."""
    new_path = F.concat(names.parent_prefix(F.col("file_path")), new_name())
    paths = materialize(files.select("file_path", new_path.alias("new_path")))
    path_counts = paths.groupBy("new_path").agg(F.count("*").alias("n_sharing"))
    is_renamed = F.col("new_path") != F.col("file_path")
    return lookup_join(paths, path_counts, ["new_path"]).select(
        "file_path", "new_path", is_renamed.alias("renamed"), "n_sharing"
    )


def classify_files(
    files: DataFrame,
    max_side: int = MAX_SIDE,
    threshold: float = DUPLICATE_THRESHOLD,
    per_keyword: bool = False,
    repair_names: bool = True,
) -> DataFrame:
    """Classify each file as ``bad_suffix``, ``corrupt``, ``too_small``, ``duplicate`` or ``ok``.

    Images are compared after downscaling, across all files or ``per_keyword``. Besides ``new_name``, ``verdict``
    and ``duplicate_of``, each row has the downscaled ``width`` and ``height``, an ``oversized`` flag and the EXIF
    ``orientation``. If ``repair_names`` is false, files are classified by their original names.
    """
    name, image = F.col("new_name"), F.col("image")
    has_accepted_suffix = names.has_suffix(name, names.ACCEPTED_SUFFIXES)
    rejection_reason = (
        F.when(names.suffix(name).isNull() & F.lit(repair_names), "corrupt")
        .when(~has_accepted_suffix, "bad_suffix")
        .when(image.isNull(), "corrupt")
        .when(~is_usable(image), "too_small")
    )
    named_files = files.withColumn(
        "new_name", new_name() if repair_names else original_file_name()
    )
    checked_files = materialize(
        with_image(named_files, max_side, only=has_accepted_suffix).select(
            "file_path",
            "keyword",
            "new_name",
            rejection_reason.alias("verdict"),
            image["new_width"].alias("width"),
            image["new_height"].alias("height"),
            (F.greatest("image.width", "image.height") > max_side).alias("oversized"),
            "image.orientation",
            "image.signature.*",
        )
    )
    is_canonical = F.col("keeper") == F.col("file_path")
    group_keys = ["keyword"] if per_keyword else []
    valid_files = with_canonical_path(
        checked_files.filter("verdict IS NULL"), threshold, group_keys
    ).withColumns(
        {
            "verdict": F.when(is_canonical, "ok").otherwise("duplicate"),
            "duplicate_of": F.nullif("keeper", "file_path"),
        }
    )
    invalid_files = checked_files.filter("verdict IS NOT NULL")
    return valid_files.unionByName(invalid_files, allowMissingColumns=True).drop(
        *SIGNATURE, "keeper"
    )


def folder_totals(files: DataFrame) -> DataFrame:
    """Return the file count, image count (by suffix), total bytes and last modification time per keyword."""
    file_stats = files.select(
        "keyword",
        "modified_at",
        names.has_suffix(original_file_name(), names.COUNTED_SUFFIXES).alias(
            "is_image"
        ),
        byte_count(F.col("body")).alias("n_bytes"),
    )
    return file_stats.groupBy("keyword").agg(
        F.count("*").alias("n_files"),
        F.count_if("is_image").alias("image_count"),
        F.sum("n_bytes").alias("total_bytes"),
        F.max("modified_at").alias("last_modified_at"),
    )
