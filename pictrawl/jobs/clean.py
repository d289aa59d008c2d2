"""Cleaning jobs: read a tree of image files without modifying it and write the results under ``output``.

``files`` has the ``image_files`` schema; use ``sources.files.read_image_tree`` to load it from a directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pictrawl.functions import names
from pictrawl.functions.content import image_format
from pictrawl.functions.pixels import JPEG_QUALITY, with_image
from pictrawl.jobs.collect import collect_api_photos
from pictrawl.operators import images
from pictrawl.operators.images import MAX_SIDE
from pictrawl.operators.joins import broadcast_if_small
from pictrawl.operators.similarity import DUPLICATE_THRESHOLD
from pictrawl.sinks.assets import read_assets
from pictrawl.sinks.tables import OutputTable, save_table
from pictrawl.sources.keywords import Keywords
from pictrawl.workspace import materialize


def write_tree_report(
    files: DataFrame,
    output: str,
    max_side: int = MAX_SIDE,
    threshold: float = DUPLICATE_THRESHOLD,
    per_keyword: bool = False,
) -> DataFrame:
    """Write each file's repaired name and classification to ``{output}/verdicts``."""
    classified = images.classify_files(files, max_side, threshold, per_keyword)
    return save_table(
        classified.select("file_path", "new_name", "verdict", "duplicate_of"),
        f"{output}/verdicts",
    )


def _apply_verdicts(
    files: DataFrame,
    classified: DataFrame,
    output: str,
    max_side: int,
    to_jpeg: bool,
    quality: int,
    upright: bool,
) -> DataFrame:
    dropped = classified.filter("verdict != 'ok'").select(
        "file_path", "keyword", "verdict", "duplicate_of"
    )
    save_table(dropped, f"{output}/dropped")

    valid, orientation = classified.filter("verdict = 'ok'"), F.col("orientation")
    if to_jpeg:
        valid = valid.withColumn("new_name", names.as_jpg_name(F.col("new_name")))
    if upright:
        swaps = {"width": "height", "height": "width"}
        is_transposed = orientation.between(5, 8)
        valid = valid.withColumns(
            {
                dim: F.when(is_transposed, valid[swaps[dim]]).otherwise(valid[dim])
                for dim in swaps
            }
        )
    originals = files.select("file_path", "body").join(
        broadcast_if_small(valid), "file_path"
    )
    needs_encoding = (
        F.col("oversized")
        | F.lit(to_jpeg)
        | (F.lit(upright) & images.needs_reorientation(orientation))
    )
    target_format = "jpeg" if to_jpeg else image_format(F.col("body"))
    encoded = with_image(
        originals, max_side, needs_encoding, target_format, quality, upright
    )

    table = OutputTable(files.sparkSession, f"{output}/images", partition_by=["shard"])
    columns = ("file_path", "keyword", "new_name", "width", "height")
    shard = table.shard_of(F.col("keyword"), fix=True).alias("shard")
    cleaned = encoded.select(
        *columns, F.coalesce("image.content", "body").alias("body"), shard
    )
    table.replace(cleaned.sortWithinPartitions("shard", "keyword", "new_name"))
    return valid.select(*columns)


def clean_tree(
    files: DataFrame,
    output: str,
    max_side: int = MAX_SIDE,
    threshold: float = DUPLICATE_THRESHOLD,
    per_keyword: bool = False,
    to_jpeg: bool = False,
    quality: int = JPEG_QUALITY,
    upright: bool = False,
) -> DataFrame:
    """Drop invalid files and near-duplicates, globally or ``per_keyword``, and return the remaining images.

    Images are written to ``{output}/images``: converted to JPEG with ``to_jpeg``, downscaled if oversized, reoriented
    by their EXIF tag with ``upright``, and otherwise copied byte for byte. Dropped files are listed with their
    classification in ``{output}/dropped``.
    """
    classified = materialize(
        images.classify_files(files, max_side, threshold, per_keyword)
    )
    return _apply_verdicts(
        files, classified, output, max_side, to_jpeg, quality, upright
    )


def read_stored_tree(spark: SparkSession, output: str) -> DataFrame:
    """Read ``{output}/assets`` as an ``images/{folder}/{file_name}`` tree for the cleaning jobs."""
    path = F.concat_ws("/", F.lit("images"), "folder", "file_name").alias("file_path")
    return read_assets(spark, f"{output}/assets").select(
        path, F.col("folder").alias("keyword"), "url", "body"
    )


def collect_and_clean(
    captures: DataFrame,
    downloads: DataFrame,
    output: str,
    keywords: Keywords | None = None,
    photos_wanted: int | None = None,
    max_side: int = MAX_SIDE,
    upright: bool = True,
) -> DataFrame:
    """Collect photo API results for ``keywords``, then clean all stored assets, including those from earlier runs.

    Writes the same outputs as ``clean_tree`` and returns the classification of every stored file.
    """
    collect_api_photos(captures, downloads, output, keywords, photos_wanted)
    files = read_stored_tree(captures.sparkSession, output)
    classified = materialize(images.classify_files(files, max_side, repair_names=False))
    _apply_verdicts(files, classified, output, max_side, False, JPEG_QUALITY, upright)
    with_urls = classified.join(files.select("file_path", "url"), "file_path")
    return with_urls.select(
        "file_path", F.col("keyword").alias("folder"), "url", "verdict", "duplicate_of"
    )


def apply_exif_orientation(files: DataFrame, output: str) -> DataFrame:
    """Apply the EXIF ``orientation`` to every usable JPEG and write raw RGB ``pixels`` to ``{output}/upright``.

    A missing, corrupt or invalid tag leaves the image unchanged. Returns each reoriented image's dimensions and
    corner brightness.
    """
    image = F.col("image")
    jpegs = files.filter(image_format(F.col("body"), ["jpeg"]).isNotNull())
    reoriented = (
        with_image(jpegs, encode_as="rgb", upright=True)
        .filter(images.is_usable(image))
        .withColumn("corners", images.corner_brightness(image))
        .selectExpr(
            "file_path",
            "image.orientation",
            "image.new_width AS width",
            "image.new_height AS height",
            "corners.*",
            "image.content AS pixels",
        )
    )
    return save_table(reoriented, f"{output}/upright").drop("pixels")


def convert_to_jpeg(
    files: DataFrame,
    output: str,
    max_side: int = MAX_SIDE,
    quality: int = JPEG_QUALITY,
    upright: bool = False,
) -> DataFrame:
    """Save every usable image with an accepted suffix as a JPEG in ``{output}/jpegs``, without a shuffle."""
    image = F.col("image")
    accepted = files.filter(
        names.has_suffix(images.original_file_name(), names.ACCEPTED_SUFFIXES)
    )
    converted = (
        with_image(
            accepted, max_side, encode_as="jpeg", quality=quality, upright=upright
        )
        .filter(images.is_usable(image))
        .select(
            "file_path",
            names.as_jpg_name(images.original_file_name()).alias("new_name"),
            image["new_width"].alias("width"),
            image["new_height"].alias("height"),
            image["content"].alias("jpeg_bytes"),
        )
    )
    return save_table(converted, f"{output}/jpegs")


def resize(files: DataFrame, output: str, max_side: int = MAX_SIDE) -> DataFrame:
    """Downscale usable images and write raw RGB ``pixels`` to ``{output}/pixels``; return sizes and channel means."""
    resized = (
        with_image(files, max_side, encode_as="rgb")
        .filter(images.is_usable(F.col("image")))
        .select(
            "file_path",
            "image.width",
            "image.height",
            (F.greatest("image.width", "image.height") > max_side).alias("resized"),
            "image.new_width",
            "image.new_height",
            *(f"image.signature.mean_{channel}" for channel in "rgb"),
            F.col("image.content").alias("pixels"),
        )
    )
    return save_table(resized, f"{output}/pixels").drop("pixels")


def plan_renames(files: DataFrame, output: str) -> DataFrame:
    """Write the original and repaired path of every file to ``{output}/renames``."""
    return save_table(images.rename_plan(files), f"{output}/renames")
