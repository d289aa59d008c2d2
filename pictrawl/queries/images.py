"""Queries on the image directory tree."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pictrawl.jobs import clean
from pictrawl.operators import images
from pictrawl.reports import duplicates
from pictrawl.reports.progress import folder_sizes
from pictrawl.schemas import SIGNATURE
from pictrawl.sources.tables import read_for_parsing, read_table
from pictrawl.workspace import new_output_path


def _read_image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "image_files")


def scan_image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's size, detected format and dimensions."""
    return images.scan(_read_image_files(spark, data_dir))


def folder_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the image count and size of each keyword folder."""
    keywords = read_table(spark, data_dir, "keywords")
    files = read_table(spark, data_dir, "image_files")
    return folder_sizes(keywords, files)


def repair_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the renames needed to repair file names and flag collisions."""
    files = read_table(spark, data_dir, "image_files")
    return clean.plan_renames(files, new_output_path(spark, "clean"))


def resize_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each usable image to three channels and resize it to at most 1920 pixels per side."""
    return clean.resize(
        _read_image_files(spark, data_dir), new_output_path(spark, "clean")
    )


def image_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable image's channel means and standard deviations, rounded half to even to six decimals."""
    return images.signatures(_read_image_files(spark, data_dir)).withColumns(
        {name: F.bround(name, 6) for name in SIGNATURE}
    )


def clean_image_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cleaning decision for each file, comparing images across all folders."""
    return clean.write_tree_report(
        _read_image_files(spark, data_dir), new_output_path(spark, "clean")
    )


def clean_image_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each keyword folder independently and return the retained images."""
    return clean.clean_tree(
        _read_image_files(spark, data_dir),
        new_output_path(spark, "clean"),
        per_keyword=True,
    )


def clean_tree_to_jpg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the whole directory tree and save the retained images as JPEGs."""
    return clean.clean_tree(
        _read_image_files(spark, data_dir),
        new_output_path(spark, "clean"),
        to_jpeg=True,
    )


def clean_convert_to_jpg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each usable image to JPEG and save it."""
    return clean.convert_to_jpeg(
        _read_image_files(spark, data_dir), new_output_path(spark, "clean")
    )


def similar_image_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all image pairs within the duplicate threshold."""
    return duplicates.find_similar_pairs(_read_image_files(spark, data_dir))


def identical_image_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per group of images with identical signatures, regardless of group size."""
    return duplicates.find_identical_groups(_read_image_files(spark, data_dir))


def duplicate_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per (retained image, near-duplicate) pair, with no limit on duplicates per image."""
    return duplicates.find_removals(_read_image_files(spark, data_dir))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the near-duplicates that would be removed for each retained image."""
    return duplicates.collect_duplicate_lists(_read_image_files(spark, data_dir))


def dedup_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the images that deduplication would remove at each of four thresholds."""
    return duplicates.threshold_sweep(_read_image_files(spark, data_dir))


def cleaning_loss_by_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained and removed files per keyword when cleaning across all folders."""
    return duplicates.loss_by_keyword(_read_image_files(spark, data_dir))
