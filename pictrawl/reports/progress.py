"""Progress reports for the keyword list, based on folder contents and the run log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pictrawl.functions.measures import mebibytes
from pictrawl.operators.images import folder_totals
from pictrawl.operators.keywords import terms
from pictrawl.operators.run_log import (
    MINIMUM_IMAGES,
    Minimums,
    minimum_images,
    rerun_reason,
)


def folder_sizes(keywords: DataFrame, files: DataFrame) -> DataFrame:
    """Return each folder's file count, image count and size, with zeros for keywords that have no folder."""
    return (
        terms(keywords)
        .join(folder_totals(files).drop("last_modified_at"), "keyword", "full")
        .fillna(0)
        .withColumn("total_size_mb", mebibytes(F.col("total_bytes")))
    )


def rerun_summary(run_log: DataFrame, minimums: Minimums = MINIMUM_IMAGES) -> DataFrame:
    """Count log rows by engine and rerun reason, along with the images still needed to reach the minimum."""
    shortfall = F.greatest(minimum_images(minimums) - F.col("image_count"), F.lit(0))
    row_fraction = F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("engine"))
    return (
        run_log.groupBy(
            "engine", F.coalesce(rerun_reason(minimums), F.lit("Done")).alias("reason")
        )
        .agg(F.count("*").alias("n_rows"), F.sum(shortfall).alias("missing_images"))
        .select(
            "engine", "reason", "n_rows", row_fraction.alias("share"), "missing_images"
        )
    )
