"""Low-cost approximate progress metrics from mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pictrawl.functions.responses import is_successful
from pictrawl.functions.urls import host
from pictrawl.operators.downloads import engine_or_merged, n_bytes
from pictrawl.operators.ordered import with_row_number
from pictrawl.sources.manifests import explode_listed_urls
from pictrawl.workspace import materialize

# 2**14 entries give a standard error of about 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50_bytes": 0.5, "p90_bytes": 0.9, "p99_bytes": 0.99}


def estimate_daily_distinct_urls(downloads: DataFrame) -> DataFrame:
    """Estimate daily and cumulative counts of distinct stored URLs per engine.

    Each window partition contains only one HyperLogLog sketch per day.
    """
    cumulative_window = Window.partitionBy("engine").orderBy("fetch_day")
    return (
        downloads.filter(is_successful())
        .groupBy(
            engine_or_merged(), F.col("fetched_at").cast("date").alias("fetch_day")
        )
        .agg(F.hll_sketch_agg(F.xxhash64("url"), SKETCH_BITS).alias("sketch"))
        .select(
            "engine",
            "fetch_day",
            F.hll_sketch_estimate("sketch").alias("day_urls"),
            F.hll_sketch_estimate(
                F.hll_union_agg("sketch").over(cumulative_window)
            ).alias("total_urls"),
        )
    )


def estimate_manifest_overlap(files: DataFrame) -> DataFrame:
    """Estimate the union size and Jaccard similarity of the URL sets for each pair of engines.

    URLs are never shuffled: they are aggregated into one Theta sketch per engine, and only the sketches are joined.
    """
    sketches = (
        explode_listed_urls(files.filter("engine IS NOT NULL"))
        .groupBy("engine")
        .agg(F.theta_sketch_agg("url", SKETCH_BITS).alias("sketch"))
    )
    ranked = materialize(with_row_number(materialize(sketches), [], ["engine"], "rank"))
    preceding_ranks = F.explode(F.sequence(F.lit(1), F.col("rank") - 1))
    right_sketches = (
        ranked.filter("rank > 1")
        .withColumn("rank", preceding_ranks)
        .toDF("engine_b", "b", "rank")
    )
    union = F.theta_sketch_estimate(F.theta_union("a", "b", SKETCH_BITS))
    intersection = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return (
        ranked.toDF("engine_a", "a", "rank")
        .join(right_sketches, "rank")
        .select(
            "engine_a",
            "engine_b",
            union.alias("union_urls"),
            F.least(intersection / union, F.lit(1.0)).alias("jaccard"),
        )
    )


def estimate_size_quantiles(downloads: DataFrame) -> DataFrame:
    """Return the exact stored file count and approximate p50, p90 and p99 file sizes per host."""
    quantiles = F.percentile_approx(
        "n_bytes", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        downloads.filter(is_successful())
        .select("download_id", host(F.col("url")).alias("host"), n_bytes())
        .distinct()
        .groupBy("host")
        .agg(
            F.count("*").alias("n_files"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES))
        )
    )
