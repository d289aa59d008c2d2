"""Operations on the run log, which records one collection outcome per engine and keyword row."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pictrawl.functions.measures import mebibytes, minutes_between
from pictrawl.functions.names import failed_folder_path, folder_path
from pictrawl.functions.urls import replace_spaces
from pictrawl.operators.feeds import latest_per_key
from pictrawl.operators.keywords import select_row_range
from pictrawl.operators.ordered import with_row_number
from pictrawl.schemas import LOG_COLUMNS, LOG_KEY, UPDATE_ORDER
from pictrawl.workspace import materialize

# Minimum image count per engine for a keyword to be complete; unlisted engines have no minimum.
MINIMUM_IMAGES = {"thumb": 0, "figure": 1500, "photoapi": 5000}
# Engines whose folder names replace the keyword's spaces with underscores.
SLUG_FOLDER_ENGINES = ("photoapi",)

LOG_VALUES = tuple(name for name in LOG_COLUMNS if name not in LOG_KEY)

Minimums = Mapping[str, int]


def minimum_images(minimums: Minimums) -> Column:
    """Return the minimum image count for the row's ``engine``."""
    return F.coalesce(
        *(
            F.when(F.col("engine") == engine, count)
            for engine, count in minimums.items()
        ),
        F.lit(0)
    )


def folder_name() -> Column:
    """Return the image folder name for the row's ``engine`` and ``keyword``."""
    keyword = F.col("keyword")
    return F.when(
        F.col("engine").isin(*SLUG_FOLDER_ENGINES), replace_spaces(keyword, "_")
    ).otherwise(keyword)


def rerun_reason(minimums: Minimums) -> Column:
    """Return the reason a log row needs a rerun, or null. A null image count alone does not trigger a rerun."""
    status = F.col("status")
    count = F.col("image_count")
    return (
        F.when(status == "failed", "Failed status")
        .when(count == 0, "Zero images")
        .when(
            (status == "success") & (count < minimum_images(minimums)),
            "Insufficient images",
        )
    )


def get_rows_to_rerun(log: DataFrame, minimums: Minimums = MINIMUM_IMAGES) -> DataFrame:
    """Return the log rows that need a rerun, with the ``reason``."""
    return log.withColumn("reason", rerun_reason(minimums)).filter("reason IS NOT NULL")


def with_log_fields(
    results: DataFrame, minimums: Minimums = MINIMUM_IMAGES
) -> DataFrame:
    """Convert finished keyword rows into log entries.

    ``results`` has the log's key, ``start_time``, ``end_time``, ``image_count``, ``total_bytes`` and an
    ``error_message`` if processing crashed. A row with too few images also fails, but keeps its metrics.
    """
    keyword = F.col("keyword")
    error = F.col("error_message")
    minimum = minimum_images(minimums)
    count, size_bytes = (
        F.zeroifnull(F.when(error.isNull(), F.col(name)))
        for name in ("image_count", "total_bytes")
    )
    below_minimum_message = F.format_string(
        "Only %d images, below the minimum of %d", count, minimum
    )
    message = F.coalesce(error, F.when(count < minimum, below_minimum_message))
    return results.withColumns(
        {
            "status": F.when(message.isNull(), "success").otherwise("failed"),
            "folder_path": F.nvl2(
                error, failed_folder_path(keyword), folder_path(folder_name())
            ),
            "duration_minutes": minutes_between(F.col("start_time"), F.col("end_time")),
            "image_count": count,
            "total_size_mb": mebibytes(size_bytes),
            "error_message": message,
        }
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest worker update for each log key, with its ``update_id``."""
    return latest_per_key(updates, LOG_KEY, UPDATE_ORDER, [*LOG_VALUES, "update_id"])


def upsert(
    log: DataFrame, entries: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Upsert ``entries`` (one per key) into the log, replacing whole rows and recording each ``merge_action``.

    ``passthrough_columns`` are copied from ``entries`` and are null for log rows with no matching entry.
    """
    target = log.select(*LOG_KEY, F.struct(*LOG_VALUES).alias("saved"))
    source = entries.select(
        *LOG_KEY, F.struct(*LOG_VALUES).alias("new"), *passthrough_columns
    )
    action = (
        F.when(F.col("new").isNull(), "kept")
        .when(F.col("saved").isNull(), "inserted")
        .otherwise("updated")
    )
    return (
        target.join(source, list(LOG_KEY), "full")
        .select(
            *LOG_KEY,
            F.coalesce("new", "saved").alias("entry"),
            action.alias("merge_action"),
            *passthrough_columns
        )
        .select(*LOG_KEY, "entry.*", "merge_action", *passthrough_columns)
    )


def find_pending_ranges(
    keywords: DataFrame, log: DataFrame, minimums: Minimums = MINIMUM_IMAGES
) -> DataFrame:
    """Return maximal contiguous ranges of keyword rows that are unlogged or need a retry, per engine in ``minimums``."""
    expected = select_row_range(keywords).withColumn(
        "engine", F.explode(F.lit(list(minimums)))
    )
    retry_flags = log.select(
        *LOG_KEY, rerun_reason(minimums).isNotNull().alias("needs_retry")
    )
    pending = materialize(
        expected.join(retry_flags, list(LOG_KEY), "left").filter(
            "needs_retry IS NOT FALSE"
        )
    )
    # Gaps and islands: the row number minus its rank is constant within a contiguous range.
    return (
        with_row_number(pending, ["engine"], ["row_number"], "place")
        .groupBy("engine", (F.col("row_number") - F.col("place")).alias("stretch"))
        .agg(
            F.min("row_number").alias("start_row"),
            F.max("row_number").alias("end_row"),
            F.count_if(F.col("needs_retry").isNull()).alias("n_unlogged"),
            F.count("needs_retry").alias("n_retry"),
        )
        .drop("stretch")
    )


def select_next_rows(
    keywords: DataFrame,
    log: DataFrame,
    retry_choices: tuple[bool, ...] = (True,),
    minimums: Minimums = MINIMUM_IMAGES,
    start_row: int | None = None,
    end_row: int | None = None,
) -> DataFrame:
    """Select the next run's rows for each engine in ``minimums`` and each setting in ``retry_choices``.

    With retry enabled, an engine that has rows to rerun gets exactly those, regardless of the row range.
    Otherwise it gets the requested range of the keyword list.
    """
    reruns = get_rows_to_rerun(log.filter(F.col("engine").isin(*minimums)), minimums)
    if True not in retry_choices:
        reruns = reruns.limit(0)
    engines_with_reruns = {
        row.engine for row in reruns.select("engine").distinct().collect()
    }
    fresh_runs = [
        F.struct(F.lit(engine).alias("engine"), F.lit(retry).alias("retry"))
        for engine in minimums
        for retry in retry_choices
        if not (retry and engine in engines_with_reruns)
    ]
    runs = F.array(*fresh_runs).cast("array<struct<engine: string, retry: boolean>>")
    return (
        select_row_range(keywords, start_row, end_row)
        .select(F.inline(runs), "row_number", "keyword")
        .unionByName(
            reruns.select(*LOG_KEY, F.lit(True).alias("retry"), "reason"),
            allowMissingColumns=True,
        )
    )


def with_queue_position(df: DataFrame) -> DataFrame:
    """Add each row's ``queue_position`` within its run to the output of ``select_next_rows``."""
    return with_row_number(
        df, ["engine", "retry"], ["row_number", "keyword"], "queue_position"
    )
