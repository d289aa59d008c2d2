"""Batch jobs: process the keyword list and maintain the run log so later runs can resume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pictrawl.functions.names import has_image_suffix
from pictrawl.functions.responses import is_usable_capture
from pictrawl.jobs.collect import COLLECTORS
from pictrawl.operators.attempts import (
    API_ENGINE,
    find_interrupted_batches,
    get_remaining_rows,
    resolve_attempts,
)
from pictrawl.operators.feeds import latest_per_key
from pictrawl.operators.joins import lookup_join
from pictrawl.operators.keywords import select_row_range
from pictrawl.operators.run_log import (
    LOG_VALUES,
    MINIMUM_IMAGES,
    Minimums,
    folder_name,
    get_latest_updates,
    select_next_rows,
    find_pending_ranges,
    get_rows_to_rerun,
    upsert,
    with_log_fields,
)
from pictrawl.schemas import LOG_KEY
from pictrawl.sinks.assets import list_assets
from pictrawl.sinks.run_logs import RunLog, as_log_files
from pictrawl.sinks.tables import save_table
from pictrawl.sources.log_files import invalid_records, parse_log_files, valid_entries
from pictrawl.workspace import materialize


def _upsert_log(log: RunLog, entries: DataFrame, *extra_columns: str) -> DataFrame:
    """Upsert ``entries``, then save and return the full log with each row's ``merge_action``."""
    merged = materialize(upsert(log.load(), entries, extra_columns))
    log.save(merged)
    return merged


def merge_updates(log: RunLog, updates: DataFrame) -> DataFrame:
    """Upsert worker updates into the log. The latest update per key overwrites the existing row, including nulls."""
    return _upsert_log(log, get_latest_updates(updates))


def collect_and_log(
    keywords: DataFrame,
    captures: DataFrame,
    downloads: DataFrame,
    output: str,
    log: RunLog,
    start_row: int | None = None,
    end_row: int | None = None,
    engine: str = "thumb",
    minimum: int | None = None,
    retry: bool = False,
    every_row: bool = False,
) -> DataFrame:
    """Collect one site's images for a range of keyword rows, compute folder statistics and log the result.

    Folder statistics include files from earlier runs. With ``retry``, the log's failed, empty and below-minimum rows,
    if any, are processed instead of the range. Photo API collection is limited to ``minimum`` images. Returns one row
    per crawled keyword row; ``replaced`` indicates whether it was already in the log.

    With ``every_row``, a keyword with neither a usable capture nor a stored file is logged as crashed, and
    a row with no captures is returned as ``open`` with its log entry unchanged.
    """
    if engine not in MINIMUM_IMAGES:
        raise ValueError(f"batches run on {', '.join(MINIMUM_IMAGES)}, not on {engine}")
    minimums = {engine: MINIMUM_IMAGES[engine] if minimum is None else minimum}
    rows = select_next_rows(
        keywords, log.load(), (retry,), minimums, start_row, end_row
    ).select("row_number", "keyword")
    collector_kwargs = {"images": minimums[engine]} if engine == API_ENGINE else {}
    COLLECTORS[engine](captures, downloads, output, rows, **collector_kwargs)
    folder_stats = (
        list_assets(keywords.sparkSession, f"{output}/assets")
        .groupBy("folder")
        .agg(
            F.count_if(has_image_suffix(F.col("file_name"))).alias("image_count"),
            F.sum("n_bytes").alias("n_bytes"),
        )
    )
    error_message = F.when(
        ~F.col("answered") & F.col("n_bytes").isNull(), "No result page could be read"
    )
    crawled = (
        captures.filter(F.col("engine") == engine)
        .groupBy("engine", "keyword")
        .agg(
            F.min("fetched_at").alias("start_time"),
            F.max("fetched_at").alias("end_time"),
            (F.bool_or(is_usable_capture()) if every_row else F.lit(True)).alias(
                "answered"
            ),
        )
        .withColumn("folder", folder_name())
        .join(folder_stats, "folder", "left")
        .withColumns(
            {"total_bytes": F.zeroifnull("n_bytes"), "error_message": error_message}
        )
    )
    merged = _upsert_log(
        log,
        with_log_fields(lookup_join(rows, crawled, ["keyword"]), minimums),
        "total_bytes",
    )
    summary_columns = (
        "status",
        "folder_path",
        "start_time",
        "end_time",
        "image_count",
        "total_bytes",
    )
    replaced = (F.col("merge_action") == "updated").alias("replaced")
    logged = merged.filter("merge_action != 'kept'").select(
        "row_number", "keyword", *summary_columns, replaced
    )
    if not every_row:
        return logged
    return rows.join(logged, ["row_number", "keyword"], "left").fillna(
        {"status": "open", "replaced": False}
    )


def log_keyword_outcomes(
    keywords: DataFrame,
    attempts: DataFrame,
    log: RunLog,
    start_row: int | None = None,
    end_row: int | None = None,
    minimums: Minimums = MINIMUM_IMAGES,
) -> DataFrame:
    """Log the final outcome of the worker attempts for each row in the range, and return the full log.

    Attempts for a row whose keyword has since changed are ignored. Across batches, the latest to finish is used.
    """
    rows = select_row_range(keywords, start_row, end_row)
    per_batch = with_log_fields(
        resolve_attempts(attempts, ["batch_id", *LOG_KEY]).filter("settled"), minimums
    )
    entries = latest_per_key(
        per_batch, LOG_KEY, ["end_time", "batch_id"], LOG_VALUES
    ).join(rows, ["row_number", "keyword"])
    return _upsert_log(log, entries).drop("merge_action")


def retry_failed(
    attempts: DataFrame,
    log: RunLog,
    retry: bool = True,
    minimums: Minimums = MINIMUM_IMAGES,
) -> DataFrame:
    """Update the log's failed, empty and below-minimum rows from later attempts, if ``retry`` is set.

    Returns each such row's ``outcome``: ``success``, ``short``, ``crashed``, or ``open`` if it is still
    unresolved, in which case its log entry is unchanged.
    """
    retry_rows = get_rows_to_rerun(log.load().filter(F.lit(retry)), minimums).select(
        *LOG_KEY,
        "reason",
        F.col("end_time").alias("logged_at"),
        F.col("image_count").alias("logged_count"),
    )
    retries = lookup_join(attempts, retry_rows, LOG_KEY).filter(
        "start_time > logged_at"
    )
    retry_results = materialize(
        with_log_fields(
            resolve_attempts(retries, LOG_KEY).withColumn(
                "crashed", F.col("error_message").isNotNull()
            ),
            minimums,
        )
    )
    _upsert_log(log, retry_results.filter("settled"))
    is_pending = F.expr("settled IS NOT TRUE")
    outcome = (
        F.when(is_pending, "open")
        .when(F.col("crashed"), "crashed")
        .when(F.col("status") == "failed", "short")
        .otherwise("success")
    )
    return retry_rows.join(retry_results, list(LOG_KEY), "left").select(
        *LOG_KEY,
        "reason",
        outcome.alias("outcome"),
        F.zeroifnull("tries_used").alias("tries_used"),
        F.when(is_pending, F.col("logged_count"))
        .otherwise(F.col("image_count"))
        .alias("image_count"),
    )


def plan_restarts(keywords: DataFrame, attempts: DataFrame, output: str) -> DataFrame:
    """Return the rows that stopped batches still have to do; report the batches in ``{output}/interrupted``."""
    batches = save_table(
        find_interrupted_batches(keywords, attempts), f"{output}/interrupted"
    )
    return get_remaining_rows(keywords, attempts, batches)


def merge_log_files(
    files: DataFrame,
    keywords: DataFrame,
    output: str,
    minimums: Minimums = MINIMUM_IMAGES,
) -> DataFrame:
    """Merge the CSV logs from all machines and runs into ``{output}/log`` and return the pending row ranges.

    Records are deduplicated per engine and keyword row, keeping the latest by end time, then file path, then record
    number. Invalid records are written to ``{output}/quarantine`` with their source file.
    """
    records = materialize(parse_log_files(files))
    save_table(invalid_records(records), f"{output}/quarantine")
    merged = materialize(
        latest_per_key(
            records.filter("is_valid"),
            LOG_KEY,
            ["end_time", "file_path", "record_no"],
            LOG_VALUES,
        )
    )
    RunLog(files.sparkSession, f"{output}/log").save(merged)
    return find_pending_ranges(keywords, merged, minimums)


def repair_log_files(files: DataFrame, output: str) -> DataFrame:
    """Rewrite each CSV log in keyword list order to the ``{output}/logs`` table and return the valid rows.

    Invalid records are written to ``{output}/quarantine`` with their source file and rejection reason.
    """
    records = materialize(parse_log_files(files))
    save_table(invalid_records(records), f"{output}/quarantine")
    save_table(as_log_files(records), f"{output}/logs")
    return valid_entries(records)
