"""Queries on worker attempts and the run log."""

from pyspark.sql import DataFrame, SparkSession

from pictrawl.jobs import batch
from pictrawl.operators.attempts import (
    find_cooldowns,
    find_interrupted_batches,
    schedule_retries,
)
from pictrawl.operators.run_log import with_queue_position, select_next_rows
from pictrawl.reports.progress import rerun_summary
from pictrawl.sinks.run_logs import RunLog
from pictrawl.sources.log_files import invalid_records, parse_log_files
from pictrawl.sources.tables import read_for_parsing, read_table
from pictrawl.workspace import new_output_path


def _create_run_log(spark: SparkSession, data_dir: str) -> RunLog:
    """Create a CSV run log initialized from the ``run_log`` table."""
    return RunLog.new(
        spark,
        new_output_path(spark, "logs"),
        initial=read_table(spark, data_dir, "run_log"),
    )


def _collect_and_log(
    spark: SparkSession, data_dir: str, engine: str, **options: bool
) -> DataFrame:
    keywords = read_table(spark, data_dir, "keywords")
    captures = read_for_parsing(spark, data_dir, "captures")
    downloads = read_table(spark, data_dir, "downloads")
    output_path = new_output_path(spark, "collect")
    run_log = _create_run_log(spark, data_dir)
    return batch.collect_and_log(
        keywords, captures, downloads, output_path, run_log, engine=engine, **options
    )


def batch_collect_and_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect photo marketplace images for the keyword list and log each folder's statistics."""
    return _collect_and_log(spark, data_dir, "thumb")


def batch_collect_api_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect photo API images for the keyword list and check each folder against the 5,000-photo target."""
    return _collect_and_log(spark, data_dir, "photoapi", every_row=True)


def batch_recollect_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry the resource site's failed, empty and below-minimum log rows, logging each again or leaving it pending."""
    return _collect_and_log(spark, data_dir, "figure", retry=True, every_row=True)


def batch_keyword_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record each keyword row's outcome after at most three attempts and return the run log."""
    keywords = read_table(spark, data_dir, "keywords")
    attempts = read_table(spark, data_dir, "run_attempts")
    return batch.log_keyword_outcomes(
        keywords, attempts, _create_run_log(spark, data_dir)
    )


def batch_retry_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retry outcomes of failed, empty and below-minimum log rows."""
    attempts = read_table(spark, data_dir, "run_attempts")
    return batch.retry_failed(attempts, _create_run_log(spark, data_dir))


def batch_restart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyword rows that interrupted batches still need to process."""
    keywords = read_table(spark, data_dir, "keywords")
    attempts = read_table(spark, data_dir, "run_attempts")
    return batch.plan_restarts(keywords, attempts, new_output_path(spark, "restarts"))


def interrupted_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return interrupted batches with the row and keyword to restart from."""
    keywords = read_table(spark, data_dir, "keywords")
    attempts = read_table(spark, data_dir, "run_attempts")
    return find_interrupted_batches(keywords, attempts)


def read_run_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid rows of all saved CSV logs."""
    files = read_table(spark, data_dir, "log_files")
    return batch.repair_log_files(files, new_output_path(spark, "logs"))


def merge_machine_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the CSV logs from all machines and return each site's pending row ranges."""
    files = read_table(spark, data_dir, "log_files")
    return batch.merge_log_files(
        files, read_table(spark, data_dir, "keywords"), new_output_path(spark, "logs")
    )


def invalid_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid records in saved CSV logs with their rejection reasons."""
    return invalid_records(parse_log_files(read_table(spark, data_dir, "log_files")))


def resume_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each engine's queue for the next run, with and without retries."""
    keywords = read_table(spark, data_dir, "keywords")
    run_log = read_table(spark, data_dir, "run_log")
    return with_queue_position(
        select_next_rows(keywords, run_log, retry_choices=(True, False))
    )


def failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the run log by rerun reason."""
    return rerun_summary(read_table(spark, data_dir, "run_log"))


def log_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert worker updates into the run log and return the result."""
    updates = read_table(spark, data_dir, "log_updates")
    return batch.merge_updates(_create_run_log(spark, data_dir), updates)


def cooldown_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attempts that trigger a one-hour cooldown for a photo API worker."""
    return find_cooldowns(read_table(spark, data_dir, "run_attempts"))


def retry_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crashed attempt's earliest retry time and whether the retry respected the backoff."""
    return schedule_retries(read_table(spark, data_dir, "run_attempts"))
