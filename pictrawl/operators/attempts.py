"""Worker attempts per keyword row: outcome resolution, retry scheduling, cooldowns and batch recovery."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pictrawl.functions.measures import add_seconds
from pictrawl.functions.text import null_as_false
from pictrawl.operators.feeds import top_n_per_key, latest_per_key
from pictrawl.operators.joins import lookup_join
from pictrawl.operators.keywords import select_row_range
from pictrawl.operators.ordered import OrderedGroups, with_row_number
from pictrawl.operators.run_log import MINIMUM_IMAGES
from pictrawl.schemas import ATTEMPT_ORDER, LOG_KEY
from pictrawl.workspace import materialize

MAX_ATTEMPTS = 3
FIXED_WAIT_SECONDS = 10
API_ENGINE = "photoapi"
API_FIRST_WAIT_SECONDS = 30
COOLDOWN_AFTER_ERRORS = 5
COOLDOWN_SECONDS = 3600

BATCH_KEY = ("batch_id", "engine")
_ROWS_PER_BUCKET = 1024


def is_completed() -> Column:
    """Return whether the attempt finished without an error."""
    return F.col("end_time").isNotNull() & F.col("error_message").isNull()


def is_crashed() -> Column:
    """Return whether the attempt ended with an error. If its worker was stopped, it neither completed nor crashed."""
    return F.col("end_time").isNotNull() & F.col("error_message").isNotNull()


def resolve_attempts(attempts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Resolve each group's outcome from its first three attempts: the first to complete, or the third if all crashed.

    Returns ``settled``, ``tries_used``, the first attempt's ``start_time``, and the deciding attempt's ``end_time``,
    ``image_count``, ``total_bytes`` and ``error_message``, which are null while the group is unresolved.
    """
    outcome_cols = ("end_time", "image_count", "total_bytes", "error_message")
    distinct_attempts = attempts.select(*keys, *ATTEMPT_ORDER, *outcome_cols).distinct()
    attempt = F.struct("try_no", *outcome_cols)
    deciding_attempt = F.coalesce(
        F.min(F.when(is_completed(), attempt)),
        F.when(F.count_if(is_crashed()) == MAX_ATTEMPTS, F.max(attempt)),
    )
    return (
        top_n_per_key(distinct_attempts, keys, ATTEMPT_ORDER, MAX_ATTEMPTS, "try_no")
        .groupBy(*keys)
        .agg(
            deciding_attempt.alias("decider"),
            F.max("try_no").alias("n_tries"),
            F.min("start_time").alias("start_time"),
        )
        .select(
            *keys,
            F.col("decider").isNotNull().alias("settled"),
            F.coalesce("decider.try_no", "n_tries").alias("tries_used"),
            "start_time",
            *(f"decider.{name}" for name in outcome_cols),
        )
    )


def schedule_retries(attempts: DataFrame) -> DataFrame:
    """Compute the earliest allowed retry time for each crashed attempt and flag retries that started too early."""
    keys = ("batch_id", *LOG_KEY)
    distinct_attempts = attempts.select(
        *keys, *ATTEMPT_ORDER, "end_time", is_crashed().alias("crashed")
    ).distinct()
    numbered_attempts = (
        OrderedGroups.of(distinct_attempts, keys, ATTEMPT_ORDER)
        .position("attempt_no")
        .next_value("retried_at", F.col("start_time"))
        .rows()
    )
    attempt_no = F.col("attempt_no")
    exponential_backoff = API_FIRST_WAIT_SECONDS * F.pow(F.lit(2), attempt_no - 1)
    wait_seconds = F.when(F.col("engine") == API_ENGINE, exponential_backoff).otherwise(
        FIXED_WAIT_SECONDS
    )
    return (
        numbered_attempts.filter("crashed")
        .withColumn(
            "wait_seconds", F.when(attempt_no < MAX_ATTEMPTS, wait_seconds.cast("int"))
        )
        .withColumn(
            "next_attempt_at", add_seconds(F.col("end_time"), F.col("wait_seconds"))
        )
        .select(
            "attempt_id",
            attempt_no.cast("int").alias("attempt_no"),
            "wait_seconds",
            "next_attempt_at",
            "retried_at",
            null_as_false(F.col("retried_at") < F.col("next_attempt_at")).alias(
                "too_early"
            ),
        )
    )


def api_outcomes(attempts: DataFrame) -> DataFrame:
    """Return finished photo API attempts, with ``is_error`` set on those that crashed or got too few images."""
    is_error = is_crashed() | (F.zeroifnull("image_count") < MINIMUM_IMAGES[API_ENGINE])
    return attempts.filter(
        (F.col("engine") == API_ENGINE) & F.col("end_time").isNotNull()
    ).select(
        "batch_id", *ATTEMPT_ORDER, "keyword", "end_time", is_error.alias("is_error")
    )


def with_error_counter(outcomes: DataFrame) -> DataFrame:
    """Count each worker's consecutive errors in the output of ``api_outcomes``.

    Adds ``errors_in_a_row``; ``resume_at``, set on attempts that trigger a cooldown (every fifth consecutive
    error, as the counter resets after each cooldown); and ``cooldown_no``, the running count of cooldowns.
    """
    triggers_cooldown = F.col("is_error") & (
        F.col("errors_in_a_row") % COOLDOWN_AFTER_ERRORS == 0
    )
    return (
        OrderedGroups.of(outcomes.distinct(), ["batch_id"], ATTEMPT_ORDER)
        .streak("errors_in_a_row", F.col("is_error"))
        .running_sum("cooldown_no", triggers_cooldown.cast("int"))
        .rows()
        .withColumn(
            "resume_at",
            F.when(triggers_cooldown, add_seconds(F.col("end_time"), COOLDOWN_SECONDS)),
        )
    )


def find_cooldowns(attempts: DataFrame) -> DataFrame:
    """Return the photo API attempts that trigger a cooldown, with the time the worker may resume."""
    return (
        with_error_counter(api_outcomes(attempts))
        .filter("resume_at IS NOT NULL")
        .select("attempt_id", "batch_id", "keyword", "cooldown_no", "resume_at")
    )


def get_worker_states(outcomes: DataFrame) -> DataFrame:
    """Return each photo API worker's attempt count, cooldown count, current error streak and latest resume time."""
    error_streak = (F.col("errors_in_a_row") % COOLDOWN_AFTER_ERRORS).cast("int")
    return (
        with_error_counter(outcomes)
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("n_attempts"),
            F.count("resume_at").alias("n_cooldowns"),
            F.max_by(error_streak, F.struct(*ATTEMPT_ORDER)).alias("streak"),
            F.max_by(
                "resume_at",
                F.when(F.col("resume_at").isNotNull(), F.struct(*ATTEMPT_ORDER)),
            ).alias("resume_at"),
        )
    )


def find_interrupted_batches(keywords: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return interrupted batches, with the row and keyword to resume from.

    ``range_problem`` flags a remaining range that ends before it starts or extends past the keyword list.
    """
    last_row = keywords.agg(F.max("row_number")).first()[0] or 0
    attempt_cols = (*ATTEMPT_ORDER, "keyword", "end_row", "end_time", "crashed")
    latest_per_row = (
        attempts.withColumn("crashed", is_crashed())
        .select(*BATCH_KEY, "row_number", *attempt_cols)
        .distinct()
        .groupBy(*BATCH_KEY, "row_number")
        .agg(
            F.count("*").alias("n_tries"), F.max(F.struct(*attempt_cols)).alias("last")
        )
        .select(*BATCH_KEY, F.col("row_number").alias("start_row"), "n_tries", "last.*")
    )
    end_row = F.col("end_row")
    range_problem = F.when(end_row < F.col("start_row"), "ends_before_start").when(
        end_row > last_row, "beyond_list"
    )
    return (
        latest_per_key(
            latest_per_row,
            BATCH_KEY,
            ATTEMPT_ORDER,
            ["start_row", "n_tries", *attempt_cols],
        )
        .filter(
            F.col("end_time").isNull()
            | (F.col("crashed") & (F.col("n_tries") < MAX_ATTEMPTS))
        )
        .select(
            *BATCH_KEY,
            "start_row",
            "keyword",
            "end_row",
            F.col("start_time").alias("last_started_at"),
            range_problem.alias("range_problem"),
        )
    )


def get_remaining_rows(
    keywords: DataFrame, attempts: DataFrame, batches: DataFrame
) -> DataFrame:
    """Queue the remaining rows of each batch from ``find_interrupted_batches``, excluding those completed since.

    The range join to the keyword list is an equi-join on row number buckets, so no batch is compared with rows
    far outside its range.
    """
    keyword_rows = select_row_range(keywords)
    min_row, max_row, n_rows = keyword_rows.agg(
        F.min("row_number"), F.max("row_number"), F.count("*")
    ).first()
    bucket_width = (
        _ROWS_PER_BUCKET * ((max_row - min_row) // n_rows + 1) if n_rows else 1
    )

    def get_bucket(row_number: Column) -> Column:
        return F.call_function("div", row_number, F.lit(bucket_width))

    range_start = F.greatest("start_row", F.lit(min_row or 0))
    range_end = F.least("end_row", F.lit(max_row or 0))
    batch_buckets = batches.filter(range_start <= range_end).select(
        *BATCH_KEY,
        "start_row",
        "end_row",
        "last_started_at",
        F.explode(F.sequence(get_bucket(range_start), get_bucket(range_end))).alias(
            "stretch"
        ),
    )
    rows_in_range = batch_buckets.join(
        keyword_rows.withColumn("stretch", get_bucket(F.col("row_number"))), "stretch"
    ).filter("row_number BETWEEN start_row AND end_row")
    completed = (
        attempts.filter(is_completed())
        .groupBy(*LOG_KEY)
        .agg(F.max("start_time").alias("done_at"))
    )
    queue = (
        lookup_join(rows_in_range, completed, LOG_KEY, "left")
        .filter("(done_at > last_started_at) IS NOT TRUE")
        .select(*BATCH_KEY, "row_number", "keyword", "start_row")
    )
    return with_row_number(
        materialize(queue), BATCH_KEY, ["row_number"], "queue_position"
    )
