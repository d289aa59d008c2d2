"""Streaming jobs over worker log entries and attempts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pictrawl.operators.attempts import api_outcomes, get_worker_states
from pictrawl.operators.joins import lookup_join
from pictrawl.operators.run_log import get_latest_updates
from pictrawl.schemas import LOG_COLUMNS, LOG_KEY, TABLES
from pictrawl.sinks.tables import OutputTable
from pictrawl.streaming.running import (
    StreamHandle,
    compact_and_append,
    start_foreach_batch,
)
from pictrawl.workspace import materialize


def live_run_log(
    log: DataFrame, updates: DataFrame, output: str, every: str | None = None
) -> StreamHandle:
    """Upsert worker log updates into ``{output}/log``, which is initialized from ``log``.

    The stream's state holds the latest entry per key, so an older entry that arrives late has no effect.
    """
    table = OutputTable(
        log.sparkSession,
        f"{output}/log",
        f"{TABLES['run_log']}, update_id bigint",
        LOG_KEY,
    )
    if not table.commits():
        table.replace(log.selectExpr(*LOG_COLUMNS, "CAST(NULL AS bigint) AS update_id"))
    query = start_foreach_batch(
        get_latest_updates(updates),
        lambda batch: compact_and_append(table, batch),
        output,
        every,
    )
    return StreamHandle(query, table.read)


def live_cooldowns(
    attempts: DataFrame, output: str, every: str | None = None
) -> StreamHandle:
    """Maintain each photo API worker's error streak and cooldowns in ``{output}/workers``.

    A late attempt can split or merge historical streaks, so a counter is not enough state. Outcomes are stored
    in ``{output}/outcomes``, sharded by worker, and each batch recomputes the affected workers from their history.
    """
    spark = attempts.sparkSession
    outcome_stream = api_outcomes(attempts).drop("keyword")
    outcomes_schema = f"{outcome_stream.schema.toNullable().toDDL()}, shard int"
    outcomes = OutputTable(
        spark, f"{output}/outcomes", outcomes_schema, partition_by=["shard"]
    )
    workers_schema = "batch_id bigint, n_attempts bigint, n_cooldowns bigint, streak int, resume_at timestamp_ntz"
    workers = OutputTable(
        spark, f"{output}/workers", workers_schema, keys=("batch_id",)
    )

    def update_worker_states(batch: DataFrame) -> None:
        new_outcomes = compact_and_append(
            outcomes,
            batch.withColumn("shard", outcomes.shard_of(F.col("batch_id"), fix=True)),
        )
        histories = lookup_join(
            outcomes.read_shards_of(new_outcomes),
            new_outcomes.select("batch_id").distinct(),
            ["batch_id"],
        )
        compact_and_append(workers, get_worker_states(materialize(histories)))

    return StreamHandle(
        start_foreach_batch(outcome_stream, update_worker_states, output, every),
        workers.read,
    )
