"""Helpers for starting streaming queries and reading their output."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pictrawl.sinks.tables import MAX_COMMITS, OutputTable


@dataclass(frozen=True)
class StreamHandle:
    """Handle to a started stream. ``current()`` reads its output as of the last completed batch."""

    query: StreamingQuery
    current: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output."""
        self.query.awaitTermination()
        return self.current()


def start(writer: DataStreamWriter, output: str, every: str | None) -> StreamingQuery:
    """Start a query with trigger interval ``every`` (e.g. ``"5 minutes"``), or ``availableNow`` if it is ``None``."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    output: str,
    every: str | None,
) -> StreamingQuery:
    """Start a stream that calls ``process_batch`` with each micro-batch's new or updated rows."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch)

    return start(
        stream_df.writeStream.outputMode("update").foreachBatch(on_batch), output, every
    )


def compact_and_append(table: OutputTable, df: DataFrame) -> DataFrame:
    """Append a batch, first compacting the table's latest commits into one if there are too many."""
    table.fold(MAX_COMMITS)
    return table.append(table.by_partition(df))


def start_upsert_stream(
    stream_df: DataFrame,
    keys: Sequence[str],
    output: str,
    every: str | None,
    deleted_by: str | None = None,
) -> StreamHandle:
    """Upsert the results of a streaming aggregation into the table ``{output}/current`` by ``keys``."""
    schema = stream_df.schema.toNullable().toDDL()
    table = OutputTable(
        stream_df.sparkSession, f"{output}/current", schema, keys, deleted_by
    )
    return StreamHandle(
        start_foreach_batch(
            stream_df, lambda batch: compact_and_append(table, batch), output, every
        ),
        table.read,
    )
