"""Intermediate tables with known row counts, for iterative jobs whose data shrinks from billions of rows to a few."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pictrawl.operators.joins import (
    MAX_BROADCAST_ROWS,
    lookup_join,
    bloom_prefilter,
    sparse_lookup_join,
)
from pictrawl.session import shuffle_partitions
from pictrawl.workspace import materialize

ROWS_PER_TASK = 500_000

_PARTITIONS_PER_COUNT = 32


@dataclass(frozen=True)
class Counted:
    """A DataFrame materialized in the shared workspace, together with its row count.

    Spark only estimates the size of a checkpoint, so it would not broadcast a small one or coalesce its partitions.
    """

    rows: DataFrame
    n_rows: int

    @classmethod
    def of(cls, df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> "Counted":
        df, cores = materialize(df), df.sparkSession.sparkContext.defaultParallelism
        n_rows = df.coalesce(
            max(cores, shuffle_partitions(df.sparkSession) // _PARTITIONS_PER_COUNT)
        ).count()
        return cls(df.coalesce(max(cores, n_rows // rows_per_task)), n_rows)

    def for_join(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if its row count is small enough. Use for narrow rows only."""
        return (
            F.broadcast(self.rows) if self.n_rows <= MAX_BROADCAST_ROWS else self.rows
        )

    def attach_to(
        self, large_df: DataFrame, key: str, keep_all: bool = False
    ) -> DataFrame:
        """Join this table to ``large_df``. If it is too large to broadcast, only likely matches are shuffled."""
        if self.n_rows <= MAX_BROADCAST_ROWS:
            return lookup_join(
                large_df, self.for_join(), [key], "left" if keep_all else "inner"
            )
        if keep_all:
            return sparse_lookup_join(large_df, self.rows, [key])
        return lookup_join(
            bloom_prefilter(large_df, self.rows, F.col(key), self.n_rows),
            self.rows,
            [key],
        )
