"""Output tables backed by append-only commit directories.

Each write goes to a new ``generation=G/commit=C`` directory and becomes visible once Spark writes its ``_SUCCESS``
marker. A table consists of the completed commits of its latest generation. As a result, interrupted writes are never
visible, a job can overwrite the table it is reading, and no files are ever deleted; cleanup of older generations is
left to the storage retention policy. Concurrent writers are not supported.

Two empty marker directories store metadata: ``_shards-N`` in a table sets its shard count, and
``_since-S`` in a commit indicates that it supersedes the earlier commits numbered S or higher.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pictrawl.operators.joins import broadcast_if_small, lookup_join
from pictrawl.sources.tables import empty_table
from pictrawl.storage import glob, create_directory

SHARDS_SETTING = "spark.pictrawl.shards"
# Tables with frequent appends are compacted once they exceed this many commits.
MAX_COMMITS = 64

_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    # A row may contain an entire file, so Parquet must check the page size more often than it does by default.
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "100",
}


@dataclass(frozen=True)
class OutputTable:
    """A table at ``path``. If ``keys`` is set, commits are upserts that replace all earlier rows with the same key.

    ``deleted_by`` names a boolean tombstone column; a row where it is true deletes its key.
    """

    spark: SparkSession
    path: str
    schema: str | None = None
    keys: Sequence[str] = ()
    deleted_by: str | None = None
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)

    def commits(self) -> list[tuple[int, int]]:
        """Return the active commits as ``(generation, commit_id)`` pairs, oldest first."""
        for generation in reversed(self._numbers("generation=*")):
            if completed_ids := self._numbers(
                f"generation={generation}/commit=*/_SUCCESS"
            ):
                markers = glob(
                    self.spark, self.path, f"generation={generation}/commit=*/_since-*"
                )
                since = dict(
                    map(int, marker.rpartition("=")[2].split("/_since-"))
                    for marker in markers
                )
                active_ids = completed_ids[-1:]
                for commit_id in reversed(completed_ids):
                    if commit_id < since.get(active_ids[-1], active_ids[-1]):
                        active_ids.append(commit_id)
                return [(generation, commit_id) for commit_id in reversed(active_ids)]
        return []

    def shard_of(self, key: Column, fix: bool = False) -> Column:
        """Return the shard for ``key``. Writers must set ``fix`` to persist the shard count, which is then immutable.

        A new table takes its shard count from ``SHARDS_SETTING``, defaulting to one shard per core.
        """
        stored_counts = [
            int(marker.rpartition("-")[2])
            for marker in glob(self.spark, self.path, "_shards-*")
        ]
        default = (
            self.spark.conf.get(SHARDS_SETTING, None)
            or self.spark.sparkContext.defaultParallelism
        )
        n_shards = stored_counts[0] if stored_counts else int(default)
        if fix and not stored_counts:
            create_directory(self.spark, f"{self.path}/_shards-{n_shards}")
        return F.pmod(F.xxhash64(key), F.lit(n_shards)).cast("int")

    def read(self, heavy: bool = False, only: Column | None = None) -> DataFrame:
        """Read the current snapshot. Return an empty DataFrame if the table has a declared schema but no commits.

        Set ``heavy`` for large rows: superseded keys are computed first, which usually avoids shuffling the rows.
        ``only`` is a predicate on partition or key columns; non-matching partitions are pruned.
        """
        commits = self.commits()
        if not commits:
            if self.schema is None:
                raise FileNotFoundError(f"no finished write in {self.path}")
            return empty_table(self.spark, self.schema)
        df = self._latest(commits, heavy, only)
        return df.filter(~F.col(self.deleted_by)) if self.deleted_by else df

    def read_shards_of(self, df: DataFrame) -> DataFrame:
        """Read the current snapshot of the partitions listed in the ``shard`` column of ``df``."""
        if not self.commits():
            return self.read()
        return self.read(
            only=F.col("shard").isin(
                [shard for (shard,) in df.select("shard").distinct().collect()]
            )
        )

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table and return the written rows, read back from storage."""
        commits = self.commits()
        return self._write(df, commits[-1][0] if commits else None)

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table contents with ``df`` and return the written rows, read back from storage."""
        return self._write(df, None)

    def compact(self) -> None:
        """Rewrite the current snapshot as a single commit."""
        if len(self.commits()) > 1:
            self.replace(self.by_partition(self.read()))

    def fold(self, max_commits: int) -> None:
        """Compact the most recent commits into one if the table has more than ``max_commits``.

        An older commit is included only if it covers no more writes than all later commits combined. Each row is
        therefore rewritten a logarithmic number of times, and compaction rarely touches the bulk of the table.
        """
        commits = self.commits()
        if len(commits) <= max(max_commits, 1):
            return
        bounds = [0, *(commit_id for _, commit_id in commits)]
        start = len(commits) - 2
        while start and bounds[start] - bounds[start - 1] <= bounds[-1] - bounds[start]:
            start -= 1
        df = self._latest(commits[start:]) if start else self.read()
        self._write(self.by_partition(df), commits[0][0], since=bounds[start] + 1)

    def by_partition(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` so that each table partition is written by as few tasks as its size allows."""
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df

    def _latest(
        self,
        commits: Sequence[tuple[int, int]],
        heavy: bool = False,
        only: Column | None = None,
    ) -> DataFrame:
        df = self._load(commits) if only is None else self._load(commits).filter(only)
        if self.keys and len(commits) > 1:
            superseded = (
                broadcast_if_small(self._replaced(df)) if heavy else self._replaced(df)
            )
            df = lookup_join(
                df, superseded, [*self.keys, "commit"], "left_anti"
            ).select(*df.columns)
        return df.drop("generation", "commit")

    def _replaced(self, df: DataFrame) -> DataFrame:
        """Return the (key, commit) pairs superseded by a later commit, reading only the key columns."""
        versions = df.groupBy(*self.keys).agg(F.collect_set("commit").alias("commits"))
        return versions.select(
            *self.keys,
            F.explode(F.array_remove("commits", F.array_max("commits"))).alias(
                "commit"
            ),
        )

    def _numbers(self, pattern: str) -> list[int]:
        """Return the integers matched by the ``*`` in the glob ``pattern``, in ascending order."""
        matches = (
            path.removesuffix("/_SUCCESS").rpartition("=")[2]
            for path in glob(self.spark, self.path, pattern)
        )
        return sorted(int(value) for value in matches if value.isdigit())

    def _folder(self, commit: tuple[int, int]) -> str:
        return f"{self.path}/generation={commit[0]}/commit={commit[1]}"

    def _load(self, commits: Sequence[tuple[int, int]]) -> DataFrame:
        folders = [self._folder(commit) for commit in commits]
        return self.spark.read.load(
            folders,
            self.file_format,
            self.schema,
            basePath=self.path,
            **self.read_options,
        )

    def _write(
        self, df: DataFrame, generation: int | None, since: int | None = None
    ) -> DataFrame:
        generation = generation or 1 + max(self._numbers("generation=*"), default=0)
        folder = self._folder(
            (
                generation,
                1 + max(self._numbers(f"generation={generation}/commit=*"), default=0),
            )
        )
        if since:
            create_directory(self.spark, f"{folder}/_since-{since}")
        writer = df.write.options(**_WRITE_OPTIONS, **self.write_options)
        writer.save(
            folder,
            self.file_format,
            "append" if since else "errorifexists",
            list(self.partition_by) or None,
        )
        return self.spark.read.load(
            folder, self.file_format, df.schema, **self.read_options
        ).select(*df.columns)


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df`` and return the written rows, read back from storage."""
    return OutputTable(df.sparkSession, path).replace(df)


def load_table(spark: SparkSession, path: str) -> DataFrame:
    """Load the last successful ``save_table`` write at ``path``."""
    return OutputTable(spark, path).read()
