"""Skew-tolerant window functions: row numbers, running aggregates and lead values for groups of any size.

A window function sends a whole group to one task, and one keyword, crawl or batch may hold a third of all
rows, so group sizes are counted first. Groups within the limit use ordinary windows. Larger groups are
range-partitioned into consecutive blocks; each block uses its own window, and the carry-over from other blocks
is merged in from a summary with one row per block. The results match those of a single window exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pictrawl.operators.feeds import top_n_per_key
from pictrawl.operators.joins import broadcast_if_small
from pictrawl.session import shuffle_partitions
from pictrawl.workspace import materialize

MAX_GROUP_ROWS_SETTING = "spark.pictrawl.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000
# Above this many oversized groups, split all groups to avoid collecting a long list of skewed keys.
MAX_LISTED_GROUPS = 1000
# Use more range partitions than the session's shuffle partition count if a partition would exceed this size.
ROWS_PER_RANGE = 500_000

_BLOCK, _CARRY = "_block", "_carry"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and totally ordered by ``order``, with methods that add window columns."""

    keys: tuple[str, ...]
    order: tuple[str | Column, ...]
    ordinary: DataFrame | None
    split: DataFrame | None = None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
    ) -> OrderedGroups:
        """Count the rows per group and split oversized groups. Without keys, all rows form one oversized group.

        This reads ``df`` more than once, so materialize it first if it is expensive to compute.
        """
        spark = df.sparkSession
        keys = tuple(keys)
        order = tuple(order)
        ordinary, skewed, n_rows = None, df, 0
        if keys:
            max_rows = int(
                spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))
            )
            group_hash = F.xxhash64(*keys)
            oversized = (
                df.groupBy(group_hash)
                .count()
                .filter(F.col("count") > max_rows)
                .take(MAX_LISTED_GROUPS + 1)
            )
            if not oversized:
                return cls(keys, order, df)
            if len(oversized) <= MAX_LISTED_GROUPS:
                is_skewed = group_hash.isin([key_hash for key_hash, _ in oversized])
                ordinary = df.filter(~is_skewed)
                skewed = df.filter(is_skewed)
            n_rows = (
                df.count() if ordinary is None else sum(size for _, size in oversized)
            )
        return replace(cls.in_blocks(skewed, keys, order, n_rows), ordinary=ordinary)

    @classmethod
    def in_blocks(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str | Column],
        n_rows: int = 0,
    ) -> OrderedGroups:
        """Split all groups without checking their sizes, for data known to consist of a few large groups."""
        n_partitions = max(
            shuffle_partitions(df.sparkSession), n_rows // ROWS_PER_RANGE + 1
        )
        partitioned = df.repartitionByRange(n_partitions, *keys, *order)
        block_key = F.struct(F.spark_partition_id().alias("_range"), *keys)
        return cls(
            tuple(keys), tuple(order), None, partitioned.withColumn(_BLOCK, block_key)
        )

    def rows(self) -> DataFrame:
        """Return all rows, with the columns added so far."""
        if self.split is None:
            return self.ordinary
        split = self.split.drop(_BLOCK)
        return split if self.ordinary is None else self.ordinary.unionByName(split)

    def project(self, transform: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        """Apply a row-wise ``transform`` that adds or drops columns. It must not depend on other rows."""
        ordinary, split = (
            None if df is None else transform(df) for df in (self.ordinary, self.split)
        )
        return replace(self, ordinary=ordinary, split=split)

    def position(self, name: str) -> OrderedGroups:
        """Add the 1-based row number within each group."""
        return self.running_sum(name, F.lit(1))

    def size(self, name: str) -> OrderedGroups:
        """Add the row count of each group."""
        return self.sums({}, {name: F.lit(1)})

    def sums(
        self, running: Mapping[str, Column], totals: Mapping[str, Column]
    ) -> OrderedGroups:
        """Add ``running`` sums (including the current row) and group ``totals`` of non-null values in one pass."""
        values = {**running, **totals}
        start = Window.unboundedPreceding
        end = Window.unboundedFollowing

        def build_struct(build_field: Callable[[str], Column]) -> Column:
            return F.struct(*(build_field(name).alias(name) for name in values))

        def sum_over(
            window: WindowSpec, get_value: Callable[[str], Column], running_end: int
        ) -> Column:
            frames = {
                name: window.rowsBetween(start, running_end if name in running else end)
                for name in values
            }
            return build_struct(lambda name: F.sum(get_value(name)).over(frames[name]))

        with_sums = self._add(
            "_sums",
            within=lambda window: sum_over(window, values.get, 0),
            summarize=lambda blocks: blocks.groupBy(_BLOCK).agg(
                build_struct(lambda name: F.sum(values[name])).alias(_CARRY)
            ),
            across=lambda window: sum_over(window, F.col(_CARRY).getField, -1),
            combine=lambda local, carry, window: build_struct(
                lambda name: (
                    local[name] + F.zeroifnull(carry[name])
                    if name in running
                    else carry[name]
                )
            ),
        )
        return with_sums.project(lambda df: df.select("*", "_sums.*").drop("_sums"))

    def running_sum(self, name: str, value: Column) -> OrderedGroups:
        """Add the sum of a non-null ``value`` up to and including the current row."""
        return self._running(
            name, value, F.sum, lambda local, carry: local + F.zeroifnull(carry)
        )

    def running_min(self, name: str, value: Column) -> OrderedGroups:
        """Add the minimum non-null ``value`` up to and including the current row."""
        return self._running(name, value, F.min, F.least)

    def running_max(self, name: str, value: Column) -> OrderedGroups:
        """Add the maximum non-null ``value`` up to and including the current row."""
        return self._running(name, value, F.max, F.greatest)

    def count_since(self, name: str, condition: Column, reset: Column) -> OrderedGroups:
        """Add the count of rows matching ``condition`` from the last ``reset`` row to the current row, inclusive."""
        increment = condition.cast("int")
        total = F.col("_total")
        with_offset = self.running_sum("_total", increment).running_max(
            name, F.when(reset, total - increment).otherwise(0)
        )
        return with_offset.project(
            lambda df: df.withColumn(name, total - F.col(name)).drop("_total")
        )

    def streak(self, name: str, condition: Column) -> OrderedGroups:
        """Add the count of consecutive rows matching ``condition`` that end at this row; 0 if it does not match."""
        return self.count_since(name, condition, ~condition)

    def next_value(self, name: str, value: Column) -> OrderedGroups:
        """Add the next row's ``value``, or null for the last row of a group."""

        def get_first_per_block(blocks: DataFrame) -> DataFrame:
            ranked = blocks.withColumn(
                "_place", F.row_number().over(self._window(_BLOCK))
            )
            return ranked.filter("_place = 1").select(_BLOCK, value.alias(_CARRY))

        return self._add(
            name,
            within=lambda window: F.lead(value).over(window),
            summarize=get_first_per_block,
            across=lambda window: F.lead(_CARRY).over(window),
            combine=lambda local, carry, window: F.nvl2(
                F.lead(F.lit(True)).over(window), local, carry
            ),
        )

    def _running(
        self,
        name: str,
        value: Column,
        aggregate: Callable[[Column | str], Column],
        merge: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        return self._add(
            name,
            within=lambda window: aggregate(value).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            summarize=lambda blocks: blocks.groupBy(_BLOCK).agg(
                aggregate(value).alias(_CARRY)
            ),
            across=lambda window: aggregate(_CARRY).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            combine=lambda local, carry, window: merge(local, carry),
        )

    def _add(
        self,
        name: str,
        within: Callable[[WindowSpec], Column],
        summarize: Callable[[DataFrame], DataFrame],
        across: Callable[[WindowSpec], Column],
        combine: Callable[[Column, Column, WindowSpec], Column],
    ) -> OrderedGroups:
        """Add a column by evaluating ``within`` over each group's window.

        For split groups, ``summarize`` reduces each block to one row, ``across`` computes each block's carry-over
        from those summaries, and ``combine`` merges the carry-over with the block-local value.
        """
        ordinary, split = self.ordinary, self.split
        if ordinary is not None:
            ordinary = ordinary.withColumn(name, within(self._window(*self.keys)))
        if split is not None:
            # Range boundaries are resampled on every evaluation, so materialize to keep block assignments stable.
            blocks = materialize(split)
            window = self._window(_BLOCK)
            group_window = Window.partitionBy(
                *(F.col(_BLOCK)[key] for key in self.keys)
            ).orderBy(_BLOCK)
            carries = summarize(blocks).withColumn(_CARRY, across(group_window))
            value = combine(within(window), F.col(_CARRY), window)
            split = blocks.join(carries, _BLOCK).withColumn(name, value).drop(_CARRY)
        return replace(self, ordinary=ordinary, split=split)

    def _window(self, *keys: str) -> WindowSpec:
        return Window.partitionBy(*keys).orderBy(*self.order)


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    name: str,
    distinct: bool = False,
) -> DataFrame:
    """Add a consecutive, 1-based row number within each group as the column ``name``.

    With ``distinct``, ``order`` must contain only column names, and each group is deduplicated on those columns.
    """
    groups = OrderedGroups.of(df, keys, order).project(lambda part: part.drop(_BLOCK))
    if distinct:
        # Duplicates are adjacent in their sorted range partition, so dropping them needs no shuffle or hash table.
        groups = groups.project(
            lambda part: top_n_per_key(part, [*keys, *order], order, 1, "_copy").drop(
                "_copy"
            )
        )
    ordinary = replace(groups, split=None).position(name).ordinary
    split = (
        None
        if groups.split is None
        else _number_range_partitions(groups.split, keys, order, name)
    )
    return replace(groups, ordinary=ordinary, split=split).rows()


def _number_range_partitions(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], name: str
) -> DataFrame:
    """Number rows already range-partitioned by ``keys`` and ``order``, avoiding the extra shuffle of a window.

    Each task assigns consecutive ids to its sorted rows, so ids and row numbers differ by a fixed offset per block.
    """
    id_columns = {
        "_range": F.spark_partition_id(),
        "_id": F.monotonically_increasing_id(),
    }
    indexed = materialize(
        df.sortWithinPartitions(*keys, *order).withColumns(id_columns)
    )
    blocks = indexed.groupBy("_range", *keys).agg(
        F.count("*").alias("_size"), F.max("_id").alias("_last_id")
    )
    last_row_number = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_range"))
    offsets = blocks.select(
        F.struct("_range", *keys).alias(_BLOCK),
        (last_row_number - F.col("_last_id")).alias(_CARRY),
    )
    same_block = [
        F.col(key).eqNullSafe(F.col(_BLOCK)[key]) for key in ("_range", *keys)
    ]
    row_number = F.col("_id") + F.col(_CARRY)
    return (
        indexed.join(broadcast_if_small(offsets), same_block)
        .withColumn(name, row_number)
        .drop(*id_columns, _BLOCK, _CARRY)
    )
