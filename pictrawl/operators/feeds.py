"""Per-key row selection that tolerates data skew, such as one key holding a third of all rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Spark's default for spark.sql.optimizer.windowGroupLimitThreshold.
MAX_WINDOW_GROUP_LIMIT = 1000


def earliest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return ``value_cols`` from each key's first row by ``order_by``. Partially aggregated before the shuffle."""
    return _select_per_key(F.min_by, df, keys, order_by, value_cols)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return ``value_cols`` from each key's last row by ``order_by``, including nulls."""
    return _select_per_key(F.max_by, df, keys, order_by, value_cols)


def _select_per_key(
    agg_fn: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    selected_row = agg_fn(F.struct(*value_cols), F.struct(*order_by))
    return df.groupBy(*keys).agg(selected_row.alias("chosen")).select(*keys, "chosen.*")


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n: int,
    row_number_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``row_number_col``.

    For ``n`` up to ``MAX_WINDOW_GROUP_LIMIT``, Spark also applies the limit in each task before the shuffle,
    so the remaining rows of a hot key are never shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(row_number_col, row_number).filter(F.col(row_number_col) <= n)


def explode_values(
    df: DataFrame, array_col: Column | str, output_col: str, keep_empty: bool = False
) -> DataFrame:
    """Return one row per non-null element. With ``keep_empty``, keep nulls and emit one null for an empty array.

    A plain ``explode`` makes Spark filter on the array's size first, which evaluates an expensive array twice.
    """
    exploded = df.withColumn(output_col, F.explode_outer(array_col))
    return exploded if keep_empty else exploded.filter(F.col(output_col).isNotNull())
