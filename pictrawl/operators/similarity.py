"""Exact similarity joins on colour signatures.

A signature is the six columns of ``SIGNATURE``, and two are close if their squared Euclidean distance is below
the row's ``threshold``. Space is partitioned into cubic cells a few radii wide. Each point has one home cell and
is replicated to the others within its radius, so an equi-join on the cell finds every close pair exactly once.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pictrawl.operators.joins import lookup_join
from pictrawl.schemas import SIGNATURE
from pictrawl.session import shuffle_partitions
from pictrawl.workspace import materialize

DUPLICATE_THRESHOLD = 0.2
POINTS_PER_LANE = 256

# Slightly more than one radius, so that no neighbouring cell is missed due to floating-point error.
_RADIUS_MARGIN_FACTOR = 1.000001


class Grid(NamedTuple):
    """A grid of cells ``side`` radii wide, offset by ``shift`` cell widths. Each ``scope`` has its own cells."""

    side: float = 4.0
    shift: float = 0.5

    def _index(self, axis: int, offset_radii: float = 0.0) -> str:
        # Stagger the axes: grey images have equal values on several, and would cross all those boundaries at once.
        shift = (self.shift + axis / (len(SIGNATURE) + 1)) % 1
        return f"floor(({SIGNATURE[axis]} / sqrt(threshold) + {offset_radii}D) / {self.side}D + {shift}D)"

    def home_cell(self, scope: Sequence[str]) -> Column:
        """Return the hash of the cell that contains the row's signature."""
        return F.xxhash64(
            *scope,
            "threshold",
            *(F.expr(self._index(axis)) for axis in range(len(SIGNATURE))),
        )

    def nearby_cells(self, points: DataFrame, scope: Sequence[str]) -> DataFrame:
        """Replicate each point to every ``cell`` that could contain a close point, including its home cell."""
        index_columns = [f"_{name}_index" for name in SIGNATURE]
        explode_exprs = (
            f"explode(sequence({self._index(axis, -_RADIUS_MARGIN_FACTOR)}, {self._index(axis, _RADIUS_MARGIN_FACTOR)})) AS {index}"
            for axis, index in enumerate(index_columns)
        )
        cell = F.xxhash64(*scope, "threshold", *index_columns)
        return (
            points.selectExpr("*", *explode_exprs)
            .withColumn("cell", cell)
            .drop(*index_columns)
        )


def with_threshold(points: DataFrame, *thresholds: float) -> DataFrame:
    """Add the ``threshold`` column required by the similarity joins, with one row per point and threshold."""
    if not thresholds or min(thresholds) <= 0:
        raise ValueError(f"thresholds must be positive, not {thresholds}")
    values = sorted(set(map(float, thresholds)))
    return points.withColumn(
        "threshold", F.explode(F.lit(values)) if len(values) > 1 else F.lit(values[0])
    )


def _index_by_cell(points: DataFrame, scope: Sequence[str]) -> DataFrame:
    return points.select(Grid().home_cell(scope), "*").toDF(
        "cell", *(f"other_{name}" for name in points.columns)
    )


def _filter_within_threshold(candidates: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Keep pairs whose distance is below the threshold, rechecking the scope because cell hashes can collide."""
    distance = F.expr(
        " + ".join(
            f"({name} - other_{name}) * ({name} - other_{name})" for name in SIGNATURE
        )
    )
    same_scope = " AND ".join(
        f"{name} <=> other_{name}" for name in (*scope, "threshold")
    )
    return candidates.withColumn("distance", distance).filter(
        f"IF(distance < threshold, {same_scope}, false)"
    )


def sparse_similarity_join(
    points: DataFrame,
    sparse: DataFrame,
    scope: Sequence[str] = (),
    sparse_is_smaller: bool = False,
) -> DataFrame:
    """Join each of ``points`` to every close row of ``sparse``, adding ``other_*`` columns and the ``distance``.

    No two rows of ``sparse`` may be close to each other. This bounds their number per cell, so the cost stays
    linear in ``points`` regardless of skew. The smaller side is replicated to its nearby cells.
    """
    if sparse_is_smaller:
        replicated = (
            Grid()
            .nearby_cells(sparse, scope)
            .toDF(*(f"other_{name}" for name in sparse.columns), "cell")
        )
        candidates = points.withColumn("cell", Grid().home_cell(scope)).join(
            replicated, "cell"
        )
    else:
        candidates = (
            Grid()
            .nearby_cells(points, scope)
            .join(_index_by_cell(sparse, scope), "cell")
        )
    return _filter_within_threshold(candidates, scope).drop("cell")


def _salted_join(
    left: DataFrame, right: DataFrame, place: str, size: Column
) -> DataFrame:
    """Join ``left`` and ``right`` on the key column ``place``, where ``size`` is the key's row count in ``right``.

    The right rows of a skewed key are salted into buckets of bounded size, which different tasks process.
    """
    n_buckets = F.ceil(size / POINTS_PER_LANE)

    def repartition_with_salt(df: DataFrame, salt: Column) -> DataFrame:
        # Set the partition count explicitly, or AQE would coalesce the buckets because their input is small.
        return df.withColumn("lane", salt).repartition(
            shuffle_partitions(df.sparkSession), place, "lane"
        )

    left = repartition_with_salt(left, F.explode(F.sequence(F.lit(0), n_buckets - 1)))
    right = repartition_with_salt(
        right, F.pmod(F.xxhash64("other_file_path"), n_buckets)
    )
    return left.join(right, [place, "lane"]).drop(place, "lane")


def _find_similar_group_pairs(groups: DataFrame) -> DataFrame:
    """Return every close pair of ``groups`` once, including self-pairs."""
    indexed = _index_by_cell(groups, ())
    skewed_cells = (
        indexed.groupBy("cell")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") > POINTS_PER_LANE)
    )
    join_sides = (
        lookup_join(df, skewed_cells, ["cell"], "left")
        for df in (Grid().nearby_cells(groups, ()), indexed)
    )
    candidates = _salted_join(*join_sides, "cell", F.coalesce("n", F.lit(1)))
    return _filter_within_threshold(candidates, ()).filter(
        "file_path <= other_file_path"
    )


def similarity_self_join(points: DataFrame) -> DataFrame:
    """Return every close pair of rows once, with its ``distance``. The row with the later path is ``other_*``.

    Only distinct signatures are compared, then matches are expanded into row pairs. The signature and the
    threshold are not returned. ``points`` is read several times, so it should be materialized.
    """
    keys = (*SIGNATURE, "threshold")
    payload_columns = [name for name in points.columns if name not in keys]

    def point_key(prefix: str) -> Column:
        return F.array(*(prefix + key for key in keys)).alias(f"{prefix}point")

    groups = materialize(
        points.groupBy(*keys).agg(
            F.min("file_path").alias("file_path"), F.count("*").alias("size")
        )
    )
    group_pairs = _find_similar_group_pairs(groups).filter(
        "file_path != other_file_path OR size > 1"
    )
    keyed_rows = points.select(
        point_key(""), "file_path", F.struct(*payload_columns).alias("row")
    )
    left = keyed_rows.join(
        group_pairs.select(
            point_key(""), point_key("other_"), "other_size", "distance"
        ),
        "point",
    )
    right = lookup_join(keyed_rows, groups.select(point_key(""), "size"), ["point"])
    right = right.toDF(*(f"other_{name}" for name in right.columns))
    left = left.withColumn("are_copies", F.col("point") == F.col("other_point"))
    in_order = F.col("file_path") < F.col("other_file_path")
    pairs = _salted_join(left, right, "other_point", F.col("other_size")).filter(
        in_order | ~F.col("are_copies")
    )
    ordered = F.when(in_order, F.array("row", "other_row")).otherwise(
        F.array("other_row", "row")
    )
    first_columns = (ordered[0][name].alias(name) for name in payload_columns)
    return pairs.select(
        *first_columns,
        *(ordered[1][name].alias(f"other_{name}") for name in payload_columns),
        "distance",
    )
