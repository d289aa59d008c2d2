"""Greedy near-duplicate removal: in path order, keep each image that is not close to an already kept image.

The result matches a sequential scan exactly, but close pairs are never enumerated, so the cost of a large
group of duplicates or near-duplicates is linear rather than quadratic:

1. Images with equal signatures are deduplicated into one point, identified by the first file path.
2. In each pass, every tile (grid cell) scans its undecided points in order, including halo points replicated
   from neighbouring tiles. A point's home tile holds all its earlier neighbours, so the point is decided
   unless it depends on a halo point that is still undecided.
3. An oversized tile scans only its earliest points. Of the rest, those close to a newly kept point are
   removed by a single distributed join.
4. Undecided points go into the next pass, on a shifted grid: finer if a tile was oversized, coarser otherwise.

The earliest undecided point is always decided, which guarantees termination, typically in two or three passes.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pictrawl.operators.feeds import top_n_per_key
from pictrawl.operators.joins import lookup_join
from pictrawl.operators.similarity import (
    DUPLICATE_THRESHOLD,
    Grid,
    sparse_similarity_join,
    with_threshold,
)
from pictrawl.schemas import SIGNATURE
from pictrawl.workspace import materialize

POINTS_PER_TILE = 20_000

_OPEN, _KEPT, _REMOVED = 0, 1, 2
_LANDMARKS_PER_TILE = 50
_FIRST_SIDE = 32.0
_FINEST_SIDE = 8.0
_COARSEST_SIDE = 2.0**20
# Shifting by the golden ratio ensures that cell boundaries never repeat across passes.
_SHIFT_STEP = 0.6180339887


def distinct_signatures(images: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return one row per scope and signature, with its first ``file_path`` and its file count ``n_files``."""
    return images.groupBy(*SIGNATURE, *scope).agg(
        F.min("file_path").alias("file_path"), F.count("*").alias("n_files")
    )


def _deduplicate_tiles(
    thresholds: pa.Array, at_home: pa.Array, *signatures: pa.Array
) -> pa.Array:
    """Return the state of every point in each tile. Each input row is one tile, with its points in path order.

    Projection never increases distance, so a point in its home tile is compared only with points whose
    projections onto the diagonal are nearby. Projections are offset per tile so that tiles do not overlap.
    """
    points = np.column_stack([axis.flatten() for axis in signatures])
    tile_sizes = at_home.value_lengths().to_numpy()
    in_home_tile = at_home.flatten().to_numpy(zero_copy_only=False)
    point_thresholds = np.repeat(thresholds.to_numpy(), tile_sizes)
    radii = np.sqrt(point_thresholds) * 1.001 + 1e-6
    projections = points.sum(axis=1) / np.sqrt(len(signatures))
    projections += (
        np.repeat(np.arange(len(tile_sizes)), tile_sizes)
        * 3
        * np.max(np.abs(projections) + radii, initial=0)
    )
    sort_order = np.argsort(projections)
    starts, ends = np.searchsorted(
        projections[sort_order], [projections - radii, projections + radii]
    )

    states = np.where(in_home_tile & (ends - starts == 1), _KEPT, _OPEN).astype(np.int8)
    for index in np.flatnonzero(in_home_tile & (states == _OPEN)):
        if states[index] == _OPEN:
            candidates = sort_order[starts[index] : ends[index]]
            candidates = candidates[states[candidates] == _OPEN]
            matches = candidates[
                np.square(points[candidates] - points[index]).sum(axis=1)
                < point_thresholds[index]
            ]
            if matches.min() == index:
                states[matches], states[index] = _REMOVED, _KEPT
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, tile_sizes.cumsum()], pa.int32()), pa.array(states)
    )


def _limit_points_per_tile(tiled_points: DataFrame) -> DataFrame:
    """Keep the points of each ``cell`` up to the cutoff ``last_path``, which is null if all of them fit.

    Landmark points are sampled by hash, and an oversized tile is truncated at the landmark preceded by about
    ``POINTS_PER_TILE`` points. Only the sample is sorted, so no task has to sort an entire oversized tile.
    """
    sample_interval = POINTS_PER_TILE // _LANDMARKS_PER_TILE
    landmarks = tiled_points.filter(
        F.pmod(F.xxhash64("file_path"), F.lit(sample_interval)) == 0
    )
    ranked = top_n_per_key(
        landmarks, ["cell"], ["file_path"], _LANDMARKS_PER_TILE, "place"
    )
    cutoffs = ranked.filter(F.col("place") == _LANDMARKS_PER_TILE).selectExpr(
        "cell", "file_path AS last_path"
    )
    return lookup_join(tiled_points, cutoffs, ["cell"], "left").filter(
        "last_path IS NULL OR file_path <= last_path"
    )


def _one_pass(
    points: DataFrame, scope: Sequence[str], grid: Grid, are_few: bool
) -> DataFrame:
    """Run one pass, adding each point's ``state`` and whether it was scanned in an oversized tile (``crowded``)."""
    tiled_points = grid.nearby_cells(points, scope).withColumn(
        "at_home", F.col("cell") == grid.home_cell(scope)
    )
    member = F.struct(
        "file_path",
        *(name for name in points.columns if name != "file_path"),
        "at_home",
    )
    selected = (
        tiled_points.withColumn("last_path", F.lit(None))
        if are_few
        else _limit_points_per_tile(tiled_points)
    )
    deduplicate_udf = F.arrow_udf(_deduplicate_tiles, "array<tinyint>")
    tile_states = (
        selected.groupBy(
            *scope, "threshold", "cell", F.col("last_path").isNotNull().alias("crowded")
        )
        .agg(F.sort_array(F.collect_list(member)).alias("members"))
        .withColumn(
            "state",
            deduplicate_udf(
                "threshold", *(f"members.{name}" for name in ("at_home", *SIGNATURE))
            ),
        )
        .select("crowded", F.inline(F.arrays_zip("members", "state")))
        .select("members.*", "state", "crowded")
    )
    default_states = points.withColumns(
        {"state": F.lit(_OPEN), "crowded": F.lit(False)}
    )
    return (
        tile_states.drop("at_home")
        .unionByName(default_states)
        .groupBy(*points.columns)
        .agg(F.max("state").alias("state"), F.max("crowded").alias("crowded"))
    )


def _filter_by_state(points: DataFrame, state: int) -> DataFrame:
    return points.filter(F.col("state") == state).drop("state", "crowded")


def _mark_near_duplicates(
    points: DataFrame, kept_points: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Set ``state`` to ``_REMOVED`` for points close to any of ``kept_points``, and to ``_OPEN`` otherwise."""
    duplicates = sparse_similarity_join(points, kept_points, scope).select(
        *points.columns, F.lit(_REMOVED).alias("state")
    )
    states = duplicates.unionByName(points.withColumn("state", F.lit(_OPEN)))
    return states.groupBy(*points.columns).agg(F.max("state").alias("state"))


def _next_grid(grid: Grid, are_few: bool, has_oversized_tile: bool) -> Grid:
    if are_few:
        side = _COARSEST_SIDE
    else:
        side = (
            max(grid.side / 2, _FINEST_SIDE)
            if has_oversized_tile
            else min(grid.side * 2, _COARSEST_SIDE)
        )
    return Grid(side, (grid.shift + _SHIFT_STEP) % 1)


def split_kept_and_removed(
    points: DataFrame, scope: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame, bool]:
    """Greedily deduplicate points (``file_path``, the signature, ``threshold``) within each scope.

    Returns the kept points, the removed points, and whether fewer points were kept than removed.
    """
    undecided = materialize(points)
    grid = Grid(_FIRST_SIDE)
    are_few = False
    pass_results = []
    n_points = n_kept = 0
    while True:
        states = materialize(_one_pass(undecided, scope, grid, are_few))
        counts = (F.count_if(F.col("state") == state) for state in (_OPEN, _KEPT))
        n_input, n_undecided, n_newly_kept, has_oversized_tile = states.agg(
            F.count("*"), *counts, F.max("crowded")
        ).first()
        n_points = max(n_points, n_input)
        n_kept = n_kept + n_newly_kept
        pass_results.append(states.drop("crowded"))
        if n_undecided and has_oversized_tile:
            states = materialize(
                _mark_near_duplicates(
                    _filter_by_state(states, _OPEN),
                    _filter_by_state(states, _KEPT),
                    scope,
                )
            )
            n_undecided = _filter_by_state(states, _OPEN).count()
            pass_results.append(states)
        if not n_undecided:
            all_states = reduce(DataFrame.unionByName, pass_results)
            return (
                _filter_by_state(all_states, _KEPT),
                _filter_by_state(all_states, _REMOVED),
                2 * n_kept < n_points,
            )
        undecided = _filter_by_state(states, _OPEN)
        are_few = n_undecided < POINTS_PER_TILE
        grid = _next_grid(grid, are_few, has_oversized_tile)


def join_kept_neighbours(points: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Join each point to every kept point close to it, as ``kept_path``. A kept point matches only itself."""
    kept_points, removed_points, kept_is_smaller = split_kept_and_removed(points, scope)
    matches = sparse_similarity_join(
        removed_points, kept_points, scope, kept_is_smaller
    )
    pairs = matches.select(*points.columns, F.col("other_file_path").alias("kept_path"))
    return pairs.unionByName(kept_points.withColumn("kept_path", F.col("file_path")))


def with_canonical_path(
    images: DataFrame, threshold: float = DUPLICATE_THRESHOLD, scope: Sequence[str] = ()
) -> DataFrame:
    """Add ``keeper``, the path of the first kept image close to each image. A kept image gets its own path."""
    points = with_threshold(distinct_signatures(images, scope), threshold)
    join_keys = [*SIGNATURE, *scope]
    canonical_paths = (
        join_kept_neighbours(points, scope)
        .groupBy(*join_keys)
        .agg(F.min("kept_path").alias("keeper"))
    )
    return lookup_join(images, canonical_paths, join_keys)
