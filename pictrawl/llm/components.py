"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Each step is a per-node minimum, partially aggregated before the shuffle, and a join that adaptive query execution
can split. No task has to collect all of a node's neighbours, and a chain converges in a logarithmic number of steps.
Between steps, edges are contracted locally within each partition, which eliminates most iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pictrawl.llm.counted import ROWS_PER_TASK, Counted
from pictrawl.operators.joins import lookup_join


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Rewrite the edges so that each node points to the minimum node in its component, preserving connectivity."""
    nodes, endpoints = np.unique(
        [edges["node"].to_numpy(), edges["root"].to_numpy()], return_inverse=True
    )
    parents = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_roots = np.flatnonzero(parents != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes[non_roots], "root": nodes[parents[non_roots]]}
    )


def _contract_edges(edges: DataFrame, n_edges: int, edges_per_task: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_task:
                yield _to_star_edges(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield _to_star_edges(pa.Table.from_batches(buffer))

    repartitioned = edges.repartition(n_edges // edges_per_task + 1)
    return repartitioned.mapInArrow(contract_partition, "node bigint, root bigint")


def _get_min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its smaller endpoint."""
    joined = lookup_join(
        edges, _get_min_roots(edges).withColumnRenamed("node", "root"), ["root"], "left"
    )
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    source = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        lookup_join(edges, _get_min_roots(edges), ["node"])
        .select(source.alias("node"), F.col("least").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("n_edges")
    )
    return degrees.filter("points = 1 and n_edges > 1").count() == 0


def connected_components(
    input_edges: DataFrame, edges_per_task: int = ROWS_PER_TASK
) -> Counted:
    """Map each ``node`` of a two-column integer edge list to its ``root``, the minimum node in its component.

    Root nodes have no output row. Duplicate edges and self-loops do not affect the result.
    """
    edges = Counted.of(
        _contract_edges(
            input_edges.toDF("node", "root"), input_edges.count(), edges_per_task
        )
    )
    while not _is_star_forest(edges.rows):
        edges = Counted.of(
            _contract_edges(
                _small_star_step(_large_star_step(edges.rows)),
                edges.n_rows,
                edges_per_task,
            )
        )
    return edges
