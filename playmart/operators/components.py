"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows logarithmically with path length. No step collects a node's
neighbours: each is an aggregation and a join that tolerates skew from high-degree nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from playmart import scratch
from playmart.operators.joins import lookup


def find_connected_components(
    edge_list: DataFrame, scratch_dir: str | None = None
) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the minimum node in its component.

    Roots and isolated nodes are omitted. Each iteration is materialized in the temporary directory
    `scratch_dir` if one is given; otherwise only the final result is kept in scratch storage.
    """
    if scratch_dir is None:
        with scratch.temporary_folder(edge_list.sparkSession) as temp_dir:
            return scratch.materialize(find_connected_components(edge_list, temp_dir))
    edges = (
        edge_list.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    edges = scratch.materialize(edges.distinct(), scratch_dir)
    while not _has_converged(edges):
        edges = scratch.materialize(
            _small_star(scratch.materialize(_large_star(edges), scratch_dir)),
            scratch_dir,
        )
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's minimum neighbour. Edges always point from the larger `node` to the smaller `root`."""
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its root's minimum neighbour, if the root has a smaller neighbour."""
    root_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = lookup(edges, root_neighbours, ["root"], "left", spread_by=["node"])
    return joined.selectExpr("node", "coalesce(least, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its other roots to its minimum root."""
    joined = lookup(edges, _min_neighbours(edges), ["node"], spread_by=["root"])
    return joined.selectExpr(
        "IF(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has an outgoing edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    return (
        endpoints.groupBy("id")
        .agg(expr("bool_or(points) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )
