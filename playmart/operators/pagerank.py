"""Weighted PageRank.

In each iteration a node passes part of its score along its outgoing edges. The remainder, or the whole
score for a dangling node, is redistributed uniformly. This teleport share is stored as the score of a
virtual pool node, so each iteration is a single join and aggregation with no total to collect in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from playmart import scratch
from playmart.operators.joins import lookup_columns, repeated_lookup
from playmart.operators.numbering import write_with_ordered_ids

_POOL_NODE_ID = "-1L"
_ITERATIONS_PER_WRITE = 5


@scratch.tidy
def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute each `node`'s PageRank `score` from `edges` with `source`, `target` and `weight` columns.

    Scores start uniform and sum to 1. Edges are partitioned once, with high-degree nodes salted; after
    that only the scores are shuffled.
    """
    spark = nodes.sparkSession
    edges = scratch.materialize(edges)
    out_weights = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("outflow")
    )
    nodes = write_with_ordered_ids(nodes.join(out_weights, "node", "left"), "id")
    node_count, source_count = nodes.selectExpr("count(*)", "count(outflow)").first()
    if not node_count:
        return nodes.select("node", lit(0.0).alias("score"))

    initial_pool_score = (1 - damping * source_count / node_count) / node_count
    scores = nodes.selectExpr("id", f"{1 / node_count}D AS score")
    scores = scores.union(spark.sql(f"SELECT {_POOL_NODE_ID}, {initial_pool_score}D"))

    transitions = scratch.materialize(
        _build_transition_weights(nodes, edges, node_count, damping)
    )
    with repeated_lookup(transitions, ["id"], spread_by=["target"]) as join_transitions:
        for iteration in range(1, iterations + 1):
            contributions = join_transitions(scores).groupBy(col("target").alias("id"))
            scores = contributions.agg(expr("sum(score * share) AS score"))
            if iteration % _ITERATIONS_PER_WRITE == 0 or iteration == iterations:
                scores = scratch.materialize(scores)
    return nodes.join(scores, "id").select("node", "score")


def _build_transition_weights(
    nodes: DataFrame, edges: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Compute the `share` of each `id`'s score that contributes to a `target`'s next score."""
    edge_transitions = lookup_columns(edges, nodes, ["source", "target"]).selectExpr(
        "source_id AS id",
        "target_id AS target",
        f"{damping}D * weight / source_outflow AS share",
        "target_outflow",
    )
    to_nodes = edge_transitions.union(
        nodes.selectExpr(_POOL_NODE_ID, "id", "1D", "outflow")
    )
    # The next pool gets the total score minus what the receiving nodes will pass along their own edges.
    pool_deductions = to_nodes.filter("target_outflow IS NOT NULL").selectExpr(
        "id", f"-{damping}D * share"
    )
    to_pool = (
        nodes.selectExpr("id", "1D AS share")
        .union(pool_deductions)
        .groupBy("id")
        .agg((F.sum("share") / node_count).alias("share"))
    )
    return to_nodes.drop("target_outflow").union(
        to_pool.selectExpr("id", _POOL_NODE_ID, "share")
    )
