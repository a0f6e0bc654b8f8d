"""Compare connected components and PageRank with small in-memory reference computations."""

import random
from collections import Counter

import numpy as np
import pytest

from playmart.operators.components import find_connected_components
from playmart.operators.pagerank import pagerank
from tests.support import to_multiset


def test_connected_components_of_long_chain_star_and_cycle(spark):
    nodes = random.Random(2).sample(range(1000), 300)
    chain = nodes[:200]
    star = nodes[200:290]
    cycle = nodes[290:]
    edges = [
        *zip(chain, chain[1:]),
        *[(max(star), node) for node in star],
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    actual_df = find_connected_components(
        spark.createDataFrame([*edges, *edges[:5], (5000, 5000)], "a int, b int")
    )
    components = (chain, star, cycle)
    expected = [
        (node, min(component))
        for component in components
        for node in component
        if node > min(component)
    ]
    assert to_multiset(actual_df) == Counter(expected)


@pytest.mark.parametrize("iterations", [1, 7])
def test_pagerank_with_hub_dangling_and_isolated_nodes(spark, iterations):
    rng = np.random.default_rng(4)
    weights = rng.integers(1, 9, (40, 40)) * (rng.random((40, 40)) < 0.1)
    weights[0] = 3
    weights[30:] = 0
    weights[:, 36:] = 0
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / 40
    )
    expected = np.full(40, 1 / 40)
    for _ in range(iterations):
        expected = 0.15 / 40 + 0.85 * expected @ transition_matrix

    edges = [
        (int(src), int(dst), int(weights[src, dst]))
        for src, dst in zip(*weights.nonzero())
    ]
    edges = spark.createDataFrame(edges, "source bigint, target bigint, weight bigint")
    actual = (
        pagerank(spark.range(40).toDF("node"), edges, iterations, 0.85)
        .orderBy("node")
        .collect()
    )
    assert [row.score for row in actual] == pytest.approx(expected, rel=1e-12)
