import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sievehouse.operators.components import connected_components
from sievehouse.operators.pagerank import pagerank
from tests.builders import create_df

_RNG = random.Random(0)
_GRAPHS = {
    "chain": [(node, node + 1) for node in range(300)],
    "star": [(0, node) for node in range(300)],
    "sparse": [(_RNG.randrange(400), _RNG.randrange(400)) for _ in range(200)],
    "odd": [
        (1, 2),
        (2, 1),
        (2, 3),
        (3, 1),
        (4, 4),
        (5, None),
        (None, 6),
        (None, None),
        (-(2**63), 2**63 - 1),
    ],
    "empty": [],
}


def _compute_reference_components(edges: list[tuple]) -> set[frozenset]:
    components = set()
    for edge in edges:
        endpoints = frozenset(edge) - {None}
        overlapping = {component for component in components if component & endpoints}
        components = components - overlapping | {endpoints.union(*overlapping)}
    return components - {frozenset()}


def _collect_components(
    spark, edges: list[tuple], node_type: str, **options
) -> set[frozenset]:
    components_df = connected_components(
        create_df(spark, edges, f"a {node_type}, b {node_type}"), **options
    )
    assert components_df.count() == components_df.select("node").distinct().count()
    return {
        frozenset(nodes)
        for _, nodes in components_df.groupBy("component")
        .agg(F.collect_list("node"))
        .collect()
    }


@pytest.mark.parametrize("shape", _GRAPHS)
def test_connected_components_merge_across_chunks(spark, shape):
    assert _collect_components(
        spark, _GRAPHS[shape], "bigint", links_per_chunk=16
    ) == _compute_reference_components(_GRAPHS[shape])


def test_connected_components_support_string_nodes(spark):
    edges = [("a", "é"), ("é", ""), ("A", "b")]
    assert _collect_components(spark, edges, "string") == _compute_reference_components(
        edges
    )


def test_pagerank_matches_power_iteration(spark):
    edges = [(0, 1, 5), (0, 2, 1), (0, 3, 1), (2, 3, 2), (4, 5, 1)]
    weights = np.zeros((6, 6))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    expected = np.full(6, 1 / 6)
    for _ in range(5):
        expected = 0.15 / 6 + 0.85 * weights @ (expected / weights.sum(axis=0))

    ranked = sorted(
        pagerank(
            create_df(spark, edges, "a int, b int, weight int"), iterations=5
        ).collect()
    )
    assert [row.strength for row in ranked] == list(weights.sum(axis=0))
    assert [row.score for row in ranked] == pytest.approx(expected, rel=1e-12)
