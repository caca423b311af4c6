"""Collapse dense clusters of near-identical vectors so their edges can be counted without enumerating them.

All vectors within half the threshold angle of a center form a clique. Each such cluster is a single ball in the
neighbour graph, so the graph does not grow quadratically even if a third of all rows are duplicates.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievehouse.llm.common.tables import store
from sievehouse.llm.dedup.balls import (
    BALL_SCHEMA,
    pairwise_angles,
    iter_blocks,
    build_centers_array,
    sort_by_projection_trees,
    to_scaled_matrix,
    quantize,
    l2_normalize,
)
from sievehouse.operators.joins import Lookup

# Offset the seeds so that clustering uses different projection trees from the neighbour search.
_FIRST_TREE = 1_000_000


class ClusteringResult(NamedTuple):
    """All ``balls`` after clustering, with the cluster assignments.

    ``members`` maps each clustered ``vec_id`` to its cluster's ``node`` and its ``tile``, a size-bounded subset of
    the cluster.
    """

    balls: DataFrame
    members: DataFrame


def cluster_dense_vectors(
    singletons_df: DataFrame, max_radius: float, min_crowd: int, block_size: int
) -> ClusteringResult:
    """Form clusters of at least ``min_crowd`` vectors within each block, then merge clusters until progress stalls."""
    merged_df = _merge_in_blocks(
        singletons_df, _FIRST_TREE, max_radius, min_crowd, block_size
    )
    unclustered_df = merged_df.filter("weight = 1")
    clusters_df = merged_df.filter("weight > 1")
    members_df = clusters_df.select(
        F.explode("parts").alias("vec_id"), F.col("node").alias("tile"), "node"
    )
    n_new_clusters = clusters_df.count()
    for seed in count(_FIRST_TREE + 1):
        if n_new_clusters < min_crowd:
            break
        clusters_df = _merge_in_blocks(
            clusters_df, seed, max_radius, min_crowd=2, block_size=block_size
        )
        parent_lookup = Lookup(
            clusters_df.select(
                F.col("node").alias("parent"), F.explode("parts").alias("node")
            ),
            ["node"],
        )
        members_df = store(
            parent_lookup.join_to(members_df, ["vec_id"]).select(
                "vec_id", "tile", F.col("parent").alias("node")
            )
        )
        n_new_clusters = clusters_df.filter("size(parts) > 1").count()
    return ClusteringResult(
        unclustered_df.unionByName(clusters_df).drop("parts"), members_df
    )


def join_tile_pairs(pairs_df: DataFrame, tiles_df: DataFrame) -> DataFrame:
    """Return ``a``, ``b``, ``vectors_a`` and ``vectors_b`` for the cross product of each node pair's tiles.

    ``pairs_df`` includes ``weight_a`` and ``weight_b``; ``tiles_df`` has ``node``, ``tile`` and ``vectors``. To avoid
    skew, only tile ids are joined on node. Vectors are then joined on tile, with the larger node last, so a cluster
    of any size stays distributed across all tasks.
    """
    endpoints = F.when(
        F.col("weight_a") <= F.col("weight_b"), F.array("a", "b")
    ).otherwise(F.array("b", "a"))
    tile_ids_df = tiles_df.select("node", "tile")
    tile_vectors_df = tiles_df.select("tile", "vectors")
    smaller_side_df = pairs_df.select(
        endpoints[0].alias("a"), endpoints[1].alias("b")
    ).join(tile_ids_df.toDF("a", "tile_a"), "a")
    tile_pairs_df = Lookup(smaller_side_df, ["b"]).join_to(
        tile_ids_df.toDF("b", "tile_b"), ["tile_b"]
    )
    for side in ("a", "b"):
        tile_pairs_df = tile_pairs_df.join(
            tile_vectors_df.toDF(f"tile_{side}", f"vectors_{side}"), f"tile_{side}"
        )
    return tile_pairs_df.select("a", "b", "vectors_a", "vectors_b")


def _merge_in_blocks(
    balls_df: DataFrame, seed: int, max_radius: float, min_crowd: int, block_size: int
) -> DataFrame:
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _merge_block(block, max_radius, min_crowd)
            for block in iter_blocks(batches, block_size)
        )

    return store(
        sort_by_projection_trees(balls_df, range(seed, seed + 1)).mapInArrow(
            merge_partition, f"{BALL_SCHEMA}, parts array<long>"
        )
    )


def _merge_block(
    block: pa.RecordBatch, max_radius: float, min_crowd: int
) -> pa.RecordBatch:
    """Greedily merge a block's balls into clusters, largest first.

    Each cluster center is either a ball's own center or the weighted centroid of a ball's neighbourhood.
    """
    nodes, radii, weights = (
        block[name].to_numpy().copy() for name in ("node", "radius", "weight")
    )
    centers = l2_normalize(to_scaled_matrix(block["center"]))
    child_nodes = [[node] for node in nodes.tolist()]
    max_angles = pairwise_angles(centers, centers) + radii
    adjacency = max_angles <= 2 * max_radius
    is_dense = adjacency.sum(axis=1) >= min_crowd
    centroids = l2_normalize(quantize(adjacency[is_dense] * weights @ centers))
    candidates = np.r_[centroids, centers[is_dense]]
    max_angles = np.r_[
        pairwise_angles(centroids, centers) + radii, max_angles[is_dense]
    ]
    within_radius = max_angles <= max_radius
    keep_mask = np.ones(len(nodes), bool)
    while (cluster_sizes := within_radius.sum(axis=1)).max(initial=0) >= max(
        2, min_crowd
    ):
        best = cluster_sizes.argmax()
        members = np.flatnonzero(within_radius[best])
        root = members[nodes[members].argmin()]
        centers[root], radii[root], weights[root] = (
            candidates[best],
            max_angles[best, members].max(),
            weights[members].sum(),
        )
        child_nodes[root] = nodes[members].tolist()
        keep_mask[members] = members == root
        within_radius[:, members] = False
    columns = {
        "node": nodes,
        "center": build_centers_array(centers),
        "radius": radii,
        "weight": weights,
        "parts": child_nodes,
    }
    return pa.record_batch(columns).filter(keep_mask)
