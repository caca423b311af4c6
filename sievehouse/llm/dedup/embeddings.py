"""Near-duplicate vector detection using cosine similarity and connected components of a nearest-neighbour graph."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievehouse.llm.common.tables import deduplicate_by_id, store
from sievehouse.llm.dedup.balls import MARGIN, to_scaled_matrix, to_singleton_balls
from sievehouse.llm.dedup.bundles import cluster_dense_vectors, join_tile_pairs
from sievehouse.llm.dedup.nn_descent import NNDescentConfig, find_neighbour_pairs
from sievehouse.operators.components import connected_components
from sievehouse.operators.joins import Lookup, with_group_aggregates

MIN_COSINE = 0.9
MIN_CLUSTER_SIZE = 32


class VectorGroups(NamedTuple):
    """Result ``rows``, one per vector, and the mean edge recall over a sample of vectors.

    A dense cluster counts as one vector when measuring recall. ``audited_recall`` is None if too few sampled
    vectors have edges to give a reliable estimate.
    """

    rows: DataFrame
    audited_recall: float | None


def find_near_duplicate_vectors(
    embeddings_df: DataFrame,
    min_cosine: float = MIN_COSINE,
    descent: NNDescentConfig = NNDescentConfig(),
    min_cluster_size: int = MIN_CLUSTER_SIZE,
) -> VectorGroups:
    """Group near-duplicate vectors into connected components and flag one to keep from each.

    For each ``vec_id``, the result has its edge count (``n_links``), the smallest id in its component
    (``component_id``) and a ``kept`` flag.

    Two vectors share an edge if NN-descent finds the pair and its cosine similarity is at least ``min_cosine`` in
    double precision, so there are no false positives. A cluster of at least ``min_cluster_size`` near-identical
    vectors becomes a single graph node, but all of its edges are counted.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no edges, and vectors of
    different dimensions never match. Rows with a null ``vec_id`` are dropped, duplicate ids keep their greatest
    vector, and other columns are ignored. Empty input produces an empty result.
    """
    vectors_df = deduplicate_by_id(
        embeddings_df.select(F.col("vec_id").cast("long"), "embedding"),
        "vec_id",
        "embedding",
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_df = vectors_df.filter(
        is_finite & F.exists("embedding", lambda value: value != 0)
    )

    max_angle = math.acos(min_cosine)
    balls_df, members_df = cluster_dense_vectors(
        to_singleton_balls(valid_df),
        max_angle / 2 - MARGIN,
        min_cluster_size,
        descent.block_size,
    )
    candidates_df, recall = find_neighbour_pairs(balls_df, max_angle + MARGIN, descent)
    for side in ("a", "b"):
        ball_sizes_df = balls_df.select("node", "radius", "weight").toDF(
            side, f"radius_{side}", f"weight_{side}"
        )
        candidates_df = candidates_df.join(ball_sizes_df, side)
    is_certain = (
        F.col("gap") + 2 * (F.col("radius_a") + F.col("radius_b")) <= max_angle - MARGIN
    )
    candidates_df = store(
        candidates_df.select(
            "a", "b", "weight_a", "weight_b", is_certain.alias("is_certain")
        )
    )

    assignments_df = vectors_df.join(members_df, "vec_id", "left")
    assignments_df = assignments_df.withColumns(
        {name: F.coalesce(name, "vec_id") for name in ("tile", "node")}
    )
    certain_pairs_df = candidates_df.filter("is_certain")
    verified_df = store(
        _verify_candidate_pairs(
            candidates_df.filter("NOT is_certain"), assignments_df, min_cosine
        )
    )

    node_summary_df = _summarize_nodes(
        balls_df.filter("weight > 1"), certain_pairs_df, verified_df
    )
    verified_counts_df = verified_df.groupBy("vec_id").agg(
        F.sum("n_links").alias("n_verified")
    )
    joined_df = Lookup(node_summary_df, ["node"]).join_to(
        assignments_df.select("vec_id", "node"), ["vec_id"], "left"
    )
    component_id = F.coalesce("component_id", "node")
    result_df = joined_df.join(verified_counts_df, "vec_id", "left").select(
        "vec_id",
        (F.zeroifnull("n_certain") + F.zeroifnull("n_verified")).alias("n_links"),
        component_id.alias("component_id"),
        (F.col("vec_id") == component_id).alias("kept"),
    )
    return VectorGroups(result_df, recall)


def _summarize_nodes(
    clusters_df: DataFrame, certain_pairs_df: DataFrame, verified_df: DataFrame
) -> DataFrame:
    """Return the guaranteed edge count per vector and the ``component_id`` for each ``node`` that has edges."""
    edge_counts_df = clusters_df.select("node", (F.col("weight") - 1).alias("n"))
    edge_counts_df = edge_counts_df.union(
        certain_pairs_df.select("a", "weight_b")
    ).union(certain_pairs_df.select("b", "weight_a"))
    totals_df = edge_counts_df.groupBy("node").agg(F.sum("n").alias("n_certain"))
    components_df = store(
        connected_components(
            certain_pairs_df.select("a", "b").union(verified_df.select("a", "b"))
        )
    )
    labelled_df = with_group_aggregates(
        components_df, ["component"], ["node"], F.min("node").alias("component_id")
    )
    return totals_df.join(labelled_df.select("node", "component_id"), "node", "full")


def _verify_candidate_pairs(
    pairs_df: DataFrame, assignments_df: DataFrame, min_cosine: float
) -> DataFrame:
    """Compute exact cosine similarities for node pairs whose ball bounds are inconclusive.

    For each tile pair, return the number of edges (``n_links``) from each ``vec_id`` to the other tile.
    """

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, *tile_pair in zip(*batch.columns):
                left, right = (
                    to_scaled_matrix(tile.values.field("embedding"))
                    for tile in tile_pair
                )
                norms = np.outer(
                    np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
                )
                is_match = left @ right.T / norms >= min_cosine
                counts = np.r_[is_match.sum(axis=1), is_match.sum(axis=0)]
                vec_ids = pa.concat_arrays(
                    [tile.values.field("vec_id") for tile in tile_pair]
                )
                endpoints = {
                    "a": pa.repeat(a, len(vec_ids)),
                    "b": pa.repeat(b, len(vec_ids)),
                }
                yield pa.record_batch(
                    {**endpoints, "vec_id": vec_ids, "n_links": counts}
                ).filter(counts > 0)

    node_lookup = Lookup(
        pairs_df.select(F.explode(F.array("a", "b")).alias("node")).distinct(), ["node"]
    )
    members_df = node_lookup.join_to(assignments_df, ["vec_id"], "left_semi")
    tiles_df = members_df.groupBy("node", "tile").agg(
        F.collect_list(F.struct("vec_id", "embedding")).alias("vectors")
    )
    return join_tile_pairs(pairs_df, store(tiles_df)).mapInArrow(
        compare_tiles, "a long, b long, vec_id long, n_links long"
    )
