import math

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievehouse.llm import queries
from sievehouse.llm.dedup import nn_descent
from sievehouse.llm.dedup.balls import to_singleton_balls
from sievehouse.llm.dedup.bundles import cluster_dense_vectors, join_tile_pairs
from sievehouse.llm.dedup.embeddings import find_near_duplicate_vectors
from sievehouse.llm.dedup.nn_descent import NNDescentConfig, build_local_join_groups
from tests.builders import create_df, largest_partition_share
from tests.comparison import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import make_dirty_corpus

_DIMENSIONS = 24


def _table(spark, vectors: dict[int, list | None]) -> DataFrame:
    return create_df(
        spark, vectors.items(), "vec_id long, embedding array<float>"
    ).repartition(3, "vec_id")


def _sample_cluster_vectors(
    rng: np.random.Generator, center: np.ndarray, n: int, noise: float
) -> list[list[float]]:
    offsets = rng.standard_normal((n, _DIMENSIONS)) * noise / math.sqrt(_DIMENSIONS)
    return (center / np.linalg.norm(center) + offsets).tolist()


def _unit_vector_at_angle(angle: float) -> np.ndarray:
    return np.r_[math.cos(angle), math.sin(angle), np.zeros(_DIMENSIONS - 2)]


def _assign_random_ids(
    rng: np.random.Generator, vectors: list
) -> dict[int, list | None]:
    return dict(zip(rng.permutation(len(vectors)).tolist(), vectors))


@pytest.mark.usefixtures("no_broadcasts")
def test_dense_clusters_chains_and_edge_cases_match_brute_force(spark):
    rng = np.random.default_rng(0)
    max_angle = math.acos(0.9)
    edge_cases = [
        None,
        [],
        [0.0] * _DIMENSIONS,
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [3e38, 3e38],
        [1e-40, 1e-40],
    ]
    vectors = [
        *rng.standard_normal((300, _DIMENSIONS)).tolist(),
        # Two dense clusters exactly the threshold angle apart, so only some cross-cluster pairs match.
        *_sample_cluster_vectors(rng, _unit_vector_at_angle(0), 150, 0.05),
        *_sample_cluster_vectors(rng, _unit_vector_at_angle(max_angle), 60, 0.05),
        *_sample_cluster_vectors(rng, rng.standard_normal(_DIMENSIONS), 200, 0),
        *_sample_cluster_vectors(rng, rng.standard_normal(_DIMENSIONS), 120, 0.2),
        *_sample_cluster_vectors(rng, rng.standard_normal(_DIMENSIONS), 50, 0.33),
        *(
            _unit_vector_at_angle(angle).tolist()
            for angle in (
                2,
                2 + max_angle - 2e-6,
                2 + 2 * max_angle,
                2 + 2.5 * max_angle,
            )
        ),
        *edge_cases,
        *edge_cases,
    ]
    vectors = _assign_random_ids(rng, vectors)
    groups = find_near_duplicate_vectors(
        make_dirty_corpus(_table(spark, vectors), "vec_id")
    )
    assert_rows(groups.rows, brute_force.cluster_vectors(vectors, 0.9))
    assert groups.audited_recall == 1


def test_nn_descent_with_expanded_neighbor_lists_recovers_pairs_missed_by_single_tree(
    spark,
):
    rng = np.random.default_rng(1)
    clusters = [
        _sample_cluster_vectors(rng, rng.standard_normal(_DIMENSIONS), 30, 0.25)
        for _ in range(20)
    ]
    vectors = _assign_random_ids(
        rng, [vector for cluster in clusters for vector in cluster]
    )
    groups = find_near_duplicate_vectors(
        _table(spark, vectors), descent=NNDescentConfig(trees=1, block_size=12)
    )

    actual = dict(groups.rows.select("vec_id", "n_links").collect())
    expected = {row[0]: row[1] for row in brute_force.cluster_vectors(vectors, 0.9)}
    assert (
        all(actual[vec_id] <= expected[vec_id] for vec_id in expected)
        and max(actual.values()) == 29
    )
    assert groups.audited_recall == pytest.approx(
        sum(actual.values()) / sum(expected.values())
    )
    assert groups.audited_recall >= 0.99


def test_finds_isolated_pairs_across_blocks_when_recall_audit_is_inconclusive(spark):
    rng, cosine = np.random.default_rng(3), 0.905
    planes = np.linalg.qr(rng.standard_normal((100, 64, 2))).Q
    paired_vectors = [*planes[:, :, 0], *(planes @ [cosine, math.sqrt(1 - cosine**2)])]
    vectors = _assign_random_ids(
        rng, np.r_[paired_vectors, rng.standard_normal((3800, 64))].tolist()
    )
    groups = find_near_duplicate_vectors(
        _table(spark, vectors),
        descent=NNDescentConfig(list_size=2, block_size=4, audit_nodes=4),
    )
    assert 198 <= groups.rows.filter("n_links = 1").count() <= 200
    assert groups.audited_recall is None


def test_recall_sample_scales_with_input_and_large_cluster_does_not_mask_missed_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(nn_descent, "_AUDIT_TILE", 300)
    isolated = np.random.default_rng(4).standard_normal((400, _DIMENSIONS)).tolist()
    balls_df = to_singleton_balls(
        _table(
            spark,
            dict(enumerate([_unit_vector_at_angle(0).tolist()] * 200 + isolated * 2)),
        )
    )
    estimator = nn_descent._RecallEstimator(
        balls_df, 1000, 0.1, NNDescentConfig(audit_nodes=4, audit_share=0.5)
    )
    assert estimator.is_conclusive and 450 < estimator.n_linked < 550

    cluster_edges_df = spark.range(200 * 199).select((F.col("id") % 200).alias("node"))
    assert estimator.recall(cluster_edges_df) == pytest.approx(0.2, abs=0.05)
    assert estimator.recall(cluster_edges_df.union(spark.range(200, 1000))) == 1


def test_dense_cluster_exceeding_block_size_collapses_to_few_balls(spark):
    vectors = dict(
        enumerate(
            _sample_cluster_vectors(
                np.random.default_rng(2), _unit_vector_at_angle(0), 2048, 0.08
            )
        )
    )
    balls_df, members_df = cluster_dense_vectors(
        to_singleton_balls(_table(spark, vectors)), 0.22, min_crowd=4, block_size=16
    )
    weights = dict(balls_df.select("node", "weight").collect())
    assert len(weights) < 4 and sum(weights.values()) == 2048
    assert dict(members_df.groupBy("node").count().collect()) == weights
    assert max(size for _, size in members_df.groupBy("tile").count().collect()) <= 16


@pytest.mark.usefixtures("no_broadcasts", "fixed_partitions")
@pytest.mark.parametrize(
    "pair", [(-1, 0, 1, 400), (0, -1, 400, 1)], ids=["bundle last", "bundle first"]
)
def test_tile_join_avoids_partition_skew_for_large_cluster(spark, pair):
    rows = [(-1, -1, [-1]), *((0, tile, [tile]) for tile in range(400))]
    tiles_df = create_df(spark, rows, "node long, tile long, vectors array<long>")
    joined_df = join_tile_pairs(
        create_df(spark, [pair], "a long, b long, weight_a long, weight_b long"),
        tiles_df,
    )
    assert_rows(joined_df, [(-1, 0, [-1], [tile]) for tile in range(400)])
    assert largest_partition_share(joined_df) < 0.25


def test_local_join_groups_are_bounded_and_each_includes_nearest_neighbors(spark):
    rows = [(0, rank, rank / 1000, True, rank, 128) for rank in range(1, 101)] + [
        (-1, 0, 0.5, True, 1, 2)
    ]
    graph_df = create_df(
        spark,
        rows,
        "node long, neighbour long, gap double, fresh boolean, rank int, capacity long",
    )
    members_df = build_local_join_groups(
        graph_df, NNDescentConfig(list_size=2, block_size=16)
    ).filter("host = 0")
    groups = [
        members
        for _, members in members_df.groupBy("party")
        .agg(F.collect_list("node"))
        .collect()
    ]
    assert all(
        {-1, 1, 2} <= set(members) and len(members) <= 16 + 3 for members in groups
    )
    assert sorted(node for members in groups for node in members if node > 2) == list(
        range(3, 101)
    )


@pytest.mark.parametrize(
    "vectors", [{}, {1: None, 2: [1.0]}], ids=["no rows", "one usable"]
)
def test_tables_without_pairs(spark, vectors):
    assert_rows(
        find_near_duplicate_vectors(_table(spark, vectors)).rows,
        brute_force.cluster_vectors(vectors, 0.9),
    )


def test_query_matches_brute_force(spark, sample_dir):
    vectors = dict(
        queries.read_corpus_table(spark, sample_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    assert_rows(
        queries.embedding_groups(spark, sample_dir),
        brute_force.cluster_vectors(vectors, 0.9),
    )
