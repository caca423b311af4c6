"""PageRank on an undirected, weighted graph."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievehouse.operators.joins import Lookup, find_hot_keys, salted_join
from sievehouse.runtime.actions import persisted
from sievehouse.runtime.scratch import materialize

_STEPS_PER_CHECKPOINT = 4
_EDGES_PER_TASK = 250_000


def pagerank(
    links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``node``, ``strength`` (weighted degree) and ``score`` after exactly ``iterations`` iterations.

    ``links`` has three columns: the two endpoints and a positive weight. Scores start uniform and always sum to 1.
    If the measured size of the node table allows, scores are broadcast so that edges are not shuffled on each
    iteration. Otherwise each iteration uses a join that salts the high-degree nodes.
    """
    materialized = materialize(links)
    edges = materialized.toDF("sender", "node", "weight").unionByName(
        materialized.toDF("node", "sender", "weight")
    )
    strength = F.sum("weight").alias("strength")
    nodes = Lookup(
        edges.groupBy("node").agg(strength, F.count("*").alias("n_links")), ["node"]
    )
    graph_stats = (
        F.count("*"),
        F.zeroifnull(F.sum("n_links")),
        F.zeroifnull(F.max("n_links")),
    )
    n_nodes, n_edges, max_degree = nodes.rows.agg(*graph_stats).first()
    uniform_score = 1 / max(n_nodes, 1)

    def iterate(join_edges: Callable[[DataFrame], DataFrame]) -> DataFrame:
        contrib = (F.col("score") / F.col("strength")).alias("offer")
        new_score = (
            (1 - damping) * uniform_score
            + damping * F.sum(F.col("offer") * F.col("weight"))
        ).alias("score")
        scores = nodes.rows.select(
            "node", "strength", F.lit(uniform_score).alias("score")
        )
        for steps_left in reversed(range(iterations)):
            scores = (
                join_edges(scores.select(F.col("node").alias("sender"), contrib))
                .groupBy("node")
                .agg(strength, new_score)
            )
            if steps_left % _STEPS_PER_CHECKPOINT == 0:
                scores = materialize(scores)
        return scores

    if nodes.fits_in_memory:
        n_partitions = max(
            n_edges // _EDGES_PER_TASK,
            links.sparkSession.sparkContext.defaultParallelism,
        )
        # Partition by node to avoid a shuffle per iteration, unless a high-degree node would cause skew.
        partition_keys = (
            ["node"] if max_degree <= _EDGES_PER_TASK else ["node", "sender"]
        )
        with persisted(
            edges.repartition(n_partitions, *partition_keys)
        ) as partitioned_edges:
            return iterate(
                lambda contribs: partitioned_edges.join(F.broadcast(contribs), "sender")
            )
    hot_keys = find_hot_keys(nodes.rows.select("node", "n_links"))
    return iterate(
        lambda contribs: salted_join(edges, contribs, ["sender"], ["node"], hot_keys)
    )
