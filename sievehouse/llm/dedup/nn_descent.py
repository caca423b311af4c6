"""Find close pairs by iteratively refining a neighbour graph with NN-descent (Dong, Charikar and Li, 2011).

Neighbour lists are initialized from the blocks of random projection trees. Each pass runs a local join over every
node's neighbours and reverse neighbours, and each list keeps its closest candidates. A *link* is an edge with a gap of
at most ``max_gap``. A *saturated* list, which is full of links, doubles in capacity, so links per node are not capped.
When a pass finds almost no new links, recall is audited by brute force on a sample of nodes; if it is too low, the
descent is reseeded with more trees. The local join can't find an isolated pair, which has no common neighbour, so the
number of trees grows with the table, as does the sample size.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from sievehouse.llm.common.tables import store
from sievehouse.llm.dedup.balls import (
    BLOCK_SIZE,
    MARGIN,
    pairwise_angles,
    iter_blocks,
    split_by_dimension,
    sort_by_projection_trees,
    to_scaled_matrix,
    l2_normalize,
)
from sievehouse.operators.joins import Lookup
from sievehouse.runtime.scratch import drop_materialized

_log = logging.getLogger(__name__)

_CANDIDATE_SCHEMA = "node long, neighbour long, gap double"
_ROW_BATCH_SIZE = 256
_CONVERGENCE_THRESHOLD = 0.0001
_TREE_BATCH_SIZE = 8
_AUDIT_TILE = 8192
# Number of linked nodes that must be sampled without a miss to make a recall loss of 1% unlikely.
_MIN_LINKED_PROBES = 300


@dataclass(frozen=True)
class NNDescentConfig:
    """Settings that control the search effort. If ``trees`` is not set, it is derived from the number of nodes.

    The recall audit compares a sample against all nodes. The sample is about ``audit_share`` of the nodes, or
    ``audit_nodes`` nodes if that is larger.
    """

    list_size: int = 8
    trees: int | None = None
    block_size: int = BLOCK_SIZE
    audit_nodes: int = 2000
    target_recall: float = 0.99
    max_passes: int = 30
    audit_share: float = 0.05


def estimate_tree_count(n_nodes: int, max_gap: float, descent: NNDescentConfig) -> int:
    """Estimate how many trees reach the target recall for pairs ``max_gap`` apart, given uniformly distributed nodes.

    A hyperplane separates such a pair with probability ``max_gap / pi``. The pair must stay together through every
    split that halves ``n_nodes`` down to a block, plus about 1.5 more, because blocks don't align with branches.
    """
    n_planes = math.log2(max(n_nodes / descent.block_size, 1)) + 1.5
    collision_prob = (1 - min(max_gap / math.pi, 0.5)) ** n_planes
    max_miss_rate = max(1 - descent.target_recall, _CONVERGENCE_THRESHOLD)
    return max(
        _TREE_BATCH_SIZE,
        math.ceil(math.log(max_miss_rate) / math.log1p(-min(collision_prob, 0.5))),
    )


def find_neighbour_pairs(
    balls: DataFrame, max_gap: float, descent: NNDescentConfig
) -> tuple[DataFrame, float | None]:
    """Return the node pairs ``a`` < ``b`` found with a ``gap`` of at most ``max_gap``, and their estimated recall.

    The recall is None if the sample has too few links for a reliable estimate. In that case the search continues
    until an entire new forest adds almost no links.
    """
    n_nodes = balls.count()
    is_link = F.col("gap") <= max_gap
    descent = replace(
        descent, trees=descent.trees or estimate_tree_count(n_nodes, max_gap, descent)
    )
    estimator = _RecallEstimator(balls, n_nodes, max_gap, descent)
    graph = _merge_forest_candidates(None, balls, 0, max_gap, descent)
    has_converged = False
    for pass_number in range(1, descent.max_passes + 1):
        node_lookup = _with_bounds(balls, graph)
        previous_graph = graph
        has_new_forest = has_converged
        candidates = graph.select(
            "node", "neighbour", "gap", F.lit(False).alias("fresh")
        )
        candidates = candidates.unionByName(
            _run_local_join(graph, node_lookup, descent)
        )
        if has_new_forest:
            graph = _merge_forest_candidates(
                candidates, balls, pass_number, max_gap, descent
            )
        else:
            graph = _select_top_neighbours(candidates, max_gap, descent.list_size)
        drop_materialized(previous_graph, node_lookup.rows)

        n_links, n_new = (
            graph.filter(is_link).select(F.count("*"), F.count_if("fresh")).first()
        )
        has_converged = n_new <= _CONVERGENCE_THRESHOLD * n_links
        can_stop = has_converged and (estimator.is_conclusive or has_new_forest)
        if (
            can_stop
            and (recall := estimator.recall(graph.filter(is_link)))
            >= descent.target_recall
        ):
            break
    else:
        recall = estimator.recall(graph.filter(is_link))
        recall_text = f"{recall:.3f}" if estimator.is_conclusive else "unproven"
        _log.warning(
            "The neighbour graph had not settled after %d passes; recall is %s.",
            descent.max_passes,
            recall_text,
        )
    if not estimator.is_conclusive:
        recall = None
        _log.warning(
            "Only %d audited nodes have a link, too few to prove the recall.",
            estimator.n_linked,
        )

    endpoints = F.least("node", "neighbour").alias("a"), F.greatest(
        "node", "neighbour"
    ).alias("b")
    return (
        graph.filter(is_link).groupBy(*endpoints).agg(F.min("gap").alias("gap")),
        recall,
    )


def _select_top_neighbours(
    candidates: DataFrame, max_gap: float, list_size: int
) -> DataFrame:
    """Keep each node's closest candidates by ``rank``, doubling its list's ``capacity`` until it is not saturated."""
    distinct = candidates.groupBy("node", "neighbour").agg(
        F.min("gap").alias("gap"), F.every("fresh").alias("fresh")
    )
    by_node = Window.partitionBy("node")
    n_links = F.count_if(F.col("gap") <= max_gap).over(by_node)
    doublings = F.greatest(F.ceil(F.log2((n_links + 1) / list_size)), F.lit(0))
    rank = F.row_number().over(by_node.orderBy("gap", "neighbour"))
    ranked = distinct.withColumns(
        {"rank": rank, "capacity": list_size * F.pow(2.0, doublings).cast("long")}
    )
    return store(ranked.filter("rank <= capacity"))


def _merge_forest_candidates(
    candidates: DataFrame | None,
    balls: DataFrame,
    forest_index: int,
    max_gap: float,
    descent: NNDescentConfig,
) -> DataFrame:
    """Merge ``candidates`` with those from forest ``forest_index`` and keep each node's closest neighbours.

    Trees are processed in batches to keep the shuffle small.
    """
    forest = range(forest_index * descent.trees, (forest_index + 1) * descent.trees)
    graph = None
    for start in range(0, len(forest), _TREE_BATCH_SIZE):
        batch_candidates = _generate_tree_candidates(
            balls, forest[start : start + _TREE_BATCH_SIZE], max_gap, descent
        )
        if candidates is not None:
            batch_candidates = batch_candidates.unionByName(
                candidates.select(*batch_candidates.columns)
            )
        graph, previous_graph = (
            _select_top_neighbours(batch_candidates, max_gap, descent.list_size),
            graph,
        )
        candidates = graph
        if previous_graph is not None:
            drop_materialized(previous_graph)
    return graph


def _generate_tree_candidates(
    balls: DataFrame, trees: range, max_gap: float, descent: NNDescentConfig
) -> DataFrame:
    """Return all links within the trees' blocks, plus near neighbours (about ``2 * list_size`` per node and forest)."""
    neighbours_per_tree = math.ceil(2 * descent.list_size / descent.trees)

    def find_nearest_in_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, descent.block_size):
            nodes = block["node"].to_numpy()
            radii = block["radius"].to_numpy()
            centers = l2_normalize(to_scaled_matrix(block["center"]))
            gaps = pairwise_angles(centers, centers) - radii - radii[:, None]
            n_nearest = min(neighbours_per_tree + 1, len(nodes))
            is_candidate = gaps <= max_gap
            np.put_along_axis(
                is_candidate,
                np.argpartition(gaps, n_nearest - 1, axis=1)[:, :n_nearest],
                True,
                axis=1,
            )
            np.fill_diagonal(is_candidate, False)
            rows, columns = np.nonzero(is_candidate)
            yield pa.record_batch(
                {
                    "node": nodes[rows],
                    "neighbour": nodes[columns],
                    "gap": gaps[rows, columns],
                }
            )

    return (
        sort_by_projection_trees(balls, trees)
        .mapInArrow(find_nearest_in_blocks, _CANDIDATE_SCHEMA)
        .withColumn("fresh", F.lit(True))
    )


def _with_bounds(balls: DataFrame, graph: DataFrame) -> Lookup:
    """Build a node lookup with the ``bound`` for new candidates: the largest gap in a full list, otherwise infinity."""
    bounds = graph.filter("rank = capacity").select("node", F.col("gap").alias("bound"))
    return Lookup(
        balls.drop("weight").join(bounds, "node", "left").fillna({"bound": np.inf}),
        ["node"],
    )


def build_local_join_groups(graph: DataFrame, descent: NNDescentConfig) -> DataFrame:
    """Assign the neighbours and closest reverse neighbours of each ``host`` node to local join groups.

    Returns the member ``node`` rows of each group, keyed by ``host`` and ``party``. Only ``near`` members are compared
    with all others, which keeps the work for an enlarged list linear in its length. To bound the group size, a list
    longer than a block is split across several groups, and its ``near`` members are replicated to all of them.
    """

    def get_group_index(column_name: str) -> Column:
        return F.floor((F.col(column_name) - 1) / descent.block_size)

    is_near = F.col("rank") <= descent.list_size
    forward = graph.selectExpr(
        "node AS host", "neighbour AS node", "rank", "fresh", "capacity"
    )
    long_lists = forward.filter(
        (F.col("rank") == 1) & (get_group_index("capacity") > 0)
    ).select("host", "capacity")
    reverse_rank = F.row_number().over(
        Window.partitionBy("neighbour").orderBy("gap", "node")
    )
    reverse = graph.filter(is_near).withColumn("rank", reverse_rank).filter(is_near)
    reverse = reverse.selectExpr("neighbour AS host", "node", "rank", "fresh").join(
        long_lists, "host", "left"
    )

    members = forward.unionByName(reverse.fillna({"capacity": 1}))
    group_indices = F.when(
        is_near, F.sequence(F.lit(0), get_group_index("capacity"))
    ).otherwise(F.array(get_group_index("rank")))
    return members.select(
        "host",
        F.explode(group_indices).alias("party"),
        "node",
        is_near.alias("near"),
        "fresh",
    )


def _run_local_join(
    graph: DataFrame, node_lookup: Lookup, descent: NNDescentConfig
) -> DataFrame:
    """Generate candidates by comparing nodes with their neighbours' neighbours."""
    members = node_lookup.join_to(build_local_join_groups(graph, descent), ["host"])
    member = F.struct("node", "near", "fresh", "center", "radius", "bound")
    groups = members.groupBy("host", "party", F.size("center").alias("n_dimensions"))
    updated_groups = groups.agg(
        F.collect_list(member).alias("guests"), F.some("fresh").alias("has_news")
    ).filter("has_news")
    return updated_groups.mapInArrow(_local_join_batches, _CANDIDATE_SCHEMA).withColumn(
        "fresh", F.lit(True)
    )


def _local_join_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for groups in split_by_dimension(batch, batch["n_dimensions"]):
            for start in range(0, groups.num_rows, _ROW_BATCH_SIZE):
                yield from _find_neighbour_updates(
                    groups["guests"][start : start + _ROW_BATCH_SIZE]
                ).to_batches()


def _find_neighbour_updates(groups: pa.Array) -> pa.Table:
    members = groups.flatten()
    nodes, is_near, is_fresh, radii, bounds = (
        members.field(name).to_numpy(zero_copy_only=False)
        for name in ("node", "near", "fresh", "radius", "bound")
    )
    centers = l2_normalize(to_scaled_matrix(members.field("center")))
    pairs = []
    for start, end in pairwise([0, *np.cumsum(groups.value_lengths()).tolist()]):
        near_rows = start + np.flatnonzero(is_near[start:end])
        gaps = (
            pairwise_angles(centers[near_rows], centers[start:end])
            - radii[near_rows, None]
            - radii[start:end]
        )
        # Two members that were both in this group in the previous pass have already been compared.
        is_new = (is_fresh[near_rows, None] | is_fresh[start:end]) & (
            nodes[near_rows, None] != nodes[start:end]
        )
        rows, columns = np.nonzero(
            is_new & (gaps < np.maximum(bounds[near_rows, None], bounds[start:end]))
        )
        pairs.append((near_rows[rows], start + columns, gaps[rows, columns]))
    a, b, gaps = (np.concatenate(parts) for parts in zip(*pairs))
    a, b, gaps = np.r_[a, b], np.r_[b, a], np.r_[gaps, gaps]
    candidates = pa.table(
        {"node": nodes[a], "neighbour": nodes[b], "gap": gaps}
    ).filter(gaps < bounds[a])
    distinct = candidates.group_by(["node", "neighbour"], use_threads=False).aggregate(
        [("gap", "min")]
    )
    return distinct.rename_columns({"gap_min": "gap"})


class _RecallEstimator:
    """Estimates recall against brute-force link counts for a sample of nodes.

    Each task compares one tile of the sample with one tile of the full table.
    """

    def __init__(
        self, balls: DataFrame, n_nodes: int, max_gap: float, descent: NNDescentConfig
    ):
        n_probes = min(
            n_nodes, max(descent.audit_nodes, math.ceil(descent.audit_share * n_nodes))
        )
        n_tiles = {
            "probe_tile": n_probes // _AUDIT_TILE + 1,
            "ball_tile": n_nodes // _AUDIT_TILE + 1,
        }

        def group_by_tiles(
            df: DataFrame, tile_col: str, other_tile_col: str
        ) -> GroupedData:
            tile = (
                F.pmod(F.xxhash64(F.lit(tile_col), "node"), F.lit(n_tiles[tile_col]))
                .cast("int")
                .alias(tile_col)
            )
            other_tiles = F.explode(
                F.sequence(F.lit(0), F.lit(n_tiles[other_tile_col] - 1))
            ).alias(other_tile_col)
            return df.select("node", "center", "radius", tile, other_tiles).groupBy(
                *n_tiles
            )

        def count_links(probes: pa.Table, others: pa.Table) -> pa.Table:
            batch_pairs = product(
                _iter_batches_by_dimension(probes), _iter_batches_by_dimension(others)
            )
            counts = [
                batch
                for left, right in batch_pairs
                for batch in _count_links(left, right, max_gap)
            ]
            return pa.Table.from_batches(
                counts, pa.schema({"node": pa.int64(), "n": pa.int64()})
            )

        sample = balls.filter(
            F.pmod(F.xxhash64("node"), F.lit(max(n_nodes, 1))) < n_probes
        )
        tile_pairs = group_by_tiles(store(sample), "probe_tile", "ball_tile").cogroup(
            group_by_tiles(balls, "ball_tile", "probe_tile")
        )
        counts = tile_pairs.applyInArrow(count_links, "node long, n long")
        self._linked = store(counts.groupBy("node").agg(F.sum("n").alias("n_true")))
        self.n_linked = self._linked.count()
        self.is_conclusive = n_probes == n_nodes or self.n_linked >= _MIN_LINKED_PROBES

    def recall(self, links: DataFrame) -> float:
        """Return recall averaged per linked node in the sample, so that clusters don't outweigh isolated pairs."""
        link_counts = self._linked.join(links.groupBy("node").count(), "node", "left")
        return (
            1
            - link_counts.select(
                F.zeroifnull(F.avg(1 - F.zeroifnull("count") / F.col("n_true")))
            ).first()[0]
        )


def _iter_batches_by_dimension(balls: pa.Table) -> Iterator[pa.RecordBatch]:
    for batch in balls.combine_chunks().to_batches():
        yield from split_by_dimension(batch, batch["center"].value_lengths())


def _count_links(
    probes: pa.RecordBatch, balls: pa.RecordBatch, max_gap: float
) -> Iterator[pa.RecordBatch]:
    """Yield each ``node`` in ``probes`` that has links to ``balls``, with its link count ``n``."""
    if len(probes["center"][0]) != len(balls["center"][0]):
        return
    nodes = balls["node"].to_numpy()
    radii = balls["radius"].to_numpy()
    centers = l2_normalize(to_scaled_matrix(balls["center"]))
    for start in range(0, probes.num_rows, _ROW_BATCH_SIZE):
        batch = probes[start : start + _ROW_BATCH_SIZE]
        probe_nodes = batch["node"].to_numpy()
        search_radii = max_gap + batch["radius"].to_numpy()
        cosines = l2_normalize(to_scaled_matrix(batch["center"])) @ centers.T
        # Angles are far more expensive than cosines, so compute them only for pairs that would link at the largest radius.
        is_near = (
            cosines
            >= np.cos(np.minimum(search_radii + radii.max(), np.pi))[:, None] - MARGIN
        )
        rows, columns = np.divmod(np.flatnonzero(is_near), len(nodes))
        is_link = (
            np.arccos(cosines[rows, columns].clip(-1, 1))
            <= search_radii[rows] + radii[columns]
        )
        counts = np.bincount(
            rows[is_link & (probe_nodes[rows] != nodes[columns])],
            minlength=batch.num_rows,
        )
        yield pa.record_batch({"node": probe_nodes, "n": counts}).filter(counts > 0)
