"""Find all pairs of 64-bit fingerprints within a Hamming distance using a self-join on their binary trie.

The trie is traversed from the root in node pairs. Each pair tracks the Hamming distance between its two prefixes and
is pruned, along with its descendants, once that exceeds the maximum. Spark expands the top of the trie, four levels
per step, until both subtries of a pair are small. Tasks then traverse those down to the leaves. Spark expands dense
regions of the trie to a greater depth, so no task ever holds more than two small subtries at a time.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievehouse.llm.common.tables import store
from sievehouse.operators.joins import Lookup
from sievehouse.runtime.session import get_shuffle_partitions

MAX_SUBTRIE_LEAVES = 131_072

_FINGERPRINT_BITS = 64
_LEVELS_PER_STEP = 4
_NODE_PAIR_BATCH_SIZE = 32_768


def find_pairs_within_distance(
    fingerprints: DataFrame, max_distance: int, max_leaves: int = MAX_SUBTRIE_LEAVES
) -> DataFrame:
    """Return each pair ``a``, ``b`` of distinct ``fingerprint`` values that differ in at most ``max_distance`` bits."""
    leaves = fingerprints.select("fingerprint")
    frontier = leaves.sparkSession.range(1).select(
        F.col("id").alias("a"), F.col("id").alias("b")
    )
    matches = []
    for depth in range(_LEVELS_PER_STEP, _FINGERPRINT_BITS + 1, _LEVELS_PER_STEP):
        keyed_leaves = leaves.withColumn(
            "node", F.shiftrightunsigned("fingerprint", _FINGERPRINT_BITS - depth)
        )
        nodes = Lookup(
            keyed_leaves.groupBy("node").agg(F.count("*").alias("n_leaves")),
            ["node"],
            weight="n_leaves",
        )
        pairs = store(
            _expand_child_pairs(frontier, nodes.rows).filter(
                F.col("n_errors") <= max_distance
            )
        )

        small_subtrie_leaves = nodes.join_to(keyed_leaves, ["fingerprint"]).filter(
            F.col("n_leaves") <= max_leaves
        )
        subtries = small_subtrie_leaves.groupBy("node").agg(
            F.collect_list("fingerprint").alias("leaves")
        )
        matches.append(
            _search_subtrie_pairs(
                pairs.filter(F.col("n_leaves") <= max_leaves),
                subtries,
                depth,
                max_distance,
            )
        )

        frontier = pairs.filter(F.col("n_leaves") > max_leaves).select("a", "b")
        if frontier.isEmpty():
            break
        frontier_nodes = Lookup(
            frontier.select(F.explode(F.array("a", "b")).alias("node")).distinct(),
            ["node"],
        )
        leaves = store(
            frontier_nodes.join_to(keyed_leaves, ["fingerprint"], "left_semi").select(
                "fingerprint"
            )
        )
    return reduce(DataFrame.unionByName, matches)


def _expand_child_pairs(parents: DataFrame, nodes: DataFrame) -> DataFrame:
    """Expand each pair in ``parents`` into its unique pairs of child ``nodes``, with the size of the larger subtrie."""
    children_by_parent = nodes.groupBy(
        F.shiftrightunsigned("node", _LEVELS_PER_STEP)
    ).agg(F.collect_list(F.struct("*")))
    pairs = parents
    for side in ("a", "b"):
        pairs = pairs.join(children_by_parent.toDF(side, "children"), side)
        pairs = pairs.withColumn(f"child_{side}", F.explode("children")).drop(
            "children"
        )
    return pairs.filter("a != b OR child_a.node <= child_b.node").selectExpr(
        "child_a.node AS a",
        "child_b.node AS b",
        "bit_count(child_a.node ^ child_b.node) AS n_errors",
        "greatest(child_a.n_leaves, child_b.n_leaves) AS n_leaves",
    )


def _search_subtrie_pairs(
    pairs: DataFrame, subtries: DataFrame, depth: int, max_distance: int
) -> DataFrame:
    def search_pair(sides: pa.Table) -> pa.Table:
        tries = [_Subtrie(leaves.values.to_numpy()) for leaves in sides["leaves"]]
        matches = list(
            _traverse_trie_pair(
                tries[0], tries[-1], depth, sides["n_errors"][0].as_py(), max_distance
            )
        )
        a, b = np.concatenate(matches, axis=1).view(np.int64)
        return pa.table({"a": a, "b": b})

    sides = pairs.withColumn(
        "node", F.explode(F.array_distinct(F.array("a", "b")))
    ).join(subtries, "node")
    repartitioned = sides.repartition(
        get_shuffle_partitions(pairs.sparkSession), "a", "b"
    )
    return repartitioned.groupBy("a", "b").applyInArrow(search_pair, "a long, b long")


class _Subtrie:
    """A binary trie stored as a sorted array of leaves. Each node is represented by the index range of its leaves."""

    def __init__(self, leaves: np.ndarray):
        self.leaves = np.sort(leaves.view(np.uint64))
        self._ones_before = {}

    def children(
        self, start: np.ndarray, end: np.ndarray, depth: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the leaf ranges, possibly empty, of the 0-bit and 1-bit children of the given nodes at ``depth``."""
        if depth not in self._ones_before:
            bits = self.leaves >> np.uint64(_FINGERPRINT_BITS - 1 - depth) & np.uint64(
                1
            )
            self._ones_before[depth] = np.insert(np.cumsum(bits, dtype=np.int32), 0, 0)
        split = end - (self._ones_before[depth][end] - self._ones_before[depth][start])
        return [(start, split), (split, end)]


def _traverse_trie_pair(
    a: _Subtrie, b: _Subtrie, depth: int, n_errors: int, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield leaf pairs within ``max_distance``, traversing batches of node pairs depth-first to bound memory use."""
    stack = [
        (
            depth,
            np.array(
                [[0], [len(a.leaves)], [0], [len(b.leaves)], [n_errors]], np.int32
            ),
        )
    ]
    while stack:
        depth, pairs = stack.pop()
        # When both nodes hold a single leaf there is no more branching, so compare the remaining bits in one step.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        leaf_pairs = np.stack(
            [a.leaves[pairs[0, is_leaf_pair]], b.leaves[pairs[2, is_leaf_pair]]]
        )
        distances = np.bitwise_count(leaf_pairs[0] ^ leaf_pairs[1])
        yield leaf_pairs[:, (distances > 0) & (distances <= max_distance)]
        if is_leaf_pair.all():
            continue

        start_a, end_a, start_b, end_b, errors = pairs[:, ~is_leaf_pair]
        children_b = b.children(start_b, end_b, depth)
        child_pairs = []
        for bit_a, child_a in enumerate(a.children(start_a, end_a, depth)):
            for bit_b, child_b in enumerate(children_b):
                child_errors = errors + (bit_a ^ bit_b)
                valid = (
                    (child_errors <= max_distance)
                    & (child_a[0] < child_a[1])
                    & (child_b[0] < child_b[1])
                )
                valid = np.flatnonzero(
                    valid & (child_a[0] <= child_b[0]) if a is b else valid
                )
                child_pairs.append(
                    [column[valid] for column in (*child_a, *child_b, child_errors)]
                )
        child_pairs = np.concatenate(child_pairs, axis=1)
        for start in range(0, child_pairs.shape[1], _NODE_PAIR_BATCH_SIZE):
            stack.append(
                (depth + 1, child_pairs[:, start : start + _NODE_PAIR_BATCH_SIZE])
            )
