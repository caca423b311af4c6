"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020).

Each iteration merges the nodes that are connected within a chunk of edges, then rewrites the edges between the
merged nodes. In expectation, each iteration eliminates at least a quarter of the nodes regardless of topology,
so long chains take a logarithmic number of iterations and the total work is linear in the number of edges.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievehouse.operators.joins import Lookup
from sievehouse.runtime.scratch import materialize

EDGES_PER_CHUNK = 1_000_000

# Pickle the helpers below by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(
    edges: DataFrame, links_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return ``node`` and ``component`` for every non-null edge endpoint.

    ``edges`` has two columns of the same primitive type; edge direction and duplicates are ignored. A node
    connected only to itself or to null forms a singleton component. Each component is labeled with an
    arbitrary one of its nodes.
    """
    remaining_edges = _deduplicate_edges(edges.dropna(how="all"))
    mappings = []
    while not remaining_edges.isEmpty():
        representatives = Lookup(
            _assign_representatives(remaining_edges, len(mappings), links_per_chunk),
            ["node"],
        )
        mappings.append(representatives.rows)
        # Each pass relabels one endpoint and swaps the columns, so two passes relabel both.
        for _ in range(2):
            remaining_edges = representatives.join_to(
                remaining_edges.toDF("node", "other"), ["other"]
            ).select("other", "leader")
        remaining_edges = _deduplicate_edges(remaining_edges.filter("other != leader"))

    components = (mappings.pop() if mappings else remaining_edges).toDF(
        "node", "component"
    )
    for mapping in reversed(mappings):
        joined = Lookup(components.toDF("leader", "component"), ["leader"]).join_to(
            mapping, ["node"], "left"
        )
        components = joined.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.toDF("a", "b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(normalized.distinct())


def _assign_representatives(
    edges: DataFrame, iteration: int, links_per_chunk: int
) -> DataFrame:
    """Map each ``node`` to its representative (``leader``): the lowest-hash node connected to it within any chunk."""

    def contract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_find_chunk_representatives, _iter_chunks(batches, links_per_chunk))

    seed = F.lit(iteration)
    node_type = edges.schema["a"].dataType.simpleString()
    hashed_edges = edges.withColumns(
        {"lot_a": F.xxhash64(seed, "a"), "lot_b": F.xxhash64(seed, "b")}
    )
    candidates = hashed_edges.mapInArrow(
        contract_chunks, f"node {node_type}, leader {node_type}"
    )
    return candidates.groupBy("node").agg(
        F.min_by("leader", F.xxhash64(seed, "leader")).alias("leader")
    )


def _iter_chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        batch_table = pa.Table.from_batches([batch])
        buffer = (
            batch_table if buffer is None else pa.concat_tables([buffer, batch_table])
        )
        while buffer.num_rows >= size:
            yield buffer.slice(0, size)
            buffer = buffer.slice(size)
    if buffer is not None and buffer.num_rows:
        yield buffer


def _find_chunk_representatives(chunk: pa.Table) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        [*chunk["a"].chunks, *chunk["b"].chunks]
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    node_hashes = np.empty(len(endpoints.dictionary), dtype=np.int64)
    node_hashes[codes] = np.concatenate(
        [chunk["lot_a"].to_numpy(), chunk["lot_b"].to_numpy()]
    )
    hash_order = np.argsort(node_hashes)
    nodes = endpoints.dictionary.take(hash_order)
    src, dst = np.split(np.argsort(hash_order)[codes], 2)
    return pa.record_batch(
        {
            "node": nodes,
            "leader": nodes.take(_find_component_roots(src, dst, len(nodes))),
        }
    )


def _find_component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Map nodes 0 to ``n_nodes`` - 1 to the smallest node in their component, given edges from ``src`` to ``dst``."""
    roots = np.arange(n_nodes)
    while not np.array_equal(roots[src], roots[dst]):
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots
