"""Unit-sphere geometry for embedding similarity search.

A *ball* bounds ``weight`` vectors within an angular ``radius`` of its ``center``, and its ``node`` is their smallest
id. The *gap* between two balls is a lower bound on the angle between their vectors. Most balls hold a single vector:
centers are shuffled many times, so they are quantized to int8, and the radius covers the quantization error.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BALL_SCHEMA = "node long, center array<tinyint>, radius double, weight long"
BLOCK_SIZE = 1024

# Angles within this margin of a threshold are always checked against the original vectors, not the ball bounds.
MARGIN = 1e-5

_TREE_DEPTH = 62


def to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert same-dimension vectors to float64 rows, each scaled by a power of two so squaring cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def pairwise_angles(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the angle between each unit vector in ``a`` and each unit vector in ``b``."""
    return np.arccos((a @ b.T).clip(-1, 1))


def split_by_dimension(
    batch: pa.RecordBatch, dims: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Split ``batch`` by vector dimension, given per row in ``dims``."""
    return (batch.filter(pc.equal(dims, dim)) for dim in pc.unique(dims))


def quantize(vectors: np.ndarray) -> np.ndarray:
    """Quantize vectors to integers in [-127, 127], approximately preserving direction. Idempotent."""
    return np.rint(vectors * (127 / np.abs(vectors).max(axis=1, keepdims=True)))


def build_centers_array(centers: np.ndarray) -> pa.Array:
    offsets = np.arange(len(centers) + 1, dtype=np.int32) * centers.shape[1]
    return pa.ListArray.from_arrays(offsets, quantize(centers).astype(np.int8).ravel())


def to_singleton_balls(vectors_df: DataFrame) -> DataFrame:
    """Convert each (``vec_id``, ``embedding``) row to a single-vector ball."""

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in split_by_dimension(
                batch, batch["embedding"].value_lengths()
            ):
                unit_vectors = l2_normalize(to_scaled_matrix(sub_batch["embedding"]))
                weights = np.ones(sub_batch.num_rows, np.int64)
                errors = np.arccos(
                    (unit_vectors * l2_normalize(quantize(unit_vectors)))
                    .sum(axis=1)
                    .clip(-1, 1)
                )
                yield pa.record_batch(
                    {
                        "node": sub_batch["vec_id"],
                        "center": build_centers_array(unit_vectors),
                        "radius": errors,
                        "weight": weights,
                    }
                )

    return vectors_df.mapInArrow(convert_batches, BALL_SCHEMA)


def sort_by_projection_trees(balls_df: DataFrame, tree_seeds: range) -> DataFrame:
    """Replicate the balls for each random projection tree and sort them in leaf order for :func:`iter_blocks`.

    Nearby balls tend to sort close together. Range partitioning stays balanced even when the data is skewed.
    """

    def add_tree_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in split_by_dimension(batch, batch["center"].value_lengths()):
                centers = to_scaled_matrix(sub_batch["center"])
                for seed in tree_seeds:
                    hyperplanes = np.random.default_rng(seed).standard_normal(
                        (centers.shape[1], _TREE_DEPTH)
                    )
                    paths = (centers @ hyperplanes > 0) @ (1 << np.arange(_TREE_DEPTH))
                    space_ids = np.full(len(paths), seed << 32 | centers.shape[1])
                    yield sub_batch.append_column(
                        "space", pa.array(space_ids)
                    ).append_column("path", pa.array(paths))

    sort_cols = ["space", "path", "node"]
    selected_df = balls_df.select("node", "center", "radius", "weight")
    with_paths_df = selected_df.mapInArrow(
        add_tree_paths, f"{BALL_SCHEMA}, space long, path long"
    )
    return with_paths_df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)


def iter_blocks(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of at most ``size`` consecutive balls with the same tree and dimension."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        bounds = [
            *np.flatnonzero(np.diff(combined["space"].to_numpy(), prepend=-1)).tolist(),
            combined.num_rows,
        ]
        blocks = [
            combined[i : min(i + size, end)]
            for start, end in pairwise(bounds)
            for i in range(start, end, size)
        ]
        yield from blocks[:-1]
        pending = blocks[-1:]
    yield from pending
