"""Bin packing of document pieces into training sequences, using an island-model genetic algorithm.

Pieces are hash-partitioned into shards of bounded size with similar length distributions. Each shard is packed
by several islands in separate tasks. After each epoch, a shuffle migrates every island's best packing to the
next island in its shard. After the last epoch, the best packing for each shard is selected.
"""

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sievehouse.llm.common.tables import store
from sievehouse.llm.tokens.island import Island
from sievehouse.llm.tokens.pieces import SEQUENCE_TOKENS
from sievehouse.runtime.session import get_shuffle_partitions

_ISLAND_SCHEMA = "shard long, island long, lengths array<int>, packings array<array<int>>, cost array<long>"


@dataclass(frozen=True)
class GeneticSearchConfig:
    """Search budget for the genetic algorithm. Each shard may end with one partially filled sequence."""

    pieces_per_shard: int = 20_000
    islands_per_shard: int = 3
    population: int = 5
    epochs: int = 3
    children_per_epoch: int = 40


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    config: GeneticSearchConfig = GeneticSearchConfig(),
) -> DataFrame:
    """Assign each piece to a sequence, adding or replacing ``sequence_id`` and ``offset`` (contiguous from 0).

    ``pieces`` is keyed by ``doc_id`` and ``piece``, as returned by ``tokenize_documents``; other columns pass through.
    No sequence exceeds ``capacity`` tokens. Length ties are broken by id, so the result is independent of input
    partitioning. Empty input produces empty output. Raises ``ValueError`` if any ``length`` is null or outside
    the range 1 to ``capacity``.
    """
    pieces = store(pieces.drop("sequence_id", "offset"))
    n_pieces, n_valid = pieces.select(
        F.count("*"), F.count_if(F.col("length").between(1, capacity))
    ).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces don't have a length from 1 to {capacity}."
        )

    n_shards = max(1, math.ceil(n_pieces / config.pieces_per_shard))
    item = F.struct(F.col("length").cast("int").alias("length"), "doc_id", "piece")
    by_shard = pieces.groupBy(
        F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_shards)).alias("shard")
    )
    shards = store(
        by_shard.agg(F.sort_array(F.collect_list(item), asc=False).alias("items"))
    )

    best_packings = _optimize_packings(
        shards.select("shard", F.col("items.length").alias("lengths")), capacity, config
    )
    packed_items = shards.join(best_packings.hint("merge"), "shard").select(
        "shard", F.inline(F.arrays_zip("items", "packing"))
    )
    sequence_window = Window.partitionBy("shard", "packing").orderBy(
        "items.doc_id", "items.piece"
    )
    assignments = packed_items.select(
        "items.doc_id",
        "items.piece",
        (F.shiftleft("shard", 32) + F.col("packing")).alias("sequence_id"),
        (F.sum("items.length").over(sequence_window) - F.col("items.length")).alias(
            "offset"
        ),
    )
    return pieces.join(assignments.hint("merge"), ["doc_id", "piece"])


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, with the pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _optimize_packings(
    shards: DataFrame, capacity: int, config: GeneticSearchConfig
) -> DataFrame:
    island_ids = F.explode(
        F.sequence(F.lit(0).cast("long"), F.lit(config.islands_per_shard - 1))
    )
    islands = shards.withColumn("island", island_ids).withColumn(
        "packings", F.array().cast("array<array<int>>")
    )
    for epoch in range(config.epochs):
        # An explicit partition count stops Spark from coalescing these small but CPU-intensive partitions.
        repartitioned = islands.repartition(
            get_shuffle_partitions(shards.sparkSession), "shard", "island"
        )
        islands = repartitioned.groupBy("shard", "island").applyInArrow(
            _make_epoch_runner(epoch, capacity, config), _ISLAND_SCHEMA
        )
    elites = islands.select("shard", "cost", F.col("packings")[0].alias("packing"))
    rank = F.row_number().over(Window.partitionBy("shard").orderBy("cost", "packing"))
    return elites.withColumn("rank", rank).filter("rank = 1").select("shard", "packing")


def _make_epoch_runner(epoch: int, capacity: int, config: GeneticSearchConfig):
    def run_epoch(group: pa.Table) -> pa.Table:
        """Evolve an island from its own and migrant rows; return its updated row and a migrant for the next island."""
        shard = group["shard"][0].as_py()
        island_id = group["island"][0].as_py()
        lengths = group["lengths"][0].values.to_numpy()
        packings = [
            packing.values.to_numpy() for row in group["packings"] for packing in row
        ]
        island = Island(
            lengths,
            capacity,
            packings,
            config.population,
            seed=[shard, island_id, epoch],
        )
        island.evolve(config.children_per_epoch)
        return pa.table(
            {
                "shard": [shard, shard],
                "island": [island_id, (island_id + 1) % config.islands_per_shard],
                "lengths": pa.array([lengths, lengths], pa.list_(pa.int32())),
                "packings": pa.array(
                    [island.packings, island.packings[:1]],
                    pa.list_(pa.list_(pa.int32())),
                ),
                "cost": pa.array(
                    [island.best_cost, island.best_cost], pa.list_(pa.int64())
                ),
            }
        )

    return run_epoch
