"""A count-min sketch prefilter (Cormode and Muthukrishnan, 2005) that excludes text guaranteed to be unique.

To distinguish one occurrence from two, the sketch needs more counters than the corpus has windows, which is too many
for one machine, so it is sharded by key. Each chunk of a partition builds a partial sketch. Because it touches few
counters, it is stored sparsely as a 32-bit address, which selects a key's counter in each row, and an increment.
Each shard adds the partial sketches to its counters and emits the spans with an estimated count of at least two.
Counts can only be overestimated, so there are no false negatives.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sievehouse.llm.common.parcels import (
    PACKED_BATCH_SCHEMA,
    BatchShuffler,
    unpack_batches,
)
from sievehouse.llm.common.tasks import CHUNK_BYTES, iter_text_chunks
from sievehouse.llm.dedup.places import merge_ranges_by_document, pack_spans_by_document
from sievehouse.runtime.session import get_shuffle_partitions

MAX_SHARD_WIDTH = 4_000_000

# One odd multiplier for each row of the sketch.
_ROW_HASHES = np.array(
    [0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63],
    np.uint64,
)


class CountMinShard:
    """One shard of a count-min sketch, with four rows of ``width`` counters."""

    def __init__(self, width: int):
        self._counters = np.zeros((len(_ROW_HASHES), width), np.uint32)

    def merge(self, addresses: np.ndarray, increments: np.ndarray) -> None:
        """Add a sparse sketch to this shard's counters."""
        for row, buckets in self._cells(addresses):
            np.add.at(row, buckets, increments.astype(np.uint32))

    def estimate(self, addresses: np.ndarray) -> np.ndarray:
        return np.minimum.reduce(
            [row[buckets] for row, buckets in self._cells(addresses)]
        )

    def _cells(self, addresses: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for row, multiplier in zip(self._counters, _ROW_HASHES):
            hashes = addresses * multiplier >> np.uint64(32)
            yield row, (hashes * np.uint64(len(row)) >> np.uint64(32)).view(np.int64)


def find_candidate_repeats(
    texts_df: DataFrame,
    extract_spans: Callable[[pa.RecordBatch], Iterable[tuple[pa.Table, np.ndarray]]],
    width: int,
) -> DataFrame:
    """Return ``doc_id``, ``starts`` and ``ends`` for the ranges of windows whose key may occur more than once.

    ``extract_spans`` yields the spans in a chunk of ``texts_df`` and their 64-bit keys. ``width`` is the total sketch
    width across all shards. With three counters per distinct key, the false positive rate is about 1 in 150.
    """
    shuffler = BatchShuffler(
        width / MAX_SHARD_WIDTH, get_shuffle_partitions(texts_df.sparkSession)
    )
    shard_width = max(1, width // shuffler.n_groups)

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return shuffler.pack_all(sketch_chunks(batches))

    def sketch_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Table, np.ndarray]]:
        for chunk in iter_text_chunks(batches, 2 * CHUNK_BYTES):
            for spans, keys in extract_spans(chunk):
                increments = _compute_capped_counts(keys)
                sketch = spans.append_column(
                    "address", [keys.astype(np.uint32)]
                ).append_column("amount", [increments])
                # Spans with a zero increment are known duplicates, so route them by doc_id to avoid hot-key skew.
                yield sketch, np.where(
                    increments > 0, keys, spans["doc_id"].to_numpy().view(np.uint64)
                )

    def merge_shard(
        packed_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shard = CountMinShard(shard_width)
        pending_sketches = []
        for sketch in unpack_batches(packed_batches):
            addresses = sketch["address"].to_numpy()
            increments = sketch["amount"].to_numpy()
            shard.merge(addresses, increments)
            is_candidate = (increments == 0) | (shard.estimate(addresses) > 1)
            pending_sketches.append(sketch.filter(~is_candidate))
            yield pack_spans_by_document(shuffler, sketch.filter(is_candidate))
        for sketch in pending_sketches[:-1]:
            yield pack_spans_by_document(
                shuffler,
                sketch.filter(shard.estimate(sketch["address"].to_numpy()) > 1),
            )

    # Sort so that chunking is deterministic across task retries.
    sketches_df = texts_df.sortWithinPartitions("doc_id").mapInArrow(
        sketch_partition, PACKED_BATCH_SCHEMA
    )
    return merge_ranges_by_document(
        shuffler.deliver(sketches_df).applyInArrow(merge_shard, PACKED_BATCH_SCHEMA),
        shuffler,
    )


def _compute_capped_counts(keys: np.ndarray) -> np.ndarray:
    """Return each key's count, capped at 2, at its first occurrence and 0 at later occurrences."""
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    counts = np.zeros(len(keys), np.uint8)
    counts[is_first] = np.minimum(np.bincount(codes), 2)
    return counts
