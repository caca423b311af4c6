"""Represent spans in documents and find those that duplicate earlier content.

A *window* is a fixed number of consecutive words or bytes. A *span* is a run of windows in a document, given by
``doc_id``, the position ``start`` of the first window, and the window count ``length``.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievehouse.llm.common.parcels import (
    MAX_ROUTES,
    PACKED_BATCH_SCHEMA,
    BatchShuffler,
    unpack_batches,
)
from sievehouse.llm.common.tables import store, count_text_bytes
from sievehouse.llm.common.tasks import iter_text_chunks
from sievehouse.runtime.scratch import drop_materialized
from sievehouse.runtime.session import get_shuffle_partitions

SPAN_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int32(), "length": pa.int32()}
)
SEGMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int32(), "text": pa.binary()}
)
SEGMENT_DDL = "doc_id long, start int, text binary"

MAX_ANCHOR_RECORDS = 100_000

_MAX_SKEWED_ANCHORS = 4_000_000
_SAMPLES_PER_SKEWED_ANCHOR = 100
_PASSES_PER_CORPUS = 4
_TEXT_BYTES_PER_TASK = 128 * 1024 * 1024
_RANGES_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "starts": pa.list_(pa.int32()), "ends": pa.list_(pa.int32())}
)


def places(doc_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Table:
    return pa.table(
        [doc_ids, starts.astype(np.int32), lengths.astype(np.int32)], schema=SPAN_SCHEMA
    )


def pack_spans_by_document(shuffler: BatchShuffler, spans: pa.Table) -> pa.RecordBatch:
    """Pack ``spans`` into batches for a shuffle keyed by ``doc_id``."""
    return shuffler.pack(spans.select(SPAN_SCHEMA.names), spans["doc_id"].to_numpy())


def merge_ranges_by_document(
    packed_spans: DataFrame, shuffler: BatchShuffler, reach: int = 0
) -> DataFrame:
    """Merge overlapping or adjacent spans into ranges, returning ``doc_id``, ``starts`` and exclusive ``ends``.

    Each span is first extended by ``reach``. Pass the window size minus one to get the full extent of its windows.
    """

    def merge_spans(
        packed_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        spans = pa.concat_tables(unpack_batches(packed_batches))
        documents = spans["doc_id"].combine_chunks().dictionary_encode()
        starts = (documents.indices.to_numpy().astype(np.int64) << 32) + spans[
            "start"
        ].to_numpy()
        starts, ends = np.sort(starts), np.sort(
            starts + spans["length"].to_numpy() + reach
        )
        gaps = starts[1:] > ends[:-1]
        starts, ends = starts[np.r_[True, gaps]], ends[np.r_[gaps, True]]
        offsets = np.searchsorted(
            starts >> 32, np.arange(len(documents.dictionary) + 1)
        ).astype(np.int32)
        starts, ends = (
            pa.ListArray.from_arrays(offsets, bounds.astype(np.int32))
            for bounds in (starts, ends)
        )
        yield pa.record_batch(
            {"doc_id": documents.dictionary, "starts": starts, "ends": ends}
        )

    return shuffler.deliver(packed_spans).applyInArrow(
        merge_spans, "doc_id long, starts array<int>, ends array<int>"
    )


def map_with_ranges(
    texts: DataFrame,
    corpus_bytes: int,
    ranges: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` over ``texts`` joined with the ``starts`` and ``ends`` of their ``ranges`` (null if none).

    The ranges grow with the corpus and can't be broadcast, so the texts have to be shuffled too. They are shuffled
    as packed batches, which use far less disk than the rows of a regular join.
    """
    n_tasks = min(get_shuffle_partitions(texts.sparkSession), MAX_ROUTES)
    n_tasks = max(n_tasks, math.ceil(corpus_bytes / _TEXT_BYTES_PER_TASK))
    shuffler = BatchShuffler(n_tasks, n_tasks)

    def pack_by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return shuffler.pack_all(
            (pa.table(batch), batch["doc_id"].to_numpy()) for batch in batches
        )

    def pack_and_tag(df: DataFrame, sort_order: int) -> DataFrame:
        return shuffler.forward(
            df.mapInArrow(pack_by_document, PACKED_BATCH_SCHEMA)
        ).withColumn("turn", F.lit(sort_order))

    shuffled = (
        pack_and_tag(ranges, 0)
        .union(pack_and_tag(texts, 1))
        .repartitionById(n_tasks, "route")
        .sortWithinPartitions("turn")
    )
    return shuffled.mapInArrow(
        lambda packed_batches: function(_join_texts_with_ranges(packed_batches)), schema
    )


def _join_texts_with_ranges(
    packed_batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Left-join a partition's texts to its ranges. The ranges come first and are buffered; the texts are streamed."""
    ranges = _RANGES_SCHEMA.empty_table()
    for is_text, tables in groupby(
        unpack_batches(packed_batches, 1), lambda table: "text" in table.column_names
    ):
        if not is_text:
            ranges = pa.concat_tables(tables).combine_chunks()
            continue
        doc_ids = pd.Index(ranges["doc_id"].to_numpy())
        for table in tables:
            rows = doc_ids.get_indexer(table["doc_id"].to_numpy())
            matched = ranges.take(pa.array(rows, mask=rows < 0))
            yield from table.append_column("starts", matched["starts"]).append_column(
                "ends", matched["ends"]
            ).to_batches()


class AnchorShard(NamedTuple):
    """One of ``n_shares`` roughly equal shards of the anchor key space."""

    number: int
    n_shares: int

    def select(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the ``keys`` that belong to this shard."""
        return np.flatnonzero(keys % np.uint64(self.n_shares) == self.number)


class Matcher(ABC):
    """Strategy for comparing the windows in a chunk of segments (see ``SEGMENT_DDL``).

    A *record* is a span with its ``text`` and a ``key`` that is the same for equal windows. The key is normally
    an anchor: a short, content-defined part of the windows, chosen so that adjacent windows share it.
    """

    records_at_once: int
    bytes_per_group: int

    @abstractmethod
    def anchors(self, segments: pa.RecordBatch) -> np.ndarray:
        """Return only the keys of the :meth:`records`, across all shards."""

    @abstractmethod
    def records(
        self, segments: pa.RecordBatch, shard: AnchorShard
    ) -> Iterator[pa.Table]:
        """Yield records that cover, exactly once, each window whose anchor is in ``shard``."""

    @abstractmethod
    def by_content(self, records: pa.Table) -> Iterator[pa.Table]:
        """Split ``records`` into one record per window, keyed by the window's full text."""

    @abstractmethod
    def compare(self, records: pa.Table) -> tuple[pa.Table, pa.Table]:
        """Return the spans that duplicate an earlier record, and the records that still contain a first occurrence."""


def find_duplicate_ranges(
    segments: DataFrame,
    corpus_bytes: int,
    matcher: Matcher,
    max_anchor_records: int,
    reach: int,
) -> DataFrame:
    """Find the spans in the materialized ``segments`` that duplicate an earlier span.

    The spans are merged with :func:`merge_ranges_by_document`, and the result is materialized.

    Records overlap, so they are several times the size of their text. The anchors are therefore processed in passes,
    one per quarter of the corpus size that the segments add up to, and each pass frees its shuffle files before the
    next begins. Equal windows have the same anchor, so they are compared in the same pass.
    """
    n_bytes = count_text_bytes(segments)
    n_tasks = get_shuffle_partitions(segments.sparkSession)
    n_groups = n_bytes / matcher.bytes_per_group
    n_passes = (
        math.ceil(min(_PASSES_PER_CORPUS * n_bytes / corpus_bytes, n_groups / n_tasks))
        if n_bytes
        else 1
    )
    anchor_shuffler = BatchShuffler(n_groups / n_passes, n_tasks)
    doc_shuffler = BatchShuffler(n_groups, n_tasks)
    skewed_anchors = _find_skewed_anchors(segments, matcher, max_anchor_records)
    pass_results = [
        store(
            _beaten_places(
                segments,
                AnchorShard(shard_index, n_passes),
                matcher,
                anchor_shuffler,
                skewed_anchors,
            )
        )
        for shard_index in range(n_passes)
    ]

    def repack_by_document(
        packed_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return doc_shuffler.pack_all(
            (spans, spans["doc_id"].to_numpy())
            for spans in unpack_batches(packed_batches, 250_000)
        )

    ranges = store(
        merge_ranges_by_document(
            reduce(DataFrame.union, pass_results).mapInArrow(
                repack_by_document, PACKED_BATCH_SCHEMA
            ),
            doc_shuffler,
            reach,
        )
    )
    drop_materialized(*pass_results)
    return ranges


def _beaten_places(
    segments: DataFrame,
    shard: AnchorShard,
    matcher: Matcher,
    shuffler: BatchShuffler,
    skewed_anchors: Broadcast,
) -> DataFrame:
    """Return the duplicate spans whose anchor is in ``shard``, as packed batches not yet partitioned by document.

    Records are deduplicated within their chunk before the shuffle. Each group then compares them incrementally and
    keeps only first occurrences, so a passage takes the memory of one copy however often it occurs. A skewed anchor
    could still put too many distinct texts in one group, so its windows are re-keyed by content.
    """

    def combine_with_keys(
        duplicates: pa.Table, originals: pa.Table
    ) -> tuple[pa.Table, np.ndarray]:
        # Known duplicate spans go through the same shuffle without their text, partitioned by document instead of by key.
        keys = np.concatenate(
            [
                originals["key"].to_numpy(),
                duplicates["doc_id"].to_numpy().view(np.uint64),
            ]
        )
        return (
            pa.concat_tables([originals, duplicates], promote_options="default"),
            keys,
        )

    def compare_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Table, np.ndarray]]:
        for records in (
            table
            for chunk in iter_text_chunks(batches)
            for table in matcher.records(chunk, shard)
        ):
            duplicates, originals = matcher.compare(records)
            is_skewed = np.isin(originals["key"].to_numpy(), skewed_anchors.value)
            yield combine_with_keys(duplicates, originals.filter(~is_skewed))
            if is_skewed.any():
                yield from (
                    combine_with_keys(*matcher.compare(table))
                    for table in matcher.by_content(originals.filter(is_skewed))
                )

    def compare_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return shuffler.pack_all(compare_chunks(batches))

    def compare_group(
        packed_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen = []
        for records in unpack_batches(packed_batches, matcher.records_at_once):
            known_duplicates = records.select(SPAN_SCHEMA.names).filter(
                records["text"].is_null()
            )
            duplicates, originals = matcher.compare(
                pa.concat_tables([*seen, records.filter(records["text"].is_valid())])
            )
            seen = [originals]
            yield pack_spans_by_document(
                BatchShuffler(n_groups=1, n_tasks=1),
                pa.concat_tables([known_duplicates, duplicates]),
            )

    return shuffler.deliver(
        segments.mapInArrow(compare_and_pack, PACKED_BATCH_SCHEMA)
    ).applyInArrow(compare_group, PACKED_BATCH_SCHEMA)


def _find_skewed_anchors(
    segments: DataFrame, matcher: Matcher, max_records: int
) -> Broadcast:
    """Detect skewed anchors from a sample and broadcast their keys as an array of at most 32 MB.

    The result only affects how evenly records are partitioned, never which ones are duplicates.
    """
    stride = max(1, max_records // _SAMPLES_PER_SKEWED_ANCHOR)

    def sample_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(0)
        for keys in map(matcher.anchors, iter_text_chunks(batches)):
            yield pa.record_batch(
                {"key": keys[rng.random(len(keys)) * stride < 1].view(np.int64)}
            )

    counts = segments.mapInArrow(sample_anchors, "key long").groupBy("key").count()
    skewed = store(counts.where(F.col("count") * stride > max_records))
    # This caps the broadcast size: fewer than N keys can each account for more than 1/N of the total.
    heavy_hitters = skewed.where(
        F.col("count") * _MAX_SKEWED_ANCHORS > skewed.select(F.sum("count")).scalar()
    )
    return segments.sparkSession.sparkContext.broadcast(
        heavy_hitters.toArrow()["key"].to_numpy().view(np.uint64)
    )
