"""Remove all but the first occurrence of long byte strings using a distributed sparse suffix array.

Only the suffixes that start at anchors are sorted, about one in 35. Every window contains an anchor at a
content-defined offset, so two windows are equal if and only if the text matches both from their anchors forward to
their ends and from their anchors back to their starts. Suffixes are bucketed by their leading bytes, Spark shuffles
the buckets, and each task sorts its buckets twice: by the suffixes of the text, and by those of the reversed text.
The longest common prefixes of adjacent sorted suffixes then determine which windows are equal.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from sievehouse.llm.common.tables import encode_documents, store, count_text_bytes
from sievehouse.llm.common.tasks import (
    CHUNK_BYTES,
    positions_in_runs,
    iter_rows,
    iter_text_chunks,
)
from sievehouse.llm.dedup.anchors import find_anchored_runs, hash_substrings
from sievehouse.llm.dedup.count_min import find_candidate_repeats
from sievehouse.llm.dedup.places import (
    MAX_ANCHOR_RECORDS,
    SPAN_SCHEMA,
    SEGMENT_SCHEMA,
    SEGMENT_DDL,
    Matcher,
    AnchorShard,
    find_duplicate_ranges,
    map_with_ranges,
    places,
)
from sievehouse.llm.dedup.suffix_sort import sort_suffixes
from sievehouse.runtime.scratch import drop_materialized

WINDOW_BYTES = 100

# There are about three anchors per window length of text, and the prefilter allocates four counters per anchor.
_COUNTERS_PER_WINDOW_LENGTH = 12
_BYTES_PER_GROUP = 1_500_000
_SYMBOL_BATCH_SIZE = 6_000_000


def remove_repeated_bytes(
    documents: DataFrame,
    window_bytes: int = WINDOW_BYTES,
    max_anchor_records: int = MAX_ANCHOR_RECORDS,
) -> DataFrame:
    """Remove every byte covered by a substring of length ``window_bytes`` that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or at a smaller offset in the same one, including overlaps.
    Substrings are matched against the original input and never cross documents. Returns ``doc_id``, ``n_bytes``, the
    maximal ``removed`` spans (``start`` and exclusive ``end``) and the ``kept`` bytes, which may contain partial
    multi-byte characters.

    The result is exact. Text whose anchors occur only once can't be a duplicate and isn't sorted. To handle skew, if
    an anchor has more than about ``max_anchor_records`` occurrences, each of its windows becomes a separate suffix,
    which distributes them across all tasks.

    Null texts are treated as empty, texts shorter than a window are unchanged, and long texts are not truncated. Rows
    with a null ``doc_id`` are dropped, rows that share one are deduplicated by keeping the greatest text, and other
    columns are ignored. Empty input produces an empty result.
    """
    texts = encode_documents(documents)
    n_bytes = count_text_bytes(texts)
    sketch_width = _COUNTERS_PER_WINDOW_LENGTH * n_bytes // window_bytes
    candidates = store(
        find_candidate_repeats(
            texts, partial(_iter_keyed_runs, window=window_bytes), sketch_width
        )
    )
    segments = store(
        map_with_ranges(
            texts,
            n_bytes,
            candidates,
            partial(_extract_segments, window=window_bytes),
            SEGMENT_DDL,
        )
    )

    matcher = _SuffixMatcher(window_bytes)
    duplicate_ranges = find_duplicate_ranges(
        segments, n_bytes, matcher, max_anchor_records, reach=window_bytes - 1
    )
    drop_materialized(candidates, segments)

    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return map_with_ranges(texts, n_bytes, duplicate_ranges, _remove_bytes, schema)


def _concat_texts(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets: each text's start, followed by the total length."""
    offsets = np.r_[0, np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)]
    return np.frombuffer(b"".join(texts.to_pylist()), np.uint8), offsets


def _stretches(
    ranges: Iterable[tuple[int, bytes, int, int]], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the bytes covered by each range of windows, split into segments of bounded length."""
    segments = [
        (doc_id, offset, text[offset : min(end, offset + CHUNK_BYTES) + window - 1])
        for doc_id, text, start, end in ranges
        for offset in range(start, end, CHUNK_BYTES)
    ]
    if segments:
        yield pa.record_batch(list(zip(*segments)), schema=SEGMENT_SCHEMA)


def _extract_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batch.drop_null() for batch in batches):
        rows = iter_rows(chunk, "doc_id", "text", "starts", "ends")
        ranges = (
            (doc_id, text, *bounds)
            for doc_id, text, starts, ends in rows
            for bounds in zip(starts, ends)
        )
        yield from _stretches(ranges, window)


class _AnchoredChunk:
    """A chunk of segments split into ``runs`` of windows, with their spans (``places``) and anchor hashes (``keys``)."""

    def __init__(self, segments: pa.RecordBatch, window: int):
        self.data, offsets = _concat_texts(segments["text"])
        anchor_bytes = max(1, (window - 1) // 3)
        self.runs = runs = find_anchored_runs(self.data, offsets, window, anchor_bytes)
        self.keys = hash_substrings(self.data, runs.anchors, anchor_bytes)
        doc_ids = segments["doc_id"].to_numpy()
        shifts = segments["start"].to_numpy() - offsets[:-1]
        self.places = places(
            doc_ids[runs.text_numbers],
            runs.starts + shifts[runs.text_numbers],
            runs.lengths,
        )


def _iter_keyed_runs(
    documents: pa.RecordBatch, window: int
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    full_ranges = (
        (doc_id, text, 0, len(text) - window + 1)
        for doc_id, text in iter_rows(documents, "doc_id", "text")
    )
    for segments in iter_text_chunks(_stretches(full_ranges, window), 2 * CHUNK_BYTES):
        chunk = _AnchoredChunk(segments, window)
        yield chunk.places, chunk.keys


class _SuffixMatcher(Matcher):
    """Matches windows by sorting suffixes.

    Each record is one suffix: ``key`` is its bucket, and it starts ``lead`` bytes into the ``text`` of its windows.
    """

    bytes_per_group = _BYTES_PER_GROUP

    def __init__(self, window: int):
        self._window = window
        self.records_at_once = _SYMBOL_BATCH_SIZE // window

    def anchors(self, segments: pa.RecordBatch) -> np.ndarray:
        return _AnchoredChunk(segments, self._window).keys

    def records(
        self, segments: pa.RecordBatch, shard: AnchorShard
    ) -> Iterator[pa.Table]:
        chunk = _AnchoredChunk(segments, self._window)
        shard_rows = shard.select(chunk.keys)
        for batch_slice in self._portions(len(shard_rows)):
            rows = shard_rows[batch_slice]
            starts = chunk.runs.starts[rows]
            anchors = chunk.runs.anchors[rows]
            yield self._spelled(
                chunk.places.take(rows),
                chunk.data,
                starts,
                anchors - starts,
                chunk.keys[rows],
            )

    def by_content(self, records: pa.Table) -> Iterator[pa.Table]:
        data, offsets = _concat_texts(records["text"])
        doc_ids, span_starts, lengths = (
            records[name].to_numpy() for name in SPAN_SCHEMA.names
        )
        all_rows = np.repeat(np.arange(len(lengths)), lengths)
        all_positions = positions_in_runs(lengths)
        for batch_slice in self._portions(len(all_rows)):
            rows = all_rows[batch_slice]
            positions = all_positions[batch_slice]
            spans = places(
                doc_ids[rows], span_starts[rows] + positions, np.ones_like(rows)
            )
            starts = offsets[rows] + positions
            yield self._spelled(
                spans,
                data,
                starts,
                np.zeros_like(rows),
                hash_substrings(data, starts, self._window),
            )

    def compare(self, records: pa.Table) -> tuple[pa.Table, pa.Table]:
        has_shared_key = pd.Index(records["key"].to_numpy()).duplicated(keep=False)
        candidates = records.filter(has_shared_key).sort_by(
            [("doc_id", "ascending"), ("start", "ascending")]
        )
        doc_ids, starts, lengths = (
            candidates[name].to_numpy() for name in SPAN_SCHEMA.names
        )
        is_duplicate = _flag_duplicate_windows(candidates, self._window)

        edges = np.diff(
            is_duplicate.view(np.int8), prepend=np.int8(0), append=np.int8(0)
        )
        (rows, run_starts), (_, run_ends) = np.nonzero(edges > 0), np.nonzero(edges < 0)
        originals = pa.concat_tables(
            [
                records.filter(~has_shared_key),
                candidates.filter(is_duplicate.sum(axis=1) < lengths),
            ]
        )
        return (
            places(doc_ids[rows], starts[rows] + run_starts, run_ends - run_starts),
            originals,
        )

    def _portions(self, n_records: int) -> Iterator[slice]:
        return (
            slice(start, start + self.records_at_once)
            for start in range(0, n_records, self.records_at_once)
        )

    def _spelled(
        self,
        spans: pa.Table,
        data: np.ndarray,
        starts: np.ndarray,
        anchor_offsets: np.ndarray,
        keys: np.ndarray,
    ) -> pa.Table:
        buffer = data.tobytes()
        ends = starts + spans["length"].to_numpy() + self._window - 1
        texts = pa.array(
            [buffer[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
            pa.binary(),
        )
        keyed_spans = spans.append_column(
            "lead", [anchor_offsets.astype(np.int32)]
        ).append_column("key", [keys])
        return keyed_spans.append_column("text", texts)


def _flag_duplicate_windows(records: pa.Table, window: int) -> np.ndarray:
    """Return a mask of the windows in ``records`` that duplicate an earlier one. Records must be in corpus order."""
    is_duplicate = np.zeros((records.num_rows, window), bool)
    if not records.num_rows:
        return is_duplicate
    keys, anchor_offsets, lengths = (
        records[name].to_numpy() for name in ("key", "lead", "length")
    )
    data, offsets = _concat_texts(records["text"])
    anchors = offsets[:-1] + anchor_offsets
    max_anchor_offset = int(anchor_offsets.max())
    forward = _SortedSuffixes(data, anchors, offsets[1:] - anchors, window, keys)
    backward = _SortedSuffixes(
        data[::-1], len(data) - anchors, anchor_offsets, max(1, max_anchor_offset), keys
    )
    for anchor_offset in range(max_anchor_offset + 1):
        rows = np.flatnonzero(
            (anchor_offset <= anchor_offsets)
            & (anchor_offsets - anchor_offset < lengths)
        )
        content_ids = forward.classes(rows, window - anchor_offset) * (
            len(keys) + 1
        ) + backward.classes(rows, anchor_offset)
        duplicate_rows = rows[pd.Index(content_ids).duplicated()]
        is_duplicate[duplicate_rows, anchor_offsets[duplicate_rows] - anchor_offset] = (
            True
        )
    return is_duplicate


class _SortedSuffixes:
    """The suffixes of ``data`` at ``starts``, of the given ``sizes``, sorted by their first ``depth`` bytes."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        depth: int,
        buckets: np.ndarray,
    ):
        symbols = sliding_window_view(np.pad(data, (0, depth)), depth)[
            starts
        ] + np.uint16(1)
        symbols *= np.arange(depth) < sizes[:, None]
        order, self._extensions = sort_suffixes(symbols, buckets)
        self._ranks = np.argsort(order)

    def classes(self, rows: np.ndarray, length: int) -> np.ndarray:
        """Return equivalence class ids that group the suffixes in each bucket by their first ``length`` bytes."""
        return np.cumsum(self._extensions < length)[self._ranks[rows]]


def _remove_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "n_bytes": pa.int64(),
            "removed": pa.list_(span_type),
            "kept": pa.binary(),
        }
    )
    for chunk in iter_text_chunks(batches):
        cleaned_rows = []
        for doc_id, text, starts, ends in iter_rows(
            chunk, "doc_id", "text", "starts", "ends"
        ):
            starts, ends = starts or [], ends or []
            cleaned_text = b"".join(
                text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
            )
            cleaned_rows.append(
                (doc_id, len(text), list(zip(starts, ends)), cleaned_text)
            )
        yield pa.record_batch(list(zip(*cleaned_rows)), schema=schema)
