"""Deduplicate passages across documents using sliding word windows, keeping the earliest document's copy."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from sievehouse.llm.common.tables import encode_documents, store, count_text_bytes
from sievehouse.llm.common.tasks import (
    CHUNK_BYTES,
    positions_in_runs,
    iter_rows,
    iter_text_chunks,
)
from sievehouse.llm.dedup.anchors import sliding_minimum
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
from sievehouse.runtime.scratch import drop_materialized

WINDOW_WORDS = 13

_WINDOW_BATCH_SIZE = 300_000
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.binary(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
    }
)


def remove_repeated_windows(
    documents: DataFrame,
    window_words: int = WINDOW_WORDS,
    counters_per_byte: float = 0.4,
    max_anchor_records: int = MAX_ANCHOR_RECORDS,
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller ``doc_id``.

    Returns ``doc_id``, ``text`` (the remaining words, joined by single spaces), ``n_words`` and ``n_removed``. Words
    are split on ASCII whitespace and compared without normalization. Windows are matched against the original
    input, and repeats within the first document containing a window are retained.

    A count-min sketch with a width of ``counters_per_byte`` per byte of text first filters out unique windows.
    A second pass groups the candidates by exact content, so the last two arguments affect only performance.

    Null texts have no words, texts shorter than a window are retained, and long texts are searched in full. Rows
    with a null ``doc_id`` are dropped, duplicate IDs are resolved by taking the maximum text, and other columns are
    ignored. Empty input produces an empty result.
    """
    texts = encode_documents(documents)
    n_bytes = count_text_bytes(texts)
    sketch_width = int(n_bytes * counters_per_byte)
    candidates = store(
        find_candidate_repeats(
            texts, partial(_iter_hashed_windows, size=window_words), sketch_width
        )
    )
    segments = store(
        map_with_ranges(
            texts,
            n_bytes,
            candidates,
            partial(_extract_segments, size=window_words),
            SEGMENT_DDL,
        )
    )

    matcher = _WordMatcher(window_words)
    duplicate_ranges = find_duplicate_ranges(
        segments, n_bytes, matcher, max_anchor_records, reach=window_words - 1
    )
    drop_materialized(candidates, segments)

    schema = "doc_id long, text binary, n_words long, n_removed long"
    cleaned = map_with_ranges(texts, n_bytes, duplicate_ranges, _remove_words, schema)
    return cleaned.withColumn("text", cleaned.text.cast("string"))


class _WordWindows:
    """Sliding windows of ``size`` words over a chunk of segments. Word indices are relative to the whole chunk."""

    def __init__(self, segments: pa.RecordBatch, size: int):
        self._stretches, self._size = segments, size
        hashes_by_segment = [
            _hash_texts(text.split()) for text in segments["text"].to_pylist()
        ]
        n_words = np.array([len(word_hashes) for word_hashes in hashes_by_segment])
        self._word_hashes = np.concatenate(hashes_by_segment)
        self._n_windows = np.maximum(n_words - size + 1, 0)
        self._offsets = positions_in_runs(self._n_windows)
        self.first_words = (
            np.repeat(np.cumsum(n_words) - n_words, self._n_windows) + self._offsets
        )

    def places(self) -> pa.Table:
        doc_ids, starts = (
            np.repeat(self._stretches[name].to_numpy(), self._n_windows)
            for name in ("doc_id", "start")
        )
        return places(doc_ids, starts + self._offsets, np.ones_like(starts))

    def hashes(self) -> np.ndarray:
        return self._phrase_hashes(self._size)[self.first_words]

    def anchors(self) -> np.ndarray:
        """Return each window's minimizer: its minimum n-gram hash, where n is a third of the window size."""
        ngram_size = (self._size + 2) // 3
        return sliding_minimum(
            self._phrase_hashes(ngram_size), self._size - ngram_size + 1
        )[self.first_words]

    def _phrase_hashes(self, n_words: int) -> np.ndarray:
        hashes = np.zeros(max(len(self._word_hashes) - n_words + 1, 0), np.uint64)
        for offset in range(n_words):
            hashes *= np.uint64(0x2545F4914F6CDD1D)
            hashes += self._word_hashes[offset : offset + len(hashes)]
        return hashes


class _WordMatcher(Matcher):
    """Match records that each hold one window and its text. Overlapping windows share a batch and compress well."""

    records_at_once = _WINDOW_BATCH_SIZE
    bytes_per_group = CHUNK_BYTES

    def __init__(self, size: int):
        self._size = size

    def anchors(self, segments: pa.RecordBatch) -> np.ndarray:
        return _WordWindows(segments, self._size).anchors()

    def records(
        self, segments: pa.RecordBatch, shard: AnchorShard
    ) -> Iterator[pa.Table]:
        windows = _WordWindows(segments, self._size)
        joined = b" ".join(segments["text"].to_pylist())
        space_offsets = np.r_[
            -1, np.flatnonzero(np.frombuffer(joined, np.uint8) == ord(" ")), len(joined)
        ]
        keys = windows.anchors()
        rows = shard.select(keys)
        first_words = windows.first_words[rows]
        bounds = zip(
            (space_offsets[first_words] + 1).tolist(),
            space_offsets[first_words + self._size].tolist(),
        )
        texts = pa.array([joined[start:end] for start, end in bounds], pa.binary())
        yield windows.places().take(rows).append_column(
            "key", [keys[rows]]
        ).append_column("text", texts)

    def by_content(self, records: pa.Table) -> Iterator[pa.Table]:
        yield records.set_column(
            records.schema.get_field_index("key"),
            "key",
            [_hash_texts(records["text"].to_pylist())],
        )

    def compare(self, records: pa.Table) -> tuple[pa.Table, pa.Table]:
        group_ids = (
            records["text"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        doc_ids = records["doc_id"].to_numpy()
        min_doc_ids = np.full(len(group_ids), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, group_ids, doc_ids)
        is_duplicate = doc_ids > min_doc_ids[group_ids]
        return records.select(SPAN_SCHEMA.names).filter(is_duplicate), records.filter(
            ~is_duplicate
        )


def _hash_texts(texts: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, texts), np.uint64)


def _iter_hashed_windows(
    documents: pa.RecordBatch, size: int
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    windows = _WordWindows(
        documents.append_column("start", pa.repeat(0, documents.num_rows)), size
    )
    yield windows.places(), windows.hashes()


def _extract_segments(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the words covered by each range of windows, split into segments of bounded length."""
    for chunk in iter_text_chunks(batch.drop_null() for batch in batches):
        segments = []
        for doc_id, text, starts, ends in iter_rows(
            chunk, "doc_id", "text", "starts", "ends"
        ):
            words = text.split()
            for start, end in zip(starts, ends):
                for offset in range(start, end, _WINDOW_BATCH_SIZE):
                    segment_words = words[
                        offset : min(end, offset + _WINDOW_BATCH_SIZE) + size - 1
                    ]
                    segments.append((doc_id, offset, b" ".join(segment_words)))
        yield pa.record_batch(list(zip(*segments)), schema=SEGMENT_SCHEMA)


def _remove_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        cleaned = []
        for doc_id, text, starts, ends in iter_rows(
            chunk, "doc_id", "text", "starts", "ends"
        ):
            words, retained_words = text.split(), []
            for start, end in zip([0, *(ends or [])], [*(starts or []), len(words)]):
                retained_words += words[start:end]
            cleaned.append(
                (
                    doc_id,
                    b" ".join(retained_words),
                    len(words),
                    len(words) - len(retained_words),
                )
            )
        yield pa.record_batch(list(zip(*cleaned)), schema=_RESULT_SCHEMA)
