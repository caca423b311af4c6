"""Tests for the disk usage optimizations of byte-span and word-window deduplication. All texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from sievehouse.llm.common.parcels import BatchShuffler, unpack_batches
from sievehouse.llm.dedup import places, suffix_array, word_windows
from sievehouse.llm.dedup.suffix_array import remove_repeated_bytes
from sievehouse.llm.dedup.word_windows import remove_repeated_windows
from tests.comparison import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    assign_doc_ids,
    generate_text,
    generate_texts_with_duplicates,
)


def _measure_shuffle_bytes(df: DataFrame) -> int:
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    n_bytes = 0
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.metrics().contains("shuffleBytesWritten"):
            n_bytes += node.metrics().apply("shuffleBytesWritten").value()
    return n_bytes


@pytest.fixture
def passes(monkeypatch) -> list[tuple[int, int]]:
    """Force many shuffle groups and repacking to simulate a large corpus, and record each deduplication pass."""
    recorded_passes = []
    original_run_pass = places._beaten_places

    def record_pass(segments, shard, *args):
        recorded_passes.append(shard)
        return original_run_pass(segments, shard, *args)

    monkeypatch.setattr(places, "_beaten_places", record_pass)
    monkeypatch.setattr(BatchShuffler.__init__, "__defaults__", (5,))
    monkeypatch.setattr(suffix_array._SuffixMatcher, "bytes_per_group", 8000)
    monkeypatch.setattr(word_windows._WordMatcher, "bytes_per_group", 8000)
    return recorded_passes


def _generate_duplicate_heavy_texts() -> dict[int, str | None]:
    return assign_doc_ids(
        text for text in generate_texts_with_duplicates() if len(text or "") < 10_000
    )


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_windows])
def test_shuffle_size_is_about_half_the_text_size(
    spark, no_broadcasts, fixed_partitions, tmp_path, remove
):
    rng = random.Random(0)
    texts = [generate_text(rng, 500) for _ in range(400)]
    texts.append(texts[0])
    documents(spark, assign_doc_ids(texts)).write.parquet(
        path := str(tmp_path / "documents")
    )
    assert (
        0
        < _measure_shuffle_bytes(remove(spark.read.parquet(path)))
        < 0.55 * sum(map(len, texts))
    )


def test_multi_pass_byte_dedup_matches_brute_force(spark, passes):
    texts = _generate_duplicate_heavy_texts()
    rows = remove_repeated_bytes(
        documents(spark, texts), max_anchor_records=10
    ).collect()
    actual = sorted(
        (doc_id, size, list(map(tuple, spans)), bytes(content))
        for doc_id, size, spans, content in rows
    )
    assert len(passes) > 1 and actual == brute_force.remove_duplicate_byte_spans(
        texts, 100
    )


def test_multi_pass_word_dedup_matches_brute_force(spark, passes):
    texts = _generate_duplicate_heavy_texts()
    deduped_df = remove_repeated_windows(documents(spark, texts), max_anchor_records=10)
    assert len(passes) > 1
    assert_rows(deduped_df, brute_force.remove_duplicate_windows(texts, 13))


def test_packed_size_is_stable_as_group_count_grows():
    rng = random.Random(0)
    records = pa.table(
        {"id": range(100_000), "text": [generate_text(rng, 25) for _ in range(100_000)]}
    )
    chunks = [
        (pa.table(chunk), chunk["id"].to_numpy()) for chunk in records.to_batches(1000)
    ]
    few_groups, many_groups = (
        list(BatchShuffler(n_groups, n_tasks=4).pack_all(chunks))
        for n_groups in (8, 128)
    )

    assert sum(batch.nbytes for batch in many_groups) < 1.1 * sum(
        batch.nbytes for batch in few_groups
    )
    assert all(
        pa.concat_tables(unpack_batches(batches)).sort_by("id") == records
        for batches in (few_groups, many_groups)
    )


def test_large_records_are_unpacked_in_small_batches():
    packed_batch = BatchShuffler(n_groups=100, n_tasks=4).pack(
        pa.table({"text": [bytes(2**20)] * 100}), np.arange(100)
    )
    row_counts = [table.num_rows for table in unpack_batches([packed_batch])]
    assert sum(row_counts) == 100 and max(row_counts) < 40
