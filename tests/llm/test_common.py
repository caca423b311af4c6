from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sievehouse.llm.common.parcels import (
    PACKED_BATCH_SCHEMA,
    BatchShuffler,
    unpack_batches,
)
from sievehouse.llm.common.tables import deduplicate_by_id, text_or_empty
from sievehouse.llm.common.tasks import WordCache, iter_text_slices
from tests.builders import create_df, get_physical_plan
from tests.comparison import assert_rows


def test_deduplicate_by_id_keeps_row_with_max_text(spark):
    rows = [
        ("x", 1, "a"),
        ("y", 1, "b"),
        ("z", 1, None),
        ("x", None, "c"),
        (None, 2, None),
        (None, 2, None),
    ]
    deduplicated_df = deduplicate_by_id(
        create_df(spark, rows, "row string, doc_id long, text string")
    )
    assert_rows(deduplicated_df, [("y", 1, "b"), (None, 2, None)])


def test_deduplicate_by_id_skips_shuffle_for_unique_ids(spark):
    assert "Exchange" not in get_physical_plan(
        deduplicate_by_id(create_df(spark, [(1, "a")], "doc_id long, text string"))
    )


def test_invalid_utf8_bytes_are_replaced(spark):
    # Deliberately corrupted: the byte FF never occurs in UTF-8.
    invalid_df = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    assert invalid_df.select(text_or_empty()).first()[0] == "a\ufffdb"


def test_slices_cover_all_texts_and_split_after_oversized_text():
    texts = pa.array(["ab", "", "cd", "e" * 50, "f", "g"])
    assert list(iter_text_slices(texts, 8)) == [slice(0, 4), slice(4, 6)]
    assert list(iter_text_slices(texts[:0], 8)) == []


def test_full_word_cache_keeps_oldest_entries_and_skips_long_words():
    cache = WordCache(len, capacity=4)
    words = ["x" * length for length in range(100)]
    assert [cache[word] for word in words] == list(range(100))
    assert len(cache) <= 4 and {"", "x"} <= set(cache) and words[-1] not in cache


@pytest.mark.parametrize("max_routes", [3, 8, 1000])
def test_shuffle_routes_all_records_for_a_key_to_one_group(spark, max_routes):
    shuffler = BatchShuffler(n_groups=20, n_tasks=4, max_routes=max_routes)

    def pack_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            shuffler.pack(pa.table(batch), batch["id"].to_numpy() % 500)
            for batch in batches
        )

    def count_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.unique(
            pa.concat_tables(unpack_batches(batches, 50))["id"].to_numpy() % 500,
            return_counts=True,
        )
        yield pa.record_batch(
            {"key": keys, "n": counts, "group_size": np.full(len(keys), len(keys))}
        )

    packed_df = spark.range(0, 5000, numPartitions=5).mapInArrow(
        pack_by_key, PACKED_BATCH_SCHEMA
    )
    key_counts = (
        shuffler.deliver(packed_df)
        .applyInArrow(count_by_key, "key long, n long, group_size long")
        .collect()
    )
    assert sorted(row[:2] for row in key_counts) == [(key, 10) for key in range(500)]
    assert max(row.group_size for row in key_counts) < 40
