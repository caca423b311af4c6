import random

import numpy as np
import pytest

from sievehouse.llm import queries, queries_sql
from sievehouse.llm.dedup.count_min import CountMinShard
from sievehouse.llm.dedup.word_windows import remove_repeated_windows
from tests.comparison import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    assign_doc_ids,
    generate_text,
    generate_texts_with_duplicates,
    fetch_sql_rows,
    make_dirty_corpus,
)


def test_merged_sketches_never_underestimate_and_rarely_overcount_unique_keys():
    hashes = (
        np.random.default_rng(0).choice(2**32, 30_000, replace=False).astype(np.uint32)
    )
    shard = CountMinShard(width=3 * len(hashes))
    for batch in (hashes[:20_000], hashes[15_000:]):
        shard.merge(batch, np.ones(len(batch), np.uint8))
    estimates = shard.estimate(hashes)
    assert estimates.min() == 1 and estimates[15_000:20_000].min() == 2
    assert (estimates[:15_000] > 1).mean() < 0.02


def test_removes_only_windows_found_in_original_text_of_earlier_documents(spark):
    texts = {1: "a b c a b c", 2: "x a\tb\n c d e", 3: "c d e f", 4: "A b c", 5: None}
    assert_rows(
        remove_repeated_windows(documents(spark, texts), window_words=3),
        [
            (1, "a b c a b c", 6, 0),
            (2, "x d e", 6, 3),
            (3, "f", 4, 3),
            (4, "A b c", 3, 0),
            (5, "", 0, 0),
        ],
    )


@pytest.mark.parametrize(
    "tuning", [{}, {"counters_per_byte": 0.0001}, {"max_anchor_records": 10}], ids=str
)
def test_dedup_matches_brute_force_on_dirty_corpus(spark, tuning):
    texts = assign_doc_ids(generate_texts_with_duplicates())
    deduped_df = remove_repeated_windows(
        make_dirty_corpus(documents(spark, texts)), **tuning
    )
    assert_rows(deduped_df, brute_force.remove_duplicate_windows(texts, 13))


def test_duplicate_spanning_multiple_chunks_is_fully_removed(spark):
    long_text = generate_text(random.Random(0), 700_000)
    deduped_df = remove_repeated_windows(
        documents(spark, {1: long_text, 2: f"before {long_text} after"})
    )
    assert_rows(
        deduped_df, [(1, long_text, 700_000, 0), (2, "before after", 700_002, 700_000)]
    )


@pytest.mark.parametrize(
    "texts", [{}, {1: None, 2: "short"}], ids=["no rows", "no windows"]
)
def test_corpora_without_windows(spark, texts):
    assert_rows(
        remove_repeated_windows(documents(spark, texts)),
        brute_force.remove_duplicate_windows(texts, 13),
    )


def test_query_matches_reference_sql(spark, sample_dir):
    expected = fetch_sql_rows(queries_sql.WORDS_OUTSIDE_REPEATED_WINDOWS, sample_dir)
    assert_rows(queries.repeated_word_windows(spark, sample_dir), expected)
