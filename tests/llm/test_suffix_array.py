import random
from hashlib import sha256
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from pyspark.sql import DataFrame

from sievehouse.llm import queries
from sievehouse.llm.dedup.anchors import find_anchored_runs
from sievehouse.llm.dedup.suffix_array import remove_repeated_bytes
from sievehouse.llm.dedup.suffix_sort import MODULUS, sort_suffixes
from tests.comparison import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    assign_doc_ids,
    generate_text,
    generate_texts_with_duplicates,
    read_document_texts,
    make_dirty_corpus,
)


def _collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    return sorted(
        (doc_id, size, list(map(tuple, spans)), bytes(content))
        for doc_id, size, spans, content in df.collect()
    )


@pytest.mark.parametrize(
    ("n_suffixes", "modulus"), [(3000, MODULUS), (60, 257)], ids=["sound", "colliding"]
)
def test_suffix_sort_is_correct_regardless_of_hash_collisions(n_suffixes, modulus):
    for seed in range(10):
        rng = np.random.default_rng(seed)
        suffixes = rng.choice(np.uint16([1, 2]), (n_suffixes, 21), p=[0.9, 0.1])
        buckets = rng.geometric(0.4, n_suffixes)
        order, lcp_lengths = sort_suffixes(suffixes, buckets, modulus)

        entries = [[buckets[row], *suffixes[row]] for row in order]
        assert sorted(order) == list(range(n_suffixes)) and entries == sorted(entries)
        assert lcp_lengths.tolist() == [
            len(commonprefix(pair)) - 1 for pair in zip([[], *entries], entries)
        ]


def test_each_window_has_one_content_defined_anchor():
    rng = random.Random(0)
    texts = [
        generate_text(rng, rng.randrange(7, 900), vocabulary=2).encode()
        for _ in range(50)
    ]
    buffer = b"".join(texts)
    offsets = np.cumsum([0, *map(len, texts)])
    runs = find_anchored_runs(
        np.frombuffer(buffer, np.uint8), offsets, window=20, anchor=6
    )

    windows = [
        (start + step, anchor)
        for _, start, length, anchor in zip(*runs)
        for step in range(length)
    ]
    assert [pos for pos, _ in windows] == [
        pos for start, end in pairwise(offsets) for pos in range(start, end - 19)
    ]
    anchor_offsets = {(buffer[pos : pos + 20], anchor - pos) for pos, anchor in windows}
    assert len(anchor_offsets) == len(dict(anchor_offsets)) and all(
        0 <= offset <= 14 for _, offset in anchor_offsets
    )


def test_matches_can_overlap_but_do_not_cross_document_boundaries(spark):
    texts = {1: "aaaaaa", 2: "xyab", 3: "cdab", 4: "abcd-xyab-cdab", 5: None}
    assert _collect_sorted_tuples(
        remove_repeated_bytes(documents(spark, texts), window_bytes=4)
    ) == [
        (1, 6, [(1, 6)], b"a"),
        (2, 4, [], b"xyab"),
        (3, 4, [], b"cdab"),
        (4, 14, [(5, 9), (10, 14)], b"abcd--"),
        (5, 0, [], b""),
    ]


@pytest.mark.parametrize(
    ("window", "max_anchor_records"), [(100, 100_000), (100, 10), (17, 40)]
)
def test_dedup_matches_brute_force_on_dirty_corpus(spark, window, max_anchor_records):
    texts = assign_doc_ids(generate_texts_with_duplicates())
    deduped_df = remove_repeated_bytes(
        make_dirty_corpus(documents(spark, texts)), window, max_anchor_records
    )
    assert _collect_sorted_tuples(
        deduped_df
    ) == brute_force.remove_duplicate_byte_spans(texts, window)


def test_duplicate_spanning_multiple_chunks_is_fully_removed(spark):
    text = generate_text(random.Random(0), 1_000_000)
    deduped_df = remove_repeated_bytes(documents(spark, {1: text, 2: f"<{text}>"}))
    assert _collect_sorted_tuples(deduped_df) == [
        (1, len(text), [], text.encode()),
        (2, len(text) + 2, [(1, len(text) + 1)], b"<>"),
    ]


@pytest.mark.parametrize(
    "texts", [{}, {1: None, 2: "short"}], ids=["no rows", "no windows"]
)
def test_corpora_without_windows(spark, texts):
    assert _collect_sorted_tuples(
        remove_repeated_bytes(documents(spark, texts))
    ) == brute_force.remove_duplicate_byte_spans(texts, 100)


def test_query_matches_brute_force(spark, sample_dir):
    reference_rows = brute_force.remove_duplicate_byte_spans(
        read_document_texts(sample_dir), 100
    )
    expected = [
        (doc_id, size, size - len(content), len(spans), sha256(content).hexdigest())
        for doc_id, size, spans, content in reference_rows
    ]
    assert_rows(queries.repeated_byte_strings(spark, sample_dir), expected)
