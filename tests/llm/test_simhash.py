import random
from itertools import combinations

import pytest

from sievehouse.llm import queries
from sievehouse.llm.dedup.hamming_trie import find_pairs_within_distance
from sievehouse.llm.dedup.simhash import drop_near_duplicates, group_near_duplicates
from tests.builders import create_df
from tests.comparison import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    assign_doc_ids,
    generate_texts_with_duplicates,
    read_document_texts,
    make_dirty_corpus,
)


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


@pytest.mark.parametrize(("max_distance", "max_leaves"), [(2, 10_000), (3, 150)])
def test_trie_join_finds_each_pair_within_distance_once(
    spark, max_distance, max_leaves
):
    rng = random.Random(1)
    centers = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(150))]
    # Skew the data toward one center, so a small subtrie limit makes Spark descend only into that branch.
    fingerprints = {
        center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        for center in centers * 4 + centers[-1:] * 330
    }
    df = create_df(
        spark,
        [(_to_signed_int64(fingerprint),) for fingerprint in fingerprints],
        "fingerprint long",
    )
    actual = sorted(
        sorted(pair)
        for pair in find_pairs_within_distance(df, max_distance, max_leaves).collect()
    )
    expected = (
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= max_distance
    )
    assert actual == sorted(sorted(map(_to_signed_int64, pair)) for pair in expected)


@pytest.mark.usefixtures("no_broadcasts")
def test_groups_match_brute_force_on_dirty_corpus(spark):
    texts = assign_doc_ids(generate_texts_with_duplicates())
    expected = [
        (doc_id, _to_signed_int64(fingerprint), group_id)
        for doc_id, fingerprint, group_id in brute_force.cluster_by_simhash(texts)
    ]
    assert len({row[1] for row in expected}) > len({row[2] for row in expected})
    assert_rows(
        group_near_duplicates(make_dirty_corpus(documents(spark, texts))), expected
    )


def test_dedup_keeps_one_document_per_group_and_preserves_columns(spark):
    corpus = make_dirty_corpus(
        documents(
            spark, {1: "a b c d", 2: "A  b\nc D", 3: None, 4: "", 5: "other words"}
        )
    )
    deduped_df = drop_near_duplicates(corpus)
    assert deduped_df.columns == corpus.columns
    assert_rows(
        deduped_df.select("doc_id", "fingerprint"),
        [(1, "bystander"), (3, "bystander"), (5, "bystander")],
    )


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, {})).isEmpty()


def test_query_matches_brute_force(spark, sample_dir):
    groups = brute_force.cluster_by_simhash(read_document_texts(sample_dir))
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in groups
    ]
    assert_rows(queries.simhash_groups(spark, sample_dir), expected)
