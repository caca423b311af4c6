import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from sievehouse.llm import queries
from sievehouse.llm.tokens.counts import count_after_merging, with_token_counts
from sievehouse.llm.tokens.definitions import read_tokenizer_json
from sievehouse.llm.tokens.island import Island
from sievehouse.llm.tokens.packing import (
    GeneticSearchConfig,
    assemble_sequences,
    pack_pieces,
)
from sievehouse.llm.tokens.pieces import tokenize_documents
from tests.builders import create_df
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    assign_doc_ids,
    read_document_texts,
    make_dirty_corpus,
)

_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u2028.,'!-1\u0301éΣİ中\U0001f600",
    *"ÀÉ×ßÿµª?%",
    "J\u030c",
    *[
        "  ",
        " the",
        "The",
        "ing",
        "'s",
        "'LL",
        "2024",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
        "<|",
    ],
]


def _generate_edge_case_texts() -> dict[int, str | None]:
    rng = random.Random(0)
    random_texts = (
        "".join(rng.choices(_FRAGMENTS, k=rng.randrange(25))) for _ in range(3000)
    )
    return assign_doc_ids([*EDGE_CASE_TEXTS, "z" * 60_000, " " * 5000, *random_texts])


def _get_reference_token_ids(
    name: str, texts: dict[int, str | None]
) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_str(read_tokenizer_json(name))
    return {
        doc_id: tokenizer.encode(text or "", add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }


def _get_reference_chunks(
    name: str, texts: dict[int, str | None], size: int
) -> list[tuple]:
    ids_with_eos = {
        doc_id: np.array([*ids, 1], "<u4")
        for doc_id, ids in _get_reference_token_ids(name, texts).items()
    }
    return [
        (
            doc_id,
            start // size,
            start,
            len(ids[start : start + size]),
            ids[start : start + size].tobytes(),
        )
        for doc_id, ids in ids_with_eos.items()
        for start in range(0, len(ids), size)
    ]


def _validate_and_count_sequences(packed_df: DataFrame, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        packed_df.select("sequence_id", "offset", "length").collect()
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


def _generate_triplet_lengths(n_bins: int) -> list[int]:
    """Generate triplets of lengths that each exactly fill a bin of 1,000, a hard case for best-fit decreasing."""
    rng, lengths = random.Random(0), []
    for _ in range(n_bins):
        first = rng.randrange(380, 490)
        second = rng.randrange(250, (1000 - first) // 2)
        lengths += [first, second, 1000 - first - second]
    return sorted(lengths, reverse=True)


def test_bpe_merges_lowest_rank_first_then_leftmost():
    assert (
        count_after_merging("abc", {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 2
    )
    assert count_after_merging("aaab", {("a", "a"): 0, ("a", "b"): 1}) == 2
    assert count_after_merging("", {}) == 0


def test_counts_match_reference_tokenizer_on_edge_cases(spark):
    texts = _generate_edge_case_texts()
    counts = [
        (doc_id, len(ids))
        for doc_id, ids in _get_reference_token_ids("byte_bpe_50k.json", texts).items()
    ]
    actual_df = with_token_counts(make_dirty_corpus(documents(spark, texts)))
    assert_rows(
        actual_df.select("doc_id", "n_tokens"),
        [*counts, *counts, *((None, count) for _, count in counts)],
    )


def test_token_counting_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        with_token_counts(documents(spark, {}), "word_bpe_49k.json")


def test_count_query_matches_reference_tokenizer(spark, sample_dir):
    texts = read_document_texts(sample_dir)
    ids = _get_reference_token_ids("byte_bpe_50k.json", texts)
    expected = [
        (doc_id, len(text.encode()), len(ids[doc_id]), len(ids[doc_id]) > 1024)
        for doc_id, text in texts.items()
    ]
    assert_rows(queries.token_counts(spark, sample_dir), expected)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_match_reference_tokenizer_on_edge_cases(spark, name):
    texts = _generate_edge_case_texts()
    assert_rows(
        tokenize_documents(
            make_dirty_corpus(documents(spark, texts)), name, max_tokens=16
        ),
        _get_reference_chunks(name, texts, 16),
    )


def test_crossover_assigns_each_item_once_within_bin_capacity():
    lengths = np.array(_generate_triplet_lengths(50))
    island = Island(lengths, 1000, [], size=4, seed=[0])
    for _ in range(50):
        child = island.cross(island.packings[0], island.packings[-1])
        loads = np.bincount(child, lengths)
        assert loads.sum() == lengths.sum() and 0 < loads.min() and loads.max() <= 1000


def test_genetic_search_beats_best_fit_decreasing_regardless_of_partitioning(spark):
    rows = [
        (doc_id, 0, length)
        for doc_id, length in enumerate(_generate_triplet_lengths(120))
    ]
    chunks_df = create_df(spark, rows, "doc_id long, piece int, length long")
    greedy_config = GeneticSearchConfig(
        pieces_per_shard=180,
        islands_per_shard=1,
        population=1,
        epochs=1,
        children_per_epoch=0,
    )
    packed_df, repacked_df = (
        pack_pieces(
            chunks_df.repartition(n), 1000, GeneticSearchConfig(pieces_per_shard=180)
        )
        for n in (1, 7)
    )

    assert_rows(packed_df.select(*chunks_df.columns), rows)
    assert_rows(repacked_df, packed_df.collect())
    assert (
        _validate_and_count_sequences(packed_df, 1000)
        <= _validate_and_count_sequences(
            pack_pieces(chunks_df, 1000, greedy_config), 1000
        )
        - 4
    )


def test_documents_can_be_read_back_from_their_sequences(spark):
    packed_df = pack_pieces(
        tokenize_documents(
            documents(spark, assign_doc_ids(EDGE_CASE_TEXTS * 3)), max_tokens=64
        ),
        capacity=64,
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for chunk in packed_df.collect():
        sequence = sequences[chunk.sequence_id]
        assert sequence.ids[4 * chunk.offset :].startswith(chunk.ids)
        assert (chunk.doc_id, chunk.offset) in zip(sequence.doc_ids, sequence.offsets)


@pytest.mark.parametrize("length", [None, 0, 11])
def test_packing_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="length"):
        pack_pieces(
            create_df(spark, [(1, 0, length)], "doc_id long, piece int, length long"),
            capacity=10,
        )


def test_empty_input_returns_no_counts_or_sequences(spark):
    empty_df = documents(spark, {})
    assert (
        with_token_counts(empty_df).isEmpty()
        and pack_pieces(tokenize_documents(empty_df)).isEmpty()
    )


def test_packing_query_matches_reference_and_is_within_one_sequence_of_lower_bound(
    spark, sample_dir
):
    chunks = _get_reference_chunks(
        "word_bpe_49k.json", read_document_texts(sample_dir), 4096
    )
    packed_df = queries.packed_documents(spark, sample_dir)
    assert_rows(
        packed_df.drop("sequence_id", "offset"),
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks],
    )
    assert (
        _validate_and_count_sequences(packed_df, 4096)
        < sum(chunk[3] for chunk in chunks) / 4096 + 2
    )
