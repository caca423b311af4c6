import random

import pytest
from pyspark.sql import DataFrame

from sievehouse.llm import queries, queries_sql
from sievehouse.llm.screening.decontamination import (
    find_contaminated_pairs,
    drop_contaminated,
)
from tests.builders import create_df
from tests.comparison import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    assign_doc_ids,
    generate_text,
    fetch_sql_rows,
    make_dirty_corpus,
)


def _create_benchmark_df(spark, items: dict[int, str | None]) -> DataFrame:
    return create_df(spark, [*items.items()] * 2, "item_id long, text string")


@pytest.mark.parametrize("kind", ["scattered", "self-repeating"])
def test_overlaps_at_threshold_match_brute_force(spark, kind):
    # The benchmark items and their fragmented copies are synthetic.
    rng = random.Random(0)
    items = {}
    leaked_texts = []
    for item_id, n_words in enumerate([9, 14, 24, 44, 79, 154] * 10):
        words = [f"w{rng.randrange(10**9)}" for _ in range(n_words)]
        n_required = (n_words - 4) * 4 // 5
        if kind == "scattered":
            ngrams = [" ".join(words[i : i + 5]) for i in range(n_words - 4)]
            leaked_texts += [
                " gap ".join(rng.sample(ngrams, n))
                for n in (n_required - 1, n_required, len(ngrams))
            ]
        else:
            words = [word for word in words for _ in range(5)] * 2
            ngrams = list(
                dict.fromkeys(
                    " ".join(words[i : i + 8]) for i in range(1, len(words), 5)
                )
            )
            leaked_texts += [
                " edit ".join(ngrams[:n]) for n in (n_required, len(ngrams))
            ] + [" ".join(words)]
        items[item_id] = " ".join(words)
    texts = assign_doc_ids(leaked_texts)

    expected = brute_force.find_benchmark_overlaps(texts, items, 0.8)
    assert len(expected) == 120 and sum(row[4] == 0.8 for row in expected) == 60
    assert_rows(
        find_contaminated_pairs(
            documents(spark, texts), _create_benchmark_df(spark, items)
        ),
        expected,
    )


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_exact_edited_and_partial_overlaps_match_brute_force(spark, threshold):
    rng = random.Random(0)
    passages = [
        generate_text(rng, n_words)
        for n_words in (5, 6, 9, 14, 20, 29, 36, 44, 70, 150, 400)
    ]
    leaked_texts = [
        apply_random_edits(rng, passage, rng.randrange(2 + len(passage) // 90))
        for passage in passages * 30
    ]
    leaked_texts += [
        passage[: rng.randrange(len(passage))].upper() for passage in passages * 5
    ]
    padded_texts = [
        f"{generate_text(rng, rng.randrange(40))} {text}, {generate_text(rng, rng.randrange(40))}"
        for text in leaked_texts
    ]
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *passages,
            *padded_texts,
            f"{generate_text(rng, 100_000)} {passages[3]}",
        ]
    )
    items = dict(enumerate([*passages, passages[4], None, "", "one"]))

    expected = brute_force.find_benchmark_overlaps(texts, items, threshold)
    assert sum(row[4] < 0.9 for row in expected) > 20
    pairs_df = find_contaminated_pairs(
        make_dirty_corpus(documents(spark, texts)),
        _create_benchmark_df(spark, items),
        threshold=threshold,
    )
    assert_rows(pairs_df, expected)


def test_finds_all_items_in_document_containing_entire_benchmark(spark):
    rng = random.Random(0)
    items = {item_id: generate_text(rng, 30) for item_id in range(5000)}
    pairs_df = find_contaminated_pairs(
        documents(spark, {1: "\n".join(items.values())}),
        _create_benchmark_df(spark, items),
    )
    assert_rows(
        pairs_df.select("item_id", "containment"), [(item_id, 1.0) for item_id in items]
    )


def test_drop_contaminated_preserves_clean_documents_and_columns(spark):
    corpus = make_dirty_corpus(
        documents(
            spark, {1: "so: What is\nthe tallest tree?", 2: "what is the time", 3: None}
        )
    )
    clean_df = drop_contaminated(
        corpus, _create_benchmark_df(spark, {7: "What is the tallest tree"})
    )
    assert clean_df.columns == corpus.columns
    assert_rows(clean_df.select("doc_id"), [(2,), (3,)])


@pytest.mark.parametrize(
    ("texts", "items"), [({}, {1: "a b c d e"}), ({1: "a b c d e"}, {})]
)
def test_empty_corpus_or_benchmark_returns_no_pairs(spark, texts, items):
    assert find_contaminated_pairs(
        documents(spark, texts), _create_benchmark_df(spark, items)
    ).isEmpty()


def test_benchmark_leaks_query_matches_sql(spark, sample_dir):
    expected = fetch_sql_rows(queries_sql.ITEMS_CONTAINED_IN_DOCUMENTS, sample_dir)
    assert expected
    assert_rows(queries.benchmark_leaks(spark, sample_dir), expected)
