import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sievehouse.operators.frequent_items import summarize_counts
from sievehouse.operators.words import (
    extract_bigrams_without_stopwords,
    remove_stopwords,
    tokenize,
)
from tests.builders import create_df
from tests.comparison import assert_rows

_PARAMETRIZE_MAX_INLINE = pytest.mark.parametrize(
    "max_inline", [10, 1], ids=["filtered", "joined"]
)


@pytest.fixture
def stopwords(spark):
    return create_df(spark, [("the",), ("the",), (None,), ("of ",)], "stopword string")


@_PARAMETRIZE_MAX_INLINE
def test_only_exact_stopwords_are_removed(spark, stopwords, max_inline):
    words_df = create_df(
        spark, [("the",), ("The",), ("of",), ("",), (None,)], "word string"
    )
    assert_rows(
        remove_stopwords(words_df, "word", stopwords, max_inline),
        [("The",), ("of",), ("",), (None,)],
    )


@_PARAMETRIZE_MAX_INLINE
def test_bigrams_span_stopwords_but_not_rows(spark, stopwords, max_inline):
    texts_df = create_df(
        spark, enumerate(["a the  b c", "d the", "", None]), "number int, text string"
    )
    bigrams_df = extract_bigrams_without_stopwords(
        texts_df, ["number"], tokenize(F.col("text")), stopwords, max_inline
    )
    assert_rows(bigrams_df, [("a", "b"), ("b", "c")])


def test_count_summary_respects_capacity_and_error_bound_across_batches(spark):
    rng, capacity = random.Random(0), 9
    exact, summary = Counter(), []
    for batch_no in range(6):
        batch = Counter(
            f"item {int(rng.paretovariate(0.7)) + batch_no // 2}" for _ in range(500)
        )
        exact += batch
        counts_df = create_df(
            spark, [*summary, *batch.items()], "item string, n bigint"
        )
        summary = summarize_counts(counts_df, "item", "n", capacity).collect()
        assert sum(item is not None for item, _ in summary) <= capacity
        assert sum(n for _, n in summary) == exact.total()
    estimates = dict(summary)
    assert all(
        0 <= n - estimates.get(item, 0) <= exact.total() / (capacity + 1)
        for item, n in exact.items()
    )
