"""Tokenization and stopword removal. Words are compared exactly, including case and punctuation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sievehouse.operators.columns import evaluate_once
from sievehouse.runtime.actions import collect_values_if_small

MAX_INLINE_STOPWORDS = 2_000


def split_on_spaces(text: Column) -> Column:
    """Split ``text`` on single spaces. Consecutive spaces produce empty tokens."""
    return F.split(text, " ")


def tokenize(text: Column) -> Column:
    """Split ``text`` on spaces and drop empty tokens."""
    return F.array_remove(split_on_spaces(text), "")


def remove_stopwords(
    df: DataFrame,
    column: str,
    stopwords: DataFrame,
    max_inline: int = MAX_INLINE_STOPWORDS,
) -> DataFrame:
    """Drop rows whose ``column`` is in the single-column DataFrame ``stopwords``. Nulls are always kept.

    Up to ``max_inline`` stopwords are inlined as an ``isin`` filter. Longer lists use an anti join.
    """
    word = F.col(column)
    inline_stopwords = collect_values_if_small(stopwords.dropna(), max_inline)
    if inline_stopwords is not None:
        return df.filter(word.isNull() | ~word.isin(inline_stopwords))
    return df.join(
        stopwords.toDF("listed_word"), word == F.col("listed_word"), "left_anti"
    )


def extract_bigrams(df: DataFrame, words: Column) -> DataFrame:
    """Return ``first_word`` and ``second_word`` for each pair of adjacent elements in the ``words`` array."""
    exploded = evaluate_once(df, words=words).select(
        "words", F.posexplode("words").alias("place", "first_word")
    )
    return exploded.select(
        "first_word", F.get("words", F.col("place") + 1).alias("second_word")
    ).dropna()


def extract_bigrams_without_stopwords(
    df: DataFrame,
    keys: Sequence[str],
    words: Column,
    stopwords: DataFrame,
    max_inline: int = MAX_INLINE_STOPWORDS,
) -> DataFrame:
    """Remove stopwords from each row's ``words``, then extract bigrams as in :func:`extract_bigrams`.

    Up to ``max_inline`` stopwords are inlined as an array filter. Longer lists use an anti join, after which
    the words are regrouped by ``keys``, which must uniquely identify a row.
    """
    inline_stopwords = collect_values_if_small(stopwords.dropna(), max_inline)
    if inline_stopwords is not None:
        return extract_bigrams(
            df, F.filter(words, lambda word: ~word.isin(inline_stopwords))
        )
    exploded = df.select(*keys, F.posexplode(words).alias("place", "first_word"))
    next_word = (
        F.lead("first_word")
        .over(Window.partitionBy(*keys).orderBy("place"))
        .alias("second_word")
    )
    return (
        remove_stopwords(exploded, "first_word", stopwords, max_inline)
        .select("first_word", next_word)
        .dropna()
    )
