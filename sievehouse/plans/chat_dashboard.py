"""Chat dashboard metrics. ``messages`` is the output of ``chat_messages.get_customer_messages``."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sievehouse.functions.sketches import distinct_sketch, estimate_distinct_count
from sievehouse.operators.ranking import top_n_per_group
from sievehouse.plans.chat_messages import (
    extract_message_words,
    extract_words_with_message_markers,
)


def _is_message() -> Column:
    return F.col("word").isNull()


def _message_and_word_counts() -> tuple[Column, Column, Column]:
    return (
        F.sum(F.when(_is_message(), F.col("count"))).alias("n_messages"),
        F.sum(F.when(_is_message(), 0).otherwise(F.col("count"))).alias("n_words"),
        F.count("word").alias("n_distinct_words"),
    )


def daily_metrics(messages: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Count customer messages, users, words and distinct words per day."""
    n_messages, n_words, n_distinct_words = _message_and_word_counts()
    return (
        extract_words_with_message_markers(messages, stopwords)
        .groupBy(
            "sent_date", F.when(_is_message(), F.col("id")).alias("writer"), "word"
        )
        .count()
        .groupBy("sent_date")
        .agg(n_messages, F.count("writer").alias("n_users"), n_words, n_distinct_words)
    )


def daily_user_words(messages: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Count messages, words and distinct words per day and user."""
    counts = (
        extract_words_with_message_markers(messages, stopwords)
        .groupBy("sent_date", "id", "word")
        .count()
    )
    return counts.groupBy("sent_date", "id").agg(*_message_and_word_counts())


def daily_word_shares(
    messages: DataFrame, stopwords: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each day's ``top_n`` most frequent words with their shares, plus a null-word row for the remainder."""
    word_counts = (
        extract_message_words(messages, stopwords)
        .groupBy("sent_date", "word")
        .agg(F.count("*").alias("cnt"))
    )
    top_words = top_n_per_group(
        word_counts, ["sent_date"], [F.desc("cnt"), "word"], top_n
    )
    daily_totals = word_counts.groupBy("sent_date").agg(
        F.sum("cnt").alias("total"), F.lit(top_n + 1).alias("rank_no")
    )

    day_window = Window.partitionBy("sent_date")
    total = F.max("total").over(day_window)
    cnt = F.coalesce("cnt", total - F.sum("cnt").over(day_window))
    shares = top_words.unionByName(daily_totals, allowMissingColumns=True).select(
        "sent_date",
        F.col("rank_no").alias("slice_no"),
        "word",
        cnt.alias("cnt"),
        (cnt / total).alias("word_share"),
    )
    return shares.filter("cnt > 0")


def daily_summaries(messages: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Build daily message counts and distinct-count sketches of users and words. Each day takes only a few KB."""
    return (
        extract_words_with_message_markers(
            messages.filter(F.col("sent_date").isNotNull()), stopwords
        )
        .groupBy("sent_date")
        .agg(
            F.count_if(_is_message()).alias("n_messages"),
            distinct_sketch(F.when(_is_message(), F.col("id"))).alias("users"),
            distinct_sketch("word").alias("words"),
        )
    )


def _range_estimates() -> tuple[Column, Column, Column]:
    return (
        F.zeroifnull(F.sum("n_messages")).alias("n_messages"),
        estimate_distinct_count("users").alias("est_users"),
        estimate_distinct_count("words").alias("est_words"),
    )


def estimate_range(summaries: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Count messages and estimate distinct users and words in a date range, using only :func:`daily_summaries`."""
    return summaries.filter(F.col("sent_date").between(start_date, end_date)).agg(
        *_range_estimates()
    )


def estimate_rolling(summaries: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute the :func:`estimate_range` metrics over the ``window_days`` days ending on each date with a summary."""
    return (
        summaries.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(F.date_add("sent_date", "days_later").alias("sent_date"))
        .agg(F.min("days_later").alias("days_since_summary"), *_range_estimates())
        .filter("days_since_summary = 0")
        .drop("days_since_summary")
    )
