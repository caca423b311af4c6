"""Dashboard, audit and text analysis queries for the support chat."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sievehouse.jobs.chat import publish_panel, rebuild_counts, write_messages
from sievehouse.jobs.predict import train_speaker_model
from sievehouse.jobs.subjects import discover_topics
from sievehouse.plans import chat_dashboard, chat_service, chat_vocabulary
from sievehouse.plans.chat_messages import get_customer_messages, parse_messages
from sievehouse.runtime.scratch import create_scratch_database, new_scratch_path
from sievehouse.schemas import CHAT_WORD
from sievehouse.sinks.files import write_parquet
from sievehouse.sources.tables import read_table, get_table_path
from sievehouse.streaming.word_counts import WordCountJob


def _read_chat_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chat_records")


def _read_messages_and_stopwords(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return get_customer_messages(_read_chat_records(spark, data_dir)), read_table(
        spark, data_dir, "stopwords"
    )


def chat_message_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all chat records against the message schema, flagging and quarantining malformed ones."""
    return write_messages(
        _read_chat_records(spark, data_dir), new_scratch_path(spark, "messages")
    )


def chat_payload_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed payloads by day and error: empty, invalid JSON, not an object, or wrong field type."""
    return chat_service.summarize_payload_errors(
        parse_messages(_read_chat_records(spark, data_dir))
    )


def chat_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing offsets and late records per topic partition."""
    return chat_service.audit_offsets(_read_chat_records(spark, data_dir))


def chat_reply_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily agent response times and counts of total and answered customer messages."""
    return chat_service.compute_reply_times(
        parse_messages(_read_chat_records(spark, data_dir))
    )


def chat_dashboard_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the summary panel: daily counts of customer messages, users and words."""
    metrics = chat_dashboard.daily_metrics(
        *_read_messages_and_stopwords(spark, data_dir)
    )
    return publish_panel(metrics, new_scratch_path(spark, "metrics"))


def chat_dashboard_word_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the donut chart panel: each day's ten most frequent words, plus one bucket for all others."""
    word_shares = chat_dashboard.daily_word_shares(
        *_read_messages_and_stopwords(spark, data_dir)
    )
    return publish_panel(word_shares, new_scratch_path(spark, "word-shares"))


def chat_dashboard_user_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the per-user panel: message and word counts per user and day."""
    user_metrics = chat_dashboard.daily_user_words(
        *_read_messages_and_stopwords(spark, data_dir)
    )
    return publish_panel(user_metrics, new_scratch_path(spark, "user-words"))


def approx_weekly_chat_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and words over a rolling seven-day window from stored daily summaries."""
    summaries = chat_dashboard.daily_summaries(
        *_read_messages_and_stopwords(spark, data_dir)
    )
    return chat_dashboard.estimate_rolling(
        write_parquet(summaries, new_scratch_path(spark, "daily-summaries"))
    )


def chat_history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the serving-layer word counts from the stored word table using the current stopword list."""
    word_table = f"{create_scratch_database(spark)}.chat_words"
    output_path = new_scratch_path(spark, "word-counts")
    spark.catalog.createTable(
        word_table, get_table_path(data_dir, "chat_word_history"), "parquet", CHAT_WORD
    )
    stopwords = read_table(spark, data_dir, "stopwords")
    return rebuild_counts(
        spark,
        word_table,
        stopwords,
        WordCountJob(spark, output_path).counts,
        f"{output_path}/report",
    )


def chat_top_words_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's five most frequent words in the stored word table."""
    return chat_vocabulary.find_top_words_per_user(
        read_table(spark, data_dir, "chat_word_history")
    )


def chat_clean_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in customer messages, ignoring case and punctuation."""
    return chat_vocabulary.build_normalized_vocabulary(
        *_read_messages_and_stopwords(spark, data_dir)
    )


def chat_stopword_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each stopword and of frequent words that are candidates for the stopword list."""
    return chat_vocabulary.summarize_stopword_usage(
        *_read_messages_and_stopwords(spark, data_dir)
    )


def chat_distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top three words by TF-IDF score."""
    return chat_vocabulary.rank_words_by_tfidf(
        *_read_messages_and_stopwords(spark, data_dir)
    )


def chat_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent bigrams in customer messages, with their lift."""
    return chat_vocabulary.find_frequent_bigrams(
        *_read_messages_and_stopwords(spark, data_dir)
    )


def chat_trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words whose relative frequency at least tripled day over day."""
    return chat_vocabulary.find_trending_words(
        *_read_messages_and_stopwords(spark, data_dir)
    )


def chat_word_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score keywords with TextRank on the graph of adjacent words."""
    return chat_vocabulary.compute_textrank(
        *_read_messages_and_stopwords(spark, data_dir)
    )


def chat_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's dominant topic and that topic's top terms."""
    return discover_topics(
        *_read_messages_and_stopwords(spark, data_dir),
        new_scratch_path(spark, "subjects"),
    )


def chat_speaker_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on messages before 11 October 2019 and predict the speaker of each message outside the training set."""
    messages = parse_messages(_read_chat_records(spark, data_dir))
    return train_speaker_model(
        messages, date(2019, 10, 11), new_scratch_path(spark, "model")
    ).rows
