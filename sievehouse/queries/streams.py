"""Queries that run the streaming jobs on the stored tables until all available data is processed."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from sievehouse.queries.defaults import get_configured_index, read_configured_topic
from sievehouse.runtime.scratch import create_scratch_database, new_scratch_path
from sievehouse.sinks.search_index import FolderIndex
from sievehouse.sources.streams import replay
from sievehouse.sources.tables import read_table, stream_table
from sievehouse.streaming.chat_feed import drop_retries, monitor_feed, track_sessions
from sievehouse.streaming.chat_words import (
    load_words_by_day,
    serve_top_words,
    track_frequent_words,
)
from sievehouse.streaming.insurance import FileLoader, track_daily_ages
from sievehouse.streaming.progress import MonitoredWordCountJob
from sievehouse.streaming.restart_drill import crash_and_restart
from sievehouse.streaming.runner import BACKLOG, LIVE
from sievehouse.streaming.word_counts import COUNT_SCHEMA, WordCountJob


def _read_chat_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "chat_records")


def _read_chat_stream_and_stopwords(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _read_chat_stream(spark, data_dir), read_table(spark, data_dir, "stopwords")


def chat_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chat job's serving store: cumulative counts per user and word, including earlier runs."""
    job = WordCountJob(
        spark,
        new_scratch_path(spark, "word-counts"),
        f"{create_scratch_database(spark)}.chat_words",
    )
    return job.run(
        *_read_chat_stream_and_stopwords(spark, data_dir),
        BACKLOG,
        read_table(spark, data_dir, "chat_word_history"),
    )


def chat_job_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash and restart the chat job mid-stream, then count the records consumed and words stored per partition."""
    records, n_records = replay(
        read_table(spark, data_dir, "chat_records"),
        new_scratch_path(spark, "replay"),
        3,
    )
    job = WordCountJob(spark, new_scratch_path(spark, "word-counts"))
    return crash_and_restart(
        job,
        records,
        read_table(spark, data_dir, "stopwords"),
        1 if n_records > 1 else 0,
    )


def chat_live_timed_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the chat job for 300 seconds in 2-second micro-batches and return the counts in its search index.

    The topic and index come from the session config. If no index is set, documents are written to a directory. If no
    topic is set, the job reads the stored records and stops once it has caught up, or warns with the backlog size.
    """
    output_path = new_scratch_path(spark, "word-counts")
    topic_stream = read_configured_topic(spark)
    index = get_configured_index(spark) or FolderIndex(
        spark, f"{output_path}/documents", COUNT_SCHEMA
    )
    job = WordCountJob(spark, output_path, index=index)
    if topic_stream is not None:
        job.run(topic_stream, read_table(spark, data_dir, "stopwords"), LIVE)
    else:
        job.run(
            *_read_chat_stream_and_stopwords(spark, data_dir),
            replace(LIVE, stop_when_idle=True),
        )
        job.report_backlog(read_table(spark, data_dir, "chat_records"))
    return index.documents(spark).select(*job.counts.schema.names)


def chat_stream_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chat job's progress per micro-batch: records consumed, words stored and top five cumulative counts.

    The stored records are replayed in five micro-batches, unless a topic is set in the session config.
    """
    stopwords, history = (
        read_table(spark, data_dir, name) for name in ("stopwords", "chat_word_history")
    )
    job = MonitoredWordCountJob(
        spark, new_scratch_path(spark, "word-counts"), index=get_configured_index(spark)
    )
    if (topic_stream := read_configured_topic(spark)) is None:
        return job.replay(
            read_table(spark, data_dir, "chat_records"), stopwords, 5, history
        )
    job.run(topic_stream, stopwords, LIVE, history)
    return job.batch_log()


def chat_word_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the table of customer words by date, with each word's source partition and offset."""
    return load_words_by_day(
        *_read_chat_stream_and_stopwords(spark, data_dir),
        new_scratch_path(spark, "words"),
        BACKLOG,
    )


def chat_top_word_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each user's most frequent word into a serving store and return its contents."""
    return serve_top_words(
        *_read_chat_stream_and_stopwords(spark, data_dir),
        new_scratch_path(spark, "top-words"),
        BACKLOG,
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent customer words using bounded state."""
    return track_frequent_words(
        *_read_chat_stream_and_stopwords(spark, data_dir),
        new_scratch_path(spark, "frequent"),
        BACKLOG,
    )


def chat_feed_health_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of active users and of records by type."""
    return monitor_feed(
        _read_chat_stream(spark, data_dir),
        new_scratch_path(spark, "feed-health"),
        BACKLOG,
    )


def chat_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chat messages, deduplicated to remove producer retries."""
    return drop_retries(
        _read_chat_stream(spark, data_dir), new_scratch_path(spark, "messages"), BACKLOG
    )


def chat_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's messages, starting a new session after more than 30 minutes of inactivity."""
    return track_sessions(
        _read_chat_stream(spark, data_dir), new_scratch_path(spark, "sessions"), BACKLOG
    )


def insurance_file_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the listed files and return the load log, with accepted and new record counts per file."""
    listing, lines = (
        read_table(spark, data_dir, name)
        for name in ("insurance_files", "insurance_lines")
    )
    return FileLoader(spark, new_scratch_path(spark, "loaded")).replay(listing, lines)


def insurance_kpi_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count and average age per business date, state and protocol."""
    lines = stream_table(spark, data_dir, "insurance_lines")
    master_lines = read_table(spark, data_dir, "cust_state_lines")
    return track_daily_ages(
        lines, master_lines, new_scratch_path(spark, "daily-ages"), BACKLOG
    )
