"""Streaming jobs get their input in pieces and out of order, crash once, and must still end at the batch result."""

import json
import random
import shutil
import time
from collections import Counter
from collections.abc import Callable
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievehouse import schemas
from sievehouse.errors import ReconciliationError
from sievehouse.queries import deliveries_sql, streams_sql
from sievehouse.runtime.scratch import create_scratch_database
from sievehouse.sinks.search_index import FolderIndex
from sievehouse.sources.streams import stream_parquet
from sievehouse.sources.tables import (
    TABLE_SCHEMAS,
    read_table,
    stream_table,
    get_table_path,
)
from sievehouse.streaming import insurance
from sievehouse.streaming.chat_feed import drop_retries, monitor_feed, track_sessions
from sievehouse.streaming.chat_words import (
    load_words_by_day,
    serve_top_words,
    track_frequent_words,
)
from sievehouse.streaming.insurance import FileLoader, track_daily_ages
from sievehouse.streaming.progress import MonitoredWordCountJob
from sievehouse.streaming.restart_drill import PlannedCrash, crash_and_restart
from sievehouse.streaming.runner import BACKLOG, Schedule
from sievehouse.streaming.word_counts import COUNT_SCHEMA, WordCountJob
from tests.builders import create_df, get_physical_plan
from tests.comparison import assert_matches_sql, assert_rows, fetch_sql_rows


def _crash(_batch_id: int) -> None:
    raise PlannedCrash


@pytest.fixture
def feed(spark, awkward_dir, tmp_path) -> Callable[..., DataFrame]:
    """Runs a job once for each file of a table. The second file is first written by a run that then crashes."""

    def run_in_pieces(
        table: str, job: Callable, *, pieces: Path | None = None
    ) -> DataFrame:
        inbox = tmp_path / "inbox"
        inbox.mkdir()
        stream = stream_parquet(spark, str(inbox), TABLE_SCHEMAS[table])
        for number, piece in enumerate(
            sorted(Path(pieces or get_table_path(awkward_dir, table)).glob("*.parquet"))
        ):
            shutil.copy(piece, inbox)
            if number == 1:
                with pytest.raises(
                    StreamingQueryException, match=PlannedCrash.__name__
                ):
                    job(stream, replace(BACKLOG, after_batch=_crash))
            result = job(stream, BACKLOG)
        return result

    return run_in_pieces


@pytest.fixture
def stopwords(spark, awkward_dir) -> DataFrame:
    return read_table(spark, awkward_dir, "stopwords")


def test_word_counts(spark, awkward_dir, feed, stopwords, output):
    history = read_table(spark, awkward_dir, "chat_word_history")
    index = FolderIndex(spark, f"{output}/documents", COUNT_SCHEMA)
    job = WordCountJob(
        spark, str(output), f"{create_scratch_database(spark)}.words", index
    )
    counts = feed(
        "chat_records",
        lambda records, schedule: job.run(records, stopwords, schedule, history),
    )

    recounted = (
        spark.table(job.word_table)
        .groupBy("id", "chat_splits")
        .agg(F.count("chat_splits").alias("cnt"))
    )
    indexed = index.documents(spark).drop("doc_id")
    for result in (counts, recounted, indexed):
        assert_matches_sql(result, streams_sql.CUMULATIVE_WORD_COUNTS, awkward_dir)

    job.reconcile()
    job.counts.replace(counts.filter("cnt > 1"))
    with pytest.raises(ReconciliationError):
        job.reconcile()


def test_words_by_day(awkward_dir, feed, stopwords, output):
    def load(records, schedule):
        words = load_words_by_day(records, stopwords, str(output), schedule)
        if schedule.after_batch is not None:
            # Spark's file sink has no hook, so the state that a crash leaves is made by taking the last commit back.
            for name in ("1", ".1.crc"):
                (output / "progress" / "commits" / name).unlink()
            raise StreamingQueryException(PlannedCrash.__name__)
        return words

    assert_matches_sql(
        feed("chat_records", load), streams_sql.WORDS_BY_DAY, awkward_dir
    )


def test_top_words(awkward_dir, feed, stopwords, output):
    store = feed(
        "chat_records",
        lambda records, schedule: serve_top_words(
            records, stopwords, str(output), schedule
        ),
    )
    assert_matches_sql(store, streams_sql.TOP_WORD_PER_USER, awkward_dir)


def test_frequent_words_with_fewer_counters_than_words(
    spark, feed, stopwords, tmp_path, output
):
    rng = random.Random(0)
    words = [f"word{int(rng.paretovariate(0.6))}" for _ in range(3_000)]
    payloads = [json.dumps({"chattext": word, "agentcustind": "c"}) for word in words]
    records = create_df(
        spark,
        [(0, offset, None, text) for offset, text in enumerate(payloads)],
        schemas.CHAT_RECORD,
    )
    records.repartition(3).write.parquet(f"{tmp_path}/records")

    def track(stream, schedule):
        return track_frequent_words(stream, stopwords, str(output), schedule, one_in=20)

    exact = Counter(words)
    found = feed("chat_records", track, pieces=tmp_path / "records").collect()
    assert {
        word for word, count in exact.items() if count >= 1.5 * len(words) / 20
    } <= {row.word for row in found}
    for word, estimate, n_total in found:
        assert (
            n_total == len(words)
            and exact[word] >= n_total / 20
            and 0 < exact[word] - estimate <= n_total / 40
        )
    counters = (
        spark.read.parquet(f"{output}/summaries")
        .groupBy("batch_id")
        .agg(F.count("word"))
    )
    assert all(n_counters <= 40 < len(exact) for _, n_counters in counters.collect())


def test_feed_health(spark, awkward_dir, feed, output):
    hours = feed(
        "chat_records",
        lambda records, schedule: monitor_feed(records, str(output), schedule),
    )
    assert_matches_sql(hours, streams_sql.HOURLY_FEED_HEALTH, awkward_dir)
    assert (
        spark.read.parquet(f"{output}/quarantine").count()
        == hours.select(F.sum("n_malformed")).first()[0]
    )


def test_retries(spark, awkward_dir, feed, output):
    messages = feed(
        "chat_records",
        lambda records, schedule: drop_retries(records, str(output), schedule),
    )
    assert_matches_sql(messages, streams_sql.DEDUPLICATED_MESSAGES, awkward_dir)
    remembered = (
        spark.read.format("statestore")
        .load(f"{output}/progress")
        .select("key.*")
        .collect()
    )
    assert [list(map(len, key)) for key in remembered] == [[32]] * messages.count()


def test_sessions(awkward_dir, feed, output):
    sessions = feed(
        "chat_records",
        lambda records, schedule: track_sessions(records, str(output), schedule),
    )
    assert_matches_sql(sessions, streams_sql.CHAT_SESSIONS, awkward_dir)


def test_daily_ages(spark, awkward_dir, feed, output):
    master_lines = read_table(spark, awkward_dir, "cust_state_lines")
    ages = feed(
        "insurance_lines",
        lambda lines, schedule: track_daily_ages(
            lines, master_lines, str(output), schedule
        ),
    )
    assert_matches_sql(ages, streams_sql.DAILY_AGES, awkward_dir)


def test_stored_files_load_in_bounded_batches_from_a_shuffled_listing(
    spark, awkward_dir, output, monkeypatch
):
    monkeypatch.setattr(insurance, "_MAX_DATES_IN_FILTER", 1)
    listing, lines = (
        read_table(spark, awkward_dir, name)
        for name in ("insurance_files", "insurance_lines")
    )
    loader = FileLoader(spark, str(output))
    earliest = listing.orderBy("landed_at", "file_path").limit(20)
    with pytest.raises(StreamingQueryException, match=PlannedCrash.__name__):
        loader.replay(
            earliest, lines, replace(BACKLOG, after_batch=_crash), min_batches=2
        )
    load_log = loader.replay(
        listing.orderBy(F.xxhash64("file_path")), lines, min_batches=2
    )

    assert len(loader.load_log.batch_ids()) == 4
    assert_matches_sql(load_log, streams_sql.LOAD_LOG, awkward_dir)
    assert loader.records.read().count() == load_log.select(F.sum("n_new")).first()[0]
    listed = {row.file_path for row in listing.collect()}
    rejects = [
        row[:2]
        for row in fetch_sql_rows(deliveries_sql.RAGGED_REJECTS, awkward_dir)
        if row[0] in listed
    ]
    assert_rows(loader.quarantine.read().select(*schemas.LINE_KEY), rejects)


def test_every_batch_is_shown_and_a_replayed_one_is_logged_once(
    spark, awkward_dir, stopwords, output, caplog
):
    caplog.set_level("INFO", "sievehouse")
    records, history = (
        read_table(spark, awkward_dir, name)
        for name in ("chat_records", "chat_word_history")
    )
    crash_in_third = replace(
        BACKLOG, after_batch=lambda batch_id: batch_id == 2 and _crash(batch_id)
    )
    with pytest.raises(StreamingQueryException, match=PlannedCrash.__name__):
        MonitoredWordCountJob(spark, str(output)).replay(
            records, stopwords, 5, history, crash_in_third
        )
    batch_log = MonitoredWordCountJob(spark, str(output)).replay(
        records, stopwords, 5, history
    )

    assert_matches_sql(batch_log, streams_sql.PROGRESS_BY_BATCH, awkward_dir)
    assert all(
        f"Batch {number} read" in caplog.text and f"Batch {number}: " in caplog.text
        for number in range(5)
    )


@pytest.fixture
def odd_records(spark) -> DataFrame:
    """Three pairs of records: without any word, sent twice without an id, and with an empty word or a null text."""
    # These chat turns are made up for the test.
    said = [(None, "fee"), (None, "fee"), (7, "fee  fee"), (7, None)]
    payloads = [
        json.dumps({"id": user, "chattext": text, "agentcustind": "c"})
        for user, text in said
    ]
    rows = [
        (0, offset, None, payload)
        for offset, payload in enumerate([None, "", *payloads])
    ]
    return create_df(spark, rows, schemas.CHAT_RECORD)


def test_the_log_takes_the_figures_of_a_batch_from_its_writes(
    spark, odd_records, stopwords, output, monkeypatch
):
    job = MonitoredWordCountJob(spark, str(output))
    plans = []
    append = job.entries.append

    def record_and_append(entry: DataFrame, batch_id: int) -> DataFrame:
        plans.append(get_physical_plan(entry))
        return append(entry, batch_id)

    monkeypatch.setattr(job.entries, "append", record_and_append)
    leaders = [
        (2, 1, 2, 3, None, "fee", 2),
        (2, 2, 2, 3, 7, "fee", 2),
        (2, 3, 2, 3, 7, "", 1),
    ]
    expected = [(0, 0, 2, 0, None, None, None), (1, 1, 2, 2, None, "fee", 2), *leaders]
    assert_rows(
        job.replay(odd_records, stopwords.filter("stopword != ''"), 3), expected
    )
    assert len(plans) == 3 and not any("Subquery" in plan for plan in plans)


def test_a_replay_saves_no_changes_that_its_next_run_must_apply_again(
    spark, odd_records, stopwords, output
):
    job = MonitoredWordCountJob(spark, str(output))
    state = output / "progress" / "state"
    job.replay(odd_records, stopwords, 2)
    assert list(state.rglob("2.zip")) and not list(state.rglob("*.changelog"))

    odd_records.write.parquet(f"{output}/inbox/later")
    counts = job.run(
        stream_parquet(spark, f"{output}/inbox", schemas.CHAT_RECORD),
        stopwords,
        BACKLOG,
    )
    assert list(state.rglob("3.changelog"))
    assert_rows(counts.filter("chat_splits = 'fee'"), [(None, "fee", 4), (7, "fee", 4)])


def test_the_drill_fails_if_the_job_never_crashed(
    spark, awkward_dir, stopwords, output
):
    in_one_batch = stream_table(spark, awkward_dir, "chat_records")
    with pytest.raises(ReconciliationError, match="Expected batch 1"):
        crash_and_restart(WordCountJob(spark, str(output)), in_one_batch, stopwords)


def test_a_batch_without_words_writes_neither_words_nor_counts(
    spark, stopwords, tmp_path, output
):
    create_df(spark, [(0, 1, None, "not JSON")], schemas.CHAT_RECORD).write.parquet(
        f"{tmp_path}/records"
    )
    job = WordCountJob(spark, str(output))
    job.run(
        stream_parquet(spark, f"{tmp_path}/records", schemas.CHAT_RECORD),
        stopwords,
        BACKLOG,
    )
    assert not job.words.has_batch(0) and not (output / "counts").exists()
    assert_rows(job.progress_by_partition(), [(0, 1, 1, 1, 0)])


def test_a_run_finishes_its_batch_and_stops_at_the_time_limit(
    spark, awkward_dir, stopwords, output, caplog
):
    records = stream_table(spark, awkward_dir, "chat_records")
    started = time.monotonic()
    outlast_the_limit = Schedule(
        batch_seconds=0.2, limit_seconds=3, after_batch=lambda _: time.sleep(3)
    )
    job = WordCountJob(spark, str(output))
    counts = job.run(records, stopwords, outlast_the_limit)

    assert time.monotonic() - started < 60 and not spark.streams.active
    assert (output / "progress" / "commits" / "0").exists()
    assert_matches_sql(counts, streams_sql.STREAMED_WORD_COUNTS, awkward_dir)
    stored = read_table(spark, awkward_dir, "chat_records")
    assert (
        "time limit" in caplog.text
        and job.report_backlog(stored.union(stored.limit(7))) == 7
    )
