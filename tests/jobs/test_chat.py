import csv
from datetime import date

import pytest
from pyspark.sql import functions as F

from sievehouse.jobs.chat import rebuild_counts, refresh_dashboard, write_messages
from sievehouse.plans.chat_dashboard import estimate_range
from sievehouse.queries import chat_sql
from sievehouse.runtime.scratch import create_scratch_database
from sievehouse.sources.tables import read_table, stream_table
from sievehouse.streaming.runner import BACKLOG
from sievehouse.streaming.word_counts import WordCountJob
from tests.builders import create_df
from tests.comparison import assert_rows, fetch_sql_rows


@pytest.fixture
def records(spark, awkward_dir):
    return read_table(spark, awkward_dir, "chat_records")


@pytest.fixture
def stopwords(spark, awkward_dir):
    return read_table(spark, awkward_dir, "stopwords")


def test_malformed_records_are_quarantined_with_their_payload(spark, records, output):
    malformed_df = write_messages(records, str(output)).filter("NOT well_formed")
    expected = records.join(
        malformed_df, ["partition_no", "offset_no"], "left_semi"
    ).collect()
    assert expected
    assert_rows(
        spark.read.parquet(f"{output}/status=quarantined").select(*records.columns),
        expected,
    )


def test_single_day_dashboard_refresh_preserves_other_partitions(
    spark, awkward_dir, records, stopwords, output
):
    day = date(2019, 3, 10)
    is_late_arriving = F.col("sent_at").cast("date").eqNullSafe(day) & (
        F.col("partition_no") == 0
    )
    refresh_dashboard(records.filter(~is_late_arriving), stopwords, str(output))
    refresh_dashboard(records, stopwords, str(output), day)

    panel_queries = {
        "metrics": chat_sql.DAILY_METRICS,
        "word_shares": chat_sql.DAILY_WORD_SHARES,
        "user_words": chat_sql.DAILY_USER_WORDS,
    }
    for name, query in panel_queries.items():
        panel_df = spark.read.parquet(f"{output}/{name}")
        assert_rows(
            panel_df.select("sent_date", *panel_df.columns[:-1]),
            fetch_sql_rows(query, awkward_dir),
        )
    exact_metrics = (
        spark.read.parquet(f"{output}/metrics/sent_date={day}")
        .drop("n_words")
        .collect()
    )
    assert_rows(
        estimate_range(spark.read.parquet(f"{output}/summaries"), day, day),
        exact_metrics,
    )


def test_rebuild_removes_new_stopwords_from_serving_store(
    spark, awkward_dir, stopwords, output
):
    job = WordCountJob(spark, str(output), f"{create_scratch_database(spark)}.words")
    initial_counts = job.run(
        stream_table(spark, awkward_dir, "chat_records"), stopwords, BACKLOG
    ).collect()
    expected = [row for row in initial_counts if row.chat_splits != "bill"]
    assert len(expected) < len(initial_counts)

    rebuild_counts(
        spark,
        job.word_table,
        create_df(spark, [("bill",)], "stopword string"),
        job.counts,
        f"{output}/report",
    )
    assert_rows(job.counts.read(), expected)
    parts = [
        part.read_text().splitlines(keepends=True)
        for part in sorted((output / "report").glob("part-*"))
    ]
    report_counts = [
        int(entry["cnt"]) for lines in parts for entry in csv.DictReader(lines)
    ]
    assert report_counts == sorted((row.cnt for row in expected), reverse=True)
