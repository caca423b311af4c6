import gzip
import os
import time
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

from sievehouse.runtime.session import temporary_settings
from sievehouse.schemas import STOPWORD
from sievehouse.sources.streams import (
    replay,
    stream_file_listing,
    stream_parquet,
    stream_text_lines,
    stream_topic,
)
from sievehouse.sources.text_files import read_lines, read_listed_files, read_stopwords
from sievehouse.streaming.runner import BACKLOG, Schedule, get_offset_lag, run_batches
from tests.builders import create_df, create_lines_df, write_file
from tests.comparison import assert_rows


def _with_file_basename(lines_df):
    return lines_df.withColumn("file_path", F.substring_index("file_path", "/", -1))


def _collect_batches(stream_df, output_dir, schedule=BACKLOG) -> list[list]:
    batches = []
    run_batches(
        stream_df,
        lambda batch_df, _: batches.append(batch_df.collect()),
        str(output_dir),
        schedule,
    )
    return batches


@pytest.mark.parametrize("split_bytes", [97, 1_000, 1_000_000])
def test_line_numbers_are_independent_of_input_split_size(spark, tmp_path, split_bytes):
    many_lines = ["x" * (i % 23) for i in range(700)]
    files = {"long.csv": many_lines, "día 1+%20.csv": ["é", "", "é"], "empty.csv": []}
    for name, lines in files.items():
        write_file(tmp_path / name, lines)
    expected = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    split_settings = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.openCostInBytes": "1",
    }
    with temporary_settings(spark, split_settings):
        assert_rows(_with_file_basename(read_lines(spark, str(tmp_path))), expected)


def test_read_lines_supports_mixed_gzip_crlf_and_parquet_inputs(spark, tmp_path):
    write_file(tmp_path / "windows.csv", ["a", "b"], line_end="\r\n")
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"c\nno line end"))
    create_lines_df(spark, {"stored.csv": ["d"]}).write.parquet(
        f"{tmp_path}/lines.parquet"
    )
    lines_df = read_lines(spark, [f"{tmp_path}/*.csv*", f"{tmp_path}/lines.parquet"])
    expected = [
        ("windows.csv", 1, "a"),
        ("windows.csv", 2, "b"),
        ("packed.csv.gz", 1, "c"),
        ("packed.csv.gz", 2, "no line end"),
        ("stored.csv", 1, "d"),
    ]
    assert_rows(_with_file_basename(lines_df), expected)


@pytest.mark.parametrize("numbered", [True, False])
def test_read_lines_reads_folders_recursively(spark, tmp_path, numbered):
    write_file(tmp_path / "2019-10-01" / "feed.csv", ["a"])
    write_file(tmp_path / "day=2" / "late" / "feed.csv", ["b"])
    assert_rows(
        read_lines(spark, str(tmp_path), numbered=numbered).select("line_text"),
        [("a",), ("b",)],
    )


def test_read_lines_rejects_empty_path_list(spark):
    with pytest.raises(ValueError, match="No input"):
        read_lines(spark, [])


def test_stopwords_are_read_verbatim(spark, tmp_path):
    path = write_file(tmp_path / "stopwords.txt", ["the", "", " ok", 'a,"b'])
    assert_rows(read_stopwords(spark, path), [("the",), (" ok",), ('a,"b',)])


def test_reads_all_listed_files_across_multiple_scans(spark, tmp_path):
    files_df = create_df(
        spark,
        [(write_file(tmp_path / name, [name]),) for name in "abc"],
        "file_path string",
    )
    assert_rows(
        _with_file_basename(read_listed_files(files_df, files_per_scan=2)),
        [(name, 1, name) for name in "abc"],
    )


@pytest.mark.parametrize("kind", ["parquet", "text", "listing"])
def test_late_file_with_old_mtime_is_read_exactly_once_after_restart(
    spark, tmp_path, kind
):
    input_dir, ingested_names = tmp_path / "inbox", []
    input_dir.mkdir()
    sources = {
        "parquet": lambda *args: stream_parquet(*args, STOPWORD),
        "text": stream_text_lines,
        "listing": stream_file_listing,
    }
    for name, age_days in (("first", 0), ("old", 30), ("last", 0)):
        if kind == "parquet":
            pq.write_table(pa.table({"stopword": [name]}), input_dir / name)
        else:
            write_file(input_dir / name, [name])
        os.utime(input_dir / name, (0, time.time() - age_days * 86_400))
        batches = _collect_batches(sources[kind](spark, str(input_dir)), tmp_path)
        ingested_names += [
            row[0].rpartition("/")[2] for batch in batches for row in batch
        ]
    assert ingested_names == ["first", "old", "last"]


def test_offset_lag_is_computed_from_kafka_offsets():
    file_source = {"endOffset": {"logOffset": 3}, "latestOffset": None}
    kafka_source = {
        "endOffset": {"chat": {"0": 10, "1": 7}},
        "latestOffset": {"chat": {"0": 25, "1": 7, "2": 2}},
    }
    assert (
        get_offset_lag([file_source, kafka_source]) == 17
        and get_offset_lag([file_source]) is None
    )


def test_replay_emits_each_row_once_across_multiple_batches(spark, tmp_path):
    batches = _collect_batches(
        replay(spark.range(100), f"{tmp_path}/copy", min_batches=3).stream, tmp_path
    )
    assert len(batches) == 3
    assert sorted(row.id for batch in batches for row in batch) == list(range(100))


def test_stream_topic_reads_from_earliest_offset_with_chat_records_schema(
    spark, tmp_path
):
    class FakeBroker(DataSource, SimpleDataSourceStreamReader):
        """Fake Kafka connector that emits a single record containing its reader options."""

        def schema(self):
            return "partition int, offset bigint, timestamp timestamp, value binary"

        def simpleStreamReader(self, schema):
            return self

        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            value = " ".join(
                self.options[key]
                for key in ("kafka.bootstrap.servers", "subscribe", "startingOffsets")
            )
            records = [
                (
                    3,
                    2**40,
                    datetime(2019, 3, 10, 2, 30, tzinfo=timezone.utc),
                    value.encode(),
                )
            ]
            return iter(records[start["next"] :]), {"next": 1}

    spark.dataSource.register(FakeBroker)
    stream_df = stream_topic(
        spark, "broker.example:9092", "chät", connector="FakeBroker"
    )
    batches = _collect_batches(
        stream_df, tmp_path, Schedule(batch_seconds=0.1, stop_when_idle=True)
    )
    assert batches == [
        [(3, 2**40, datetime(2019, 3, 10, 2, 30), "broker.example:9092 chät earliest")]
    ]
