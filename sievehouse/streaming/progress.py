"""Progress monitoring for the word count job: records consumed, words stored and top counts after each batch."""

import logging
from itertools import islice

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sievehouse.operators.joins import with_group_aggregates
from sievehouse.operators.running import block_index, with_row_number
from sievehouse.runtime.actions import run_concurrently
from sievehouse.runtime.filesystem import exists, list_partition_values
from sievehouse.schemas import CHAT_RECORD
from sievehouse.sinks.batch_table import BatchTable
from sievehouse.sinks.files import write_parquet
from sievehouse.sinks.search_index import DocumentIndex
from sievehouse.sources.streams import fits_one_batch, stream_parquet
from sievehouse.streaming.runner import (
    BACKLOG,
    Schedule,
    configure_for_frequent_restarts,
)
from sievehouse.streaming.word_counts import COUNT_KEY, COUNT_SCHEMA, WordCountJob

TOP_N_COUNTS = 5

_BATCH_LOG_SCHEMA = f"batch_no bigint, n_records bigint, n_words bigint, leaders array<struct<{COUNT_SCHEMA}>>"

log = logging.getLogger(__name__)


class MonitoredWordCountJob(WordCountJob):
    """Word count job that also writes per-batch metrics to a ``batch_log`` table and to ``logging``."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        word_table: str | None = None,
        index: DocumentIndex | None = None,
    ):
        super().__init__(spark, output, word_table, index)
        self.entries = BatchTable(spark, f"{output}/batch_log", _BATCH_LOG_SCHEMA)
        self._replayed_batch: int | None = None

    def replay(
        self,
        source_records: DataFrame,
        stopwords: DataFrame,
        n_batches: int,
        history: DataFrame | None = None,
        schedule: Schedule = BACKLOG,
    ) -> DataFrame:
        """Replay stored records, splitting each partition evenly into ``n_batches``, and return :meth:`batch_log`.

        Repeating the call resumes an interrupted replay. Spark may split a large batch into several
        micro-batches, which the log reports as one.
        """
        staging_path = f"{self.output}/cut"
        input_table = BatchTable(self.spark, f"{self.output}/inbox", CHAT_RECORD)
        if not exists(self.spark, f"{staging_path}/_SUCCESS"):
            write_parquet(
                _with_batch_numbers(source_records, n_batches),
                staging_path,
                partition_by=["batch_no"],
            )
        for batch_no in list_partition_values(self.spark, staging_path, "batch_no"):
            if batch_no < max(input_table.batch_ids(), default=0):
                continue
            if not input_table.has_batch(batch_no):
                input_table.append(
                    self.spark.read.schema(CHAT_RECORD).parquet(
                        f"{staging_path}/batch_no={batch_no}"
                    ),
                    batch_no,
                )
            self._replayed_batch = batch_no
            # The first batch also loads the history, which may take any number of micro-batches.
            single_batch = batch_no > 0 and fits_one_batch(
                self.spark, input_table.folder_of(batch_no)
            )
            with configure_for_frequent_restarts(self.spark, single_batch=single_batch):
                self.run(
                    stream_parquet(self.spark, input_table.path, CHAT_RECORD),
                    stopwords,
                    schedule,
                    history,
                )
            if (
                schedule.limit_seconds is not None
                and self.n_consumed() < input_table.read().count()
            ):
                self.report_backlog(source_records)
                break
        return self.batch_log()

    def batch_log(self) -> DataFrame:
        """Return one row per top count after each non-empty batch, with the batch's ``n_records`` and ``n_words``.

        ``rank_no`` starts at 1. If no words have been counted yet, the batch has a single row with rank 0.
        """
        batches = (
            self.entries.read()
            .groupBy("batch_no")
            .agg(
                F.sum("n_records").alias("n_records"),
                F.sum("n_words").alias("n_words"),
                F.max_by("leaders", "batch_id").alias("leaders"),
            )
        )
        exploded = batches.filter("n_records > 0").select(
            "*", F.inline_outer("leaders")
        )
        rank = F.row_number().over(
            Window.partitionBy("batch_no").orderBy(F.desc("cnt"), *COUNT_KEY)
        )
        rank_no = F.when(F.col("cnt").isNull(), 0).otherwise(rank).alias("rank_no")
        return exploded.select(
            "batch_no", rank_no, "n_records", "n_words", *COUNT_KEY, "cnt"
        )

    def _after_writing(
        self,
        n_records: int,
        n_words: int,
        words: DataFrame,
        changed_counts: DataFrame,
        batch_id: int,
    ) -> None:
        # Counts never decrease, so the new top N comes from the previous top N and the counts that just changed.
        last_logged_ids = islice(
            filter(self.entries.has_batch, reversed(range(batch_id))), 1
        )
        previous_top_counts = self.entries.read_batches(list(last_logged_ids)).select(
            F.inline("leaders")
        )
        # Both inputs are small, so merge them in a single task to avoid a shuffle.
        candidates = (
            _get_top_counts(changed_counts).unionByName(previous_top_counts).coalesce(1)
        )
        merged_counts = candidates.groupBy(*COUNT_KEY).agg(F.max("cnt").alias("cnt"))
        entry = _get_top_counts(merged_counts).select(
            F.collect_list(F.struct(*COUNT_KEY, "cnt")).alias("leaders")
        )
        metrics = {
            "batch_no": F.lit(
                batch_id if self._replayed_batch is None else self._replayed_batch
            ),
            "n_records": F.lit(n_records),
            "n_words": F.lit(n_words),
        }
        log_row, sample_words = run_concurrently(
            self.spark,
            lambda: self.entries.append(entry.withColumns(metrics), batch_id).first(),
            lambda: [row.chat_splits for row in words.take(TOP_N_COUNTS)],
        )
        top_counts = [tuple(count_row) for count_row in log_row.leaders]
        log.info(
            "Batch %d: %d records, %d words such as %s. Highest counts: %s.",
            *log_row[:3],
            sample_words,
            top_counts,
        )


def _get_top_counts(counts: DataFrame) -> DataFrame:
    return counts.orderBy(F.desc("cnt"), *COUNT_KEY).limit(TOP_N_COUNTS)


def _with_batch_numbers(records: DataFrame, n_batches: int) -> DataFrame:
    with_sizes = with_group_aggregates(records, ["partition_no"], ["offset_no"])
    numbered = with_row_number(
        with_sizes,
        "place",
        ["partition_no"],
        [block_index(F.col("offset_no"))],
        ["offset_no"],
    )
    return numbered.select(
        *records.columns,
        F.expr(f"(place - 1) * {n_batches:d} DIV group_size").alias("batch_no"),
    )
