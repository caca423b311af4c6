"""Chat word count job: store the words in customer messages and serve cumulative counts per user and word."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievehouse.errors import ReconciliationError
from sievehouse.plans.chat_messages import (
    RECORD_KEY,
    count_words,
    explode_non_stopwords,
    tokenize_records,
)
from sievehouse.runtime.actions import WriteMetrics, run_concurrently
from sievehouse.runtime.scratch import materialize
from sievehouse.schemas import CHAT_WORD
from sievehouse.sinks.batch_table import BatchTable
from sievehouse.sinks.keyed_table import KeyedTable
from sievehouse.sinks.search_index import DocumentIndex
from sievehouse.sources.streams import stream_parquet
from sievehouse.streaming.runner import LIVE, Schedule, run_synchronized_streams

COUNT_KEY = ("id", "chat_splits")
COUNT_SCHEMA = "id bigint, chat_splits string, cnt bigint"

_WORD_SCHEMA = "id bigint, chat_splits string, partition_no bigint, offset_no bigint"
_OFFSET_RANGE_SCHEMA = (
    "partition_no bigint, n_records bigint, first_offset bigint, last_offset bigint"
)
_HISTORY_BATCH = -1

log = logging.getLogger(__name__)


class WordCountJob:
    """Streaming word count job that maintains three tables under ``output``.

    ``words`` is the word table, also registered in the catalog as ``word_table`` if that is given. ``counts`` is
    the serving store, mirrored to ``index`` if one is given. ``consumed`` logs the offset ranges of each batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        word_table: str | None = None,
        index: DocumentIndex | None = None,
    ):
        self.spark = spark
        self.output = output
        self.word_table = word_table
        self.index = index
        self.words = BatchTable(spark, f"{output}/words", _WORD_SCHEMA)
        self.counts = KeyedTable(spark, f"{output}/counts", COUNT_SCHEMA, COUNT_KEY)
        self.consumed = BatchTable(spark, f"{output}/consumed", _OFFSET_RANGE_SCHEMA)

    def run(
        self,
        records: DataFrame,
        stopwords: DataFrame,
        schedule: Schedule = LIVE,
        history: DataFrame | None = None,
    ) -> DataFrame:
        """Process a stream of chat records and return the serving store.

        The first run seeds the word table with ``history``. Running counts are kept in Spark's streaming state,
        so the cost of a batch depends on its own words rather than the size of the history.
        """
        # Snapshot the stopwords, so words and counts stay consistent even if the list is edited during the run.
        stopword_snapshot, _ = run_concurrently(
            self.spark,
            lambda: materialize(stopwords),
            lambda: self._open_word_table(history),
        )
        history_words = stream_parquet(
            self.spark, self.words.folder_of(_HISTORY_BATCH), CHAT_WORD
        )
        tokenized = tokenize_records(records)
        new_words = explode_non_stopwords(tokenized, stopword_snapshot).select(
            *CHAT_WORD.names
        )

        def write_batch(
            batch: DataFrame, changed_counts: DataFrame, batch_id: int
        ) -> None:
            words = explode_non_stopwords(batch, stopword_snapshot)
            if changed_counts.isEmpty():
                n_records = self._append_consumed(batch, batch_id)
                n_words = 0
            else:
                n_records, n_words, _ = run_concurrently(
                    self.spark,
                    lambda: self._append_consumed(batch, batch_id),
                    lambda: self._append_words(words, batch_id),
                    lambda: self._serve(changed_counts, batch_id),
                )
            self._after_writing(n_records, n_words, words, changed_counts, batch_id)

        run_synchronized_streams(
            [tokenized, count_words(new_words.unionByName(history_words))],
            write_batch,
            self.output,
            schedule,
        )
        return self.counts.read()

    def n_consumed(self) -> int:
        """Return the total number of records consumed across all runs."""
        return self.consumed.read().select(F.zeroifnull(F.sum("n_records"))).first()[0]

    def report_backlog(self, source_records: DataFrame) -> int:
        """Return the number of unconsumed records in the source table, and log a warning if there are any."""
        if n_pending := source_records.count() - self.n_consumed():
            log.warning(
                "%d records are not yet counted. A run with the output %s goes on there.",
                n_pending,
                self.output,
            )
        return n_pending

    def progress_by_partition(self) -> DataFrame:
        """Return the consumed record count, offset range and stored word count for each topic partition."""
        by_partition = self.consumed.read().groupBy("partition_no")
        offset_ranges = by_partition.agg(
            F.sum("n_records").alias("n_records"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
        )
        word_counts = (
            self.words.read().groupBy("partition_no").agg(F.count("*").alias("n_words"))
        )
        return offset_ranges.join(word_counts, "partition_no", "left").fillna(
            0, ["n_words"]
        )

    def reconcile(self) -> None:
        """Raise ``ReconciliationError`` unless the served counts sum to the number of stored words."""
        (n_served,), (n_stored,) = run_concurrently(
            self.spark,
            self.counts.read().select(F.zeroifnull(F.sum("cnt"))).first,
            self.words.read().select(F.count("chat_splits")).first,
        )
        if n_served != n_stored:
            raise ReconciliationError(
                f"{n_stored} words are stored but the served counts add up to {n_served}."
            )

    def _after_writing(
        self,
        n_records: int,
        n_words: int,
        words: DataFrame,
        changed_counts: DataFrame,
        batch_id: int,
    ) -> None:
        """Hook for subclasses, called with a batch's output after it is written."""

    def _open_word_table(self, history: DataFrame | None) -> None:
        if not self.words.has_batch(_HISTORY_BATCH):
            empty_df = self.words.read(before=_HISTORY_BATCH)
            initial_words = (
                empty_df
                if history is None
                else empty_df.unionByName(history, allowMissingColumns=True)
            )
            self.words.append(initial_words, _HISTORY_BATCH)
        if self.word_table is not None and not self.spark.catalog.tableExists(
            self.word_table
        ):
            self.spark.sql(
                f"CREATE TABLE IDENTIFIER({{name}}) ({_WORD_SCHEMA}, batch_id bigint) "
                "USING parquet PARTITIONED BY (batch_id) LOCATION {location}",
                name=self.word_table,
                location=self.words.path,
            )
            self.spark.catalog.recoverPartitions(self.word_table)

    def _append_consumed(self, records: DataFrame, batch_id: int) -> int:
        """Append the batch's offset ranges to ``consumed`` and return its record count."""
        metrics = WriteMetrics(
            _compute_offset_ranges(records), n_records=F.col("n_records")
        )
        self.consumed.append(metrics.rows, batch_id)
        return metrics.totals()["n_records"]

    def _append_words(self, words: DataFrame, batch_id: int) -> int:
        """Append the words to the word table and return the number written."""
        metrics = WriteMetrics(words, n_words=F.lit(1))
        self.words.append(metrics.rows, batch_id)
        if self.word_table is not None:
            statement = f"ALTER TABLE IDENTIFIER({{name}}) ADD IF NOT EXISTS PARTITION (batch_id = {batch_id})"
            self.spark.sql(statement, name=self.word_table)
        return metrics.totals()["n_words"]

    def _serve(self, changed_counts: DataFrame, batch_id: int) -> None:
        self.counts.upsert(changed_counts, batch_id)
        if self.index is not None:
            self.index.publish(changed_counts, COUNT_KEY)


def _compute_offset_ranges(records: DataFrame) -> DataFrame:
    partition, offset = RECORD_KEY
    return records.groupBy(partition).agg(
        F.count("*").alias("n_records"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
    )
