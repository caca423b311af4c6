"""Batch jobs for chat records and the word table."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievehouse.operators.words import remove_stopwords
from sievehouse.plans.chat_dashboard import (
    daily_metrics,
    daily_summaries,
    daily_user_words,
    daily_word_shares,
)
from sievehouse.plans.chat_messages import (
    count_words,
    get_customer_messages,
    parse_messages,
)
from sievehouse.runtime.actions import run_concurrently
from sievehouse.runtime.scratch import materialize
from sievehouse.sinks.files import write_csv, write_parquet, write_partitioned_parquet
from sievehouse.sinks.keyed_table import KeyedTable

PANELS = {
    "metrics": daily_metrics,
    "word_shares": daily_word_shares,
    "user_words": daily_user_words,
    "summaries": daily_summaries,
}


def write_messages(records: DataFrame, output: str) -> DataFrame:
    """Parse each record once into the folders ``status=parsed`` and ``status=quarantined``, and return both.

    Only quarantined records keep their raw ``payload``, and the ``fault`` that was found in it.
    """
    well_formed = F.col("well_formed")
    status = F.when(well_formed, "parsed").otherwise("quarantined")
    malformed_payload = F.when(~well_formed, F.col("payload"))
    messages = parse_messages(records).withColumns(
        {"status": status, "payload": malformed_payload}
    )
    return write_parquet(messages, output, partition_by=["status"]).drop(
        "status", "payload", "fault"
    )


def publish_panel(panel_df: DataFrame, output: str) -> DataFrame:
    """Overwrite a dashboard table, partitioned by date to allow partition pruning, and return the written table."""
    return write_partitioned_parquet(panel_df, output, "sent_date")


def refresh_dashboard(
    records: DataFrame, stopwords: DataFrame, output: str, day: date | None = None
) -> None:
    """Overwrite each ``PANELS`` table under ``output``, or only its partition for ``day``. Records are parsed once."""
    if day is not None:
        start, end = (
            F.lit(bound).cast("timestamp_ntz")
            for bound in (day, day + timedelta(days=1))
        )
        records = records.filter((F.col("sent_at") >= start) & (F.col("sent_at") < end))
    messages = materialize(
        get_customer_messages(records).select("sent_date", "id", "chattext")
    )

    def refresh_panel(name: str) -> None:
        panel_df = PANELS[name](messages, stopwords)
        if day is None:
            publish_panel(panel_df, f"{output}/{name}")
        else:
            write_parquet(
                panel_df.drop("sent_date"), f"{output}/{name}/sent_date={day}"
            )

    run_concurrently(
        records.sparkSession, *(partial(refresh_panel, name) for name in PANELS)
    )


def rebuild_counts(
    spark: SparkSession,
    word_table: str,
    stopwords: DataFrame,
    store: KeyedTable,
    report_path: str,
) -> DataFrame:
    """Recount the catalog table ``word_table`` with new stopwords, overwrite the serving store and return the counts.

    The counts are also written as a CSV report, sorted by descending count across files in filename order.
    """
    words = spark.table(word_table).filter(F.col("chat_splits").isNotNull())
    store.replace(count_words(remove_stopwords(words, "chat_splits", stopwords)))
    counts = store.read()
    write_csv(counts.orderBy(F.desc("cnt"), "id", "chat_splits"), report_path)
    return counts
