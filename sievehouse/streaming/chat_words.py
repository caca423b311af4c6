"""Additional streaming jobs over the words in customer messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievehouse.operators.frequent_items import summarize_counts
from sievehouse.operators.ranking import most_frequent
from sievehouse.plans.chat_messages import (
    get_customer_messages,
    extract_message_words,
    build_word_table_rows,
)
from sievehouse.runtime.actions import persisted
from sievehouse.sinks.batch_table import BatchTable
from sievehouse.sinks.keyed_table import BUCKET_BYTES, KeyedTable
from sievehouse.streaming.runner import LIVE, Schedule, run_batches, run_writer


def load_words_by_day(
    records: DataFrame, stopwords: DataFrame, output: str, schedule: Schedule = LIVE
) -> DataFrame:
    """Append each word with its source record and position to the date-partitioned ``words`` table, and return it.

    Spark's file sink logs the files written by each batch, which makes the appends exactly-once.
    """
    spark = records.sparkSession
    path = f"{output}/words"
    words = build_word_table_rows(get_customer_messages(records), stopwords)
    writer = (
        words.writeStream.format("parquet")
        .partitionBy("sent_date")
        .option("path", path)
    )
    run_writer(spark, writer, output, schedule)
    return spark.read.schema(words.schema).parquet(path).select(*words.columns)


def serve_top_words(
    records: DataFrame, stopwords: DataFrame, output: str, schedule: Schedule = LIVE
) -> DataFrame:
    """Maintain each user's most frequent word and total word count in ``top_words``, and return that table.

    Counts never decrease, so a user's top word is either the stored one or one whose count just changed.
    """
    schema = "id bigint, chat_splits string, cnt bigint, n_words bigint"
    table = KeyedTable(
        records.sparkSession,
        f"{output}/top_words",
        schema,
        ["id"],
        bucket_bytes=BUCKET_BYTES,
    )
    words = extract_message_words(
        get_customer_messages(records).filter(F.col("id").isNotNull()), stopwords
    )
    # Also count each occurrence under a null word, so the same aggregation state tracks the user's total.
    words_with_totals = words.select(
        "id", F.explode(F.array("word", F.lit(None))).alias("chat_splits")
    )
    is_total = F.col("chat_splits").isNull()
    count = F.col("count")

    def get_top_word_per_user(candidates: DataFrame) -> DataFrame:
        return candidates.groupBy("id").agg(
            most_frequent("chat_splits", "cnt").alias("chat_splits"),
            F.max("cnt").alias("cnt"),
            F.max("n_words").alias("n_words"),
        )

    def write_batch(changed_counts: DataFrame, batch_id: int) -> None:
        candidates = changed_counts.withColumns(
            {"cnt": F.when(is_total, 0).otherwise(count), "n_words": count}
        )
        with persisted(get_top_word_per_user(candidates)) as batch_top_words:
            if batch_top_words.count():
                stored_top_words = table.read(
                    before=batch_id, matching=batch_top_words.select("id")
                )
                table.upsert(
                    get_top_word_per_user(
                        batch_top_words.unionByName(stored_top_words)
                    ),
                    batch_id,
                )

    run_batches(
        words_with_totals.groupBy("id", "chat_splits").count(),
        write_batch,
        output,
        schedule,
    )
    return table.read()


def track_frequent_words(
    records: DataFrame,
    stopwords: DataFrame,
    output: str,
    schedule: Schedule = LIVE,
    one_in: int = 1000,
) -> DataFrame:
    """Maintain a frequency sketch of at most ``2 * one_in`` counters in ``summaries``, and return the frequent words.

    Every returned word has a relative frequency of at least ``1 / one_in``, and every word with at least
    ``1.5 / one_in`` is returned. ``est_cnt`` underestimates the true count by at most ``n_total / (2 * one_in)``.
    """
    summaries = BatchTable(
        records.sparkSession,
        f"{output}/summaries",
        "word string, est_cnt bigint, as_of bigint",
    )
    words = extract_message_words(get_customer_messages(records), stopwords).select(
        "word", F.lit(1).alias("est_cnt")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Alternate between two partitions, so a replayed batch can still read the previous summary.
        previous = summaries.read_batches(
            [(batch_id - 1) % 2] if batch_id else []
        ).select(*batch.columns)
        summary = summarize_counts(batch.union(previous), "word", "est_cnt", 2 * one_in)
        summaries.append(summary.withColumn("as_of", F.lit(batch_id)), batch_id % 2)

    run_batches(words, write_batch, output, schedule)
    snapshots = summaries.read()
    latest = snapshots.filter(
        F.col("as_of") == snapshots.select(F.max("as_of")).scalar()
    )
    estimates = latest.select(
        "word", "est_cnt", latest.select(F.sum("est_cnt")).scalar().alias("n_total")
    )
    return estimates.filter(
        F.col("word").isNotNull() & (F.col("est_cnt") * one_in >= F.col("n_total"))
    )
