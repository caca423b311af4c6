"""Chat service health metrics: offset gaps, late records, malformed payloads and agent reply times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievehouse.functions.times import MICROS_PER_SECOND, epoch_micros
from sievehouse.operators.joins import Lookup
from sievehouse.operators.running import (
    block_index,
    running_max,
    running_min,
    running_sum,
    with_preceding_aggregates,
)
from sievehouse.plans.chat_messages import AGENT, CUSTOMER, RECORD_KEY, is_from_speaker
from sievehouse.runtime.scratch import materialize

_MICROS_PER_CLOCK_BLOCK = 3600 * MICROS_PER_SECOND
_MICROS_PER_WAIT_BLOCK = MICROS_PER_SECOND


def audit_offsets(records: DataFrame, late_after_seconds: int = 600) -> DataFrame:
    """Report offset gaps and late records (those arriving long after newer ones) per topic partition."""
    offset = F.col("offset_no")
    with_running_max = with_preceding_aggregates(
        records.select(
            "partition_no", offset, epoch_micros(F.col("sent_at")).alias("sent")
        ),
        group_by=["partition_no"],
        block_by=[block_index(offset)],
        order_by=[offset],
        previous_offset=running_max(offset),
        newest_before=running_max(F.col("sent")),
    )
    gap_size = F.coalesce(offset - F.col("previous_offset") - 1, F.lit(0))
    lateness = (
        F.greatest(F.col("newest_before") - F.col("sent"), F.lit(0)) / MICROS_PER_SECOND
    )
    return with_running_max.groupBy("partition_no").agg(
        F.count("*").alias("n_records"),
        F.count_if(gap_size > 0).alias("n_gaps"),
        F.sum(gap_size).alias("n_missing"),
        F.count_if(lateness > late_after_seconds).alias("n_late"),
        F.max(lateness).alias("max_lateness_seconds"),
    )


def summarize_payload_errors(messages: DataFrame) -> DataFrame:
    """Count malformed records per day and ``fault``, with the partition and offset of one example to inspect."""
    first_key = F.min(F.struct(*RECORD_KEY))
    return (
        messages.filter(~F.col("well_formed"))
        .groupBy(F.col("sent_at").cast("date").alias("sent_date"), "fault")
        .agg(
            F.count("*").alias("n_records"),
            *(first_key[name].alias(f"first_{name}") for name in RECORD_KEY),
        )
    )


def compute_reply_times(messages: DataFrame, max_wait_seconds: int = 3600) -> DataFrame:
    """Count customer messages answered within ``max_wait_seconds`` per day, with the mean and exact median wait."""
    histogram = materialize(_build_wait_histogram(messages, max_wait_seconds))
    wait, count = F.col("wait"), F.col("n_messages")
    daily_totals = histogram.groupBy("sent_date").agg(
        F.sum(F.when(wait.isNotNull(), count).otherwise(0)).alias("n_answered")
    )
    cumulative_counts = with_preceding_aggregates(
        histogram,
        group_by=["sent_date"],
        block_by=[block_index(wait, _MICROS_PER_WAIT_BLOCK)],
        order_by=[wait],
        n_shorter=running_sum(F.when(wait.isNotNull(), count)),
    )
    n_shorter = F.col("n_shorter")
    n_answered = F.col("n_answered")
    is_median_bin = (2 * n_shorter <= n_answered) & (
        2 * (n_shorter + count) >= n_answered
    )
    total_wait = F.sum(wait.cast("decimal(19,0)") * count).cast("double")
    return (
        Lookup(daily_totals, ["sent_date"], weight="n_answered")
        .join_to(cumulative_counts, spread_by=["wait"])
        .groupBy("sent_date")
        .agg(
            F.sum(count).alias("n_messages"),
            F.max(n_answered).alias("n_answered"),
            (F.try_divide(total_wait, F.max(n_answered)) / MICROS_PER_SECOND).alias(
                "avg_wait_seconds"
            ),
            (F.avg(F.when(is_median_bin, wait)) / MICROS_PER_SECOND).alias(
                "median_wait_seconds"
            ),
        )
    )


def _build_wait_histogram(messages: DataFrame, max_wait_seconds: int) -> DataFrame:
    """Count customer messages per ``sent_date`` and ``wait`` (in microseconds; null if not answered in time)."""
    sent_micros = F.col("sent")
    events = materialize(
        messages.filter("id IS NOT NULL AND sent_at IS NOT NULL")
        .groupBy("id", "sent_at")
        .agg(
            F.count_if(is_from_speaker(CUSTOMER)).alias("n_asked"),
            F.bool_or(is_from_speaker(AGENT)).alias("is_answer"),
        )
        .withColumn("sent", epoch_micros(F.col("sent_at")))
    )
    # Order by descending timestamp so that the rows preceding a message are those sent after it.
    with_next_reply = with_preceding_aggregates(
        events,
        group_by=["id"],
        block_by=[-block_index(sent_micros, _MICROS_PER_CLOCK_BLOCK)],
        order_by=[sent_micros.desc()],
        next_answer=running_min(F.when(F.col("is_answer"), sent_micros)),
    )
    wait = F.col("next_answer") - sent_micros
    is_within_limit = wait <= max_wait_seconds * MICROS_PER_SECOND
    return (
        with_next_reply.filter("n_asked > 0")
        .groupBy(
            F.col("sent_at").cast("date").alias("sent_date"),
            F.when(is_within_limit, wait).alias("wait"),
        )
        .agg(F.sum("n_asked").alias("n_messages"))
    )
