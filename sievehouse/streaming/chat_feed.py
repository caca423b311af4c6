"""Streaming jobs over the full chat feed. None uses a watermark, so late records are never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievehouse.functions.times import epoch_micros, hour_start
from sievehouse.operators.sessions import (
    compute_session_changes,
    build_partial_sessions,
)
from sievehouse.plans.chat_messages import (
    AGENT,
    CUSTOMER,
    is_from_speaker,
    parse_messages,
)
from sievehouse.runtime.actions import persisted, run_concurrently
from sievehouse.sinks.batch_table import BatchTable
from sievehouse.sinks.keyed_table import BUCKET_BYTES, KeyedTable
from sievehouse.streaming.first_arrivals import deduplicate_stream
from sievehouse.streaming.runner import (
    LIVE,
    Schedule,
    run_batches,
    run_synchronized_streams,
)

_MESSAGE_SCHEMA = (
    "sent_at timestamp_ntz, id bigint, chattext string, agentcustind string"
)
_QUARANTINE_SCHEMA = "partition_no bigint, offset_no bigint, sent_at timestamp_ntz, payload string, fault string"
_HOUR_SCHEMA = "hour_start timestamp_ntz, n_customer bigint, n_agent bigint, n_other bigint, n_malformed bigint, n_users bigint"
_SESSION_SCHEMA = "id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, n_messages bigint, n_customer bigint, n_agent bigint"


def drop_retries(
    records: DataFrame, output: str, schedule: Schedule = LIVE
) -> DataFrame:
    """Deduplicate well-formed messages, append them to ``messages`` and return that table.

    A retry has the same timestamp and payload as an earlier record but a different offset. The streaming state
    stores only a SHA-256 digest of those two fields per message.
    """
    table = BatchTable(records.sparkSession, f"{output}/messages", _MESSAGE_SCHEMA)
    sent_at_str = F.coalesce(epoch_micros(F.col("sent_at")).cast("string"), F.lit(""))
    digest = F.unhex(F.sha2(F.concat_ws(" ", sent_at_str, "payload"), 256)).alias(
        "digest"
    )
    messages = (
        parse_messages(records)
        .filter("well_formed")
        .select(digest, *table.schema.names)
    )

    def write_batch(batch: DataFrame, new_digests: DataFrame, batch_id: int) -> None:
        table.append(
            batch.dropDuplicates(["digest"]).join(new_digests, "digest", "left_semi"),
            batch_id,
        )

    run_synchronized_streams(
        [messages, deduplicate_stream(messages.select("digest"))],
        write_batch,
        output,
        schedule,
    )
    return table.read().drop("batch_id")


def monitor_feed(
    records: DataFrame, output: str, schedule: Schedule = LIVE
) -> DataFrame:
    """Maintain hourly record counts by type and exact distinct user counts in ``hours``, and return that table.

    Malformed records are also appended to ``quarantine``.
    """
    spark = records.sparkSession
    hourly_stats = KeyedTable(spark, f"{output}/hours", _HOUR_SCHEMA, ["hour_start"])
    quarantine = BatchTable(spark, f"{output}/quarantine", _QUARANTINE_SCHEMA)
    well_formed = F.col("well_formed")
    messages = parse_messages(records).withColumns(
        {
            "hour_start": hour_start(F.col("sent_at")),
            "payload": F.when(~well_formed, F.col("payload")),
        }
    )

    def write_batch(batch: DataFrame, new_users: DataFrame, batch_id: int) -> None:
        type_counts = batch.groupBy("hour_start").agg(
            F.count_if(is_from_speaker(CUSTOMER)).alias("n_customer"),
            F.count_if(is_from_speaker(AGENT)).alias("n_agent"),
            F.count_if(
                well_formed & ~is_from_speaker(CUSTOMER) & ~is_from_speaker(AGENT)
            ).alias("n_other"),
            F.count_if(~well_formed).alias("n_malformed"),
        )
        user_counts = new_users.select("hour_start", F.lit(1).alias("n_users"))
        run_concurrently(
            spark,
            lambda: hourly_stats.add(
                type_counts.unionByName(user_counts, allowMissingColumns=True).fillna(
                    0
                ),
                batch_id,
            ),
            lambda: quarantine.append(batch.filter(~well_formed), batch_id),
        )

    users_by_hour = messages.filter(F.col("id").isNotNull()).select("hour_start", "id")
    run_synchronized_streams(
        [messages.drop("chattext"), deduplicate_stream(users_by_hour)],
        write_batch,
        output,
        schedule,
    )
    return hourly_stats.read()


def track_sessions(
    records: DataFrame, output: str, schedule: Schedule = LIVE, gap_seconds: int = 1800
) -> DataFrame:
    """Incrementally sessionize each user's messages into ``sessions``, and return that table.

    A late message may extend a session or merge two sessions. Each batch reads only its own users' buckets,
    filtered to sessions that end late enough to merge with one of its messages.
    """
    spark = records.sparkSession
    keys = ["id", "started_at"]
    sessions = KeyedTable(
        spark, f"{output}/sessions", _SESSION_SCHEMA, keys, bucket_bytes=BUCKET_BYTES
    )
    count_aggs = (
        F.count("*").alias("n_messages"),
        F.count_if(is_from_speaker(CUSTOMER)).alias("n_customer"),
        F.count_if(is_from_speaker(AGENT)).alias("n_agent"),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        messages = parse_messages(batch).filter(
            "id IS NOT NULL AND sent_at IS NOT NULL"
        )
        with persisted(
            build_partial_sessions(messages, "id", "sent_at", gap_seconds, *count_aggs)
        ) as partial_sessions:
            cutoff = F.min("started_at") - F.make_dt_interval(secs=F.lit(gap_seconds))
            earliest_end = partial_sessions.select(cutoff.cast("string")).first()[0]
            if earliest_end is not None:
                is_candidate = F.col("ended_at") >= F.lit(earliest_end).cast(
                    "timestamp_ntz"
                )
                existing = sessions.read(
                    before=batch_id,
                    matching=partial_sessions.select("id"),
                    where=is_candidate,
                )
                sessions.upsert(
                    compute_session_changes(
                        existing, partial_sessions, "id", gap_seconds
                    ),
                    batch_id,
                )

    run_batches(records, write_batch, output, schedule)
    return sessions.read()
