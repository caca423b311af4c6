"""Helpers to start, trigger and stop streaming jobs.

Each job stores its checkpoint in ``OUTPUT/progress``, next to its tables, so they are retained or deleted
together. Spark may replay a batch, so every job keys its writes by batch ID to make them idempotent.
"""

import json
import logging
import math
import time
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sievehouse.runtime.actions import persisted
from sievehouse.runtime.scratch import short_lived_tables
from sievehouse.runtime.session import runs_on_one_machine, temporary_settings

# Keep state on disk rather than on the heap, and checkpoint only the entries that each batch changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would cost an extra read for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_POLL_SECONDS = 0.1

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Schedule:
    """Trigger and stop conditions for a streaming job.

    ``batch_seconds`` is the trigger interval; None processes the input available at startup and then stops.
    The job stops after ``limit_seconds``, if given, or once there is no new input if ``stop_when_idle`` is set.
    ``after_batch`` is called with the batch ID after a batch is written but before it is committed.
    """

    batch_seconds: float | None = 2
    limit_seconds: float | None = 300
    stop_when_idle: bool = False
    after_batch: Callable[[int], None] | None = None


LIVE = Schedule()
BACKLOG = Schedule(batch_seconds=None, limit_seconds=None)


def get_checkpoint_path(output: str) -> str:
    return f"{output}/progress"


def configure_for_frequent_restarts(
    spark: SparkSession, *, single_batch: bool
) -> AbstractContextManager[None]:
    """Return a context manager that tunes the state store for frequent restarts, keeping explicit session settings.

    A new run can't reuse the state loaded by the previous one, so state is checkpointed as snapshots rather than
    changelogs that must be replayed. With ``single_batch``, the state is also unloaded on commit.
    """
    settings = {
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
        "spark.sql.streaming.stateStore.unloadOnCommit": str(single_batch).lower(),
    }
    defaults = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    return temporary_settings(spark, defaults)


def run_writer(
    spark: SparkSession, writer: DataStreamWriter, output: str, schedule: Schedule
) -> None:
    """Start a streaming query from its checkpoint and block until the schedule ends, logging each batch."""
    if schedule.batch_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{int(schedule.batch_seconds * 1000)} milliseconds"
        )
    with temporary_settings(spark, _get_state_store_defaults(spark)):
        query = writer.option("checkpointLocation", get_checkpoint_path(output)).start()
    reporter = _ProgressReporter(query)
    try:
        timed_out = _await_termination(query, schedule, reporter.log_new_batches)
    finally:
        query.stop()
        reporter.log_new_batches()
    if timed_out:
        reporter.log_time_limit()


def run_batches(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output: str,
    schedule: Schedule,
) -> None:
    """Call ``write_batch(batch, batch_id)`` for each batch. For aggregations, a batch holds the updated groups."""

    def write_and_notify(batch: DataFrame, batch_id: int) -> None:
        with short_lived_tables(batch.sparkSession):
            write_batch(batch, batch_id)
        if schedule.after_batch is not None:
            schedule.after_batch(batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(write_and_notify)
    run_writer(stream.sparkSession, writer, output, schedule)


def run_synchronized_streams(
    streams: Sequence[DataFrame],
    write_batch: Callable[..., None],
    output: str,
    schedule: Schedule,
) -> None:
    """Run several streams as a single query, so their outputs always reflect the same source offsets.

    ``write_batch`` is called with one DataFrame per stream and the batch ID; empty batches are skipped. The batch
    is cached, so the DataFrames can be reused without recomputation.
    """
    names = [f"stream_{i}" for i in range(len(streams))]
    tagged = [
        stream.select(F.struct("*").alias(name)) for name, stream in zip(names, streams)
    ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tagged
    )

    def split_and_write(batch: DataFrame, batch_id: int) -> None:
        with persisted(batch):
            if batch.count():
                write_batch(
                    *(
                        batch.filter(F.col(name).isNotNull()).select(f"{name}.*")
                        for name in names
                    ),
                    batch_id,
                )

    run_batches(combined, split_and_write, output, schedule)


def _get_state_store_defaults(spark: SparkSession) -> dict[str, str]:
    """Return defaults for the state store settings that the session has not set."""
    settings = dict(_STATE_SETTINGS)
    if runs_on_one_machine(spark):
        # Every batch commits one state store per partition, and a single machine can't commit 200 in time.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


class _ProgressReporter:
    """Logs batch progress from Spark's built-in query metrics, without triggering an action."""

    def __init__(self, query: StreamingQuery):
        self._query = query
        self._last_logged = -1
        self._last_look = None

    def log_new_batches(self) -> None:
        progress = self._query.lastProgress if log.isEnabledFor(logging.INFO) else None
        if progress is None or progress.timestamp == self._last_look:
            return
        self._last_look = progress.timestamp
        for batch in self._query.recentProgress:
            if batch.batchId > self._last_logged and "addBatch" in batch.durationMs:
                # Input rows are counted twice if the job reads its source twice.
                log.info(
                    "Batch %d read %d rows in %d ms.",
                    batch.batchId,
                    batch.numInputRows,
                    batch.batchDuration,
                )
                self._last_logged = batch.batchId

    def log_time_limit(self) -> None:
        progress = self._query.lastProgress
        lag = get_offset_lag(json.loads(progress.json)["sources"]) if progress else None
        log.warning(
            "Stopped at the time limit%s.",
            "" if lag is None else f" with {lag} records left to read",
        )


def get_offset_lag(sources: Sequence[dict]) -> int | None:
    """Return the total offset lag of the topics in a progress report's ``sources``, or None if there are no topics."""
    lags = [
        latest_offset - source["endOffset"].get(topic, {}).get(partition, 0)
        for source in sources
        if isinstance(source.get("latestOffset"), dict)
        for topic, partitions in source["latestOffset"].items()
        if isinstance(partitions, dict)
        for partition, latest_offset in partitions.items()
    ]
    return sum(lags) if lags else None


def _await_termination(
    query: StreamingQuery, schedule: Schedule, on_poll: Callable[[], None]
) -> bool:
    """Wait until the query terminates, goes idle (with ``stop_when_idle``) or times out. Return True on timeout.

    An in-flight batch is allowed to finish first.
    """
    deadline = time.monotonic() + (
        math.inf if schedule.limit_seconds is None else schedule.limit_seconds
    )
    while time.monotonic() < deadline:
        if query.awaitTermination(_POLL_SECONDS) or (
            schedule.stop_when_idle and _is_idle(query)
        ):
            return False
        on_poll()
    last_batch_id = _get_last_batch_id(query)
    while (
        query.status["isTriggerActive"] and _get_last_batch_id(query) == last_batch_id
    ):
        if query.awaitTermination(_POLL_SECONDS):
            return False
    return True


def _get_last_batch_id(query: StreamingQuery) -> int | None:
    progress = query.lastProgress
    return None if progress is None else progress.batchId


def _is_idle(query: StreamingQuery) -> bool:
    has_started = _get_last_batch_id(query) is not None
    status = query.status
    return (
        has_started and not status["isTriggerActive"] and not status["isDataAvailable"]
    )
