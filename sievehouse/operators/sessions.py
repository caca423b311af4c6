"""Sessionize events by key, starting a new session when the inactivity gap is exceeded.

A *partial session* aggregates events known to belong to one session. It has the key, ``started_at``,
``ended_at`` and additive counters. A full session has the same schema and is itself a valid partial session, so
stored sessions can be merged with arbitrarily late-arriving events.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sievehouse.functions.times import MICROS_PER_SECOND, epoch_micros
from sievehouse.operators.running import block_index


def build_partial_sessions(
    events: DataFrame, key: str, time_column: str, gap_seconds: int, *counters: Column
) -> DataFrame:
    """Aggregate events into one partial session per key and tumbling window of ``gap_seconds``.

    The number of partial sessions per key is bounded by the time range, so even a hot key fits in one task.
    """
    time_bucket = block_index(
        epoch_micros(F.col(time_column)), gap_seconds * MICROS_PER_SECOND
    ).alias("slot")
    bounds = F.min(time_column).alias("started_at"), F.max(time_column).alias(
        "ended_at"
    )
    return events.groupBy(key, time_bucket).agg(*bounds, *counters).drop("slot")


def compute_session_changes(
    existing: DataFrame, partials: DataFrame, key: str, gap_seconds: int
) -> DataFrame:
    """Return the upserts and deletes that merge new partial sessions into the ``existing`` sessions.

    Sessions are keyed by ``key`` and ``started_at``. ``deleted`` is false for new and updated sessions, and
    true for existing sessions merged into one that starts earlier. Unchanged sessions are omitted.
    """
    counters = [
        name for name in partials.columns if name not in (key, "started_at", "ended_at")
    ]
    combined = partials.withColumn("is_new", F.lit(True)).unionByName(
        existing.withColumn("is_new", F.lit(False))
    )

    key_window = Window.partitionBy(key).orderBy("started_at", "is_new")
    previous_end = F.max("ended_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = epoch_micros(F.col("started_at")) - epoch_micros(previous_end)
    is_start = F.coalesce(idle_micros > gap_seconds * MICROS_PER_SECOND, F.lit(True))
    numbered = combined.withColumn("opens", is_start).withColumn(
        "session_no", F.count_if("opens").over(key_window)
    )

    session_window = Window.partitionBy(key, "session_no")
    merged = numbered.withColumns(
        {
            "changed": F.bool_or("is_new").over(session_window),
            "ended_at": F.max("ended_at").over(session_window),
            **{name: F.sum(name).over(session_window) for name in counters},
        }
    )
    changes = merged.filter("changed AND (opens OR NOT is_new)")
    return changes.select(*partials.columns, (~F.col("opens")).alias("deleted"))
