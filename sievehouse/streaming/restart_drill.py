"""Fault injection to verify that the word count job recovers from a crash, using real records and storage."""

from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from sievehouse.errors import ReconciliationError
from sievehouse.streaming.runner import BACKLOG
from sievehouse.streaming.word_counts import WordCountJob


class PlannedCrash(Exception):
    """Simulates a worst-case crash: after a batch is written but before it is committed to the checkpoint."""


def crash_and_restart(
    job: WordCountJob, records: DataFrame, stopwords: DataFrame, crash_batch_id: int = 1
) -> DataFrame:
    """Crash a new job in the given batch, restart it, run it to completion and return its progress by partition.

    Raises unless that batch alone is written twice and the served counts match the stored words.
    Only an empty stream passes without a crash.
    """
    written_ids = []

    def crash_once(batch_id: int) -> None:
        written_ids.append(batch_id)
        if batch_id == crash_batch_id and written_ids.count(batch_id) == 1:
            raise PlannedCrash

    schedule = replace(BACKLOG, after_batch=crash_once)
    try:
        job.run(records, stopwords, schedule)
    except StreamingQueryException as exc:
        if PlannedCrash.__name__ not in str(exc):
            raise
        job.run(records, stopwords, schedule)
    if job.n_consumed() and written_ids != [
        *range(crash_batch_id + 1),
        *range(crash_batch_id, written_ids[-1] + 1),
    ]:
        raise ReconciliationError(
            f"Expected batch {crash_batch_id}, and only it, twice, but got {written_ids}."
        )
    job.reconcile()
    return job.progress_by_partition()
