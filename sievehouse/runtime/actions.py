"""Helpers for Spark actions: concurrent execution, scoped caching, bounded collects and write metrics."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that straggler tasks don't leave the cluster idle.

    Results are returned in submission order. An exception is raised only after all actions have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block. Lost cache blocks are recomputed from lineage."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def collect_values_if_small(df: DataFrame, limit: int) -> list | None:
    """Collect the values of a single-column DataFrame, or return None if it has more than ``limit`` rows."""
    values = [value for (value,) in df.take(limit + 1)]
    return values if len(values) <= limit else None


class WriteMetrics:
    """Collects sums and conditional counts while ``self.rows`` is written, without an extra pass over the data.

    Don't shuffle ``self.rows`` before the write: retried tasks are counted exactly once only in a job's final stage.
    """

    def __init__(self, df: DataFrame, **metrics: Column):
        self._observation = Observation()
        sum_exprs = (
            F.coalesce(F.sum(expr.cast("bigint")), F.lit(0)).alias(name)
            for name, expr in metrics.items()
        )
        self.rows = df.observe(self._observation, *sum_exprs)

    def totals(self) -> dict[str, int]:
        """Return the totals by metric name, blocking until the first action on ``self.rows`` completes."""
        return self._observation.get
