"""The current-coverage table: the latest record for each issuer, state and customer."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sievehouse.plans.coverage import (
    COVERAGE_KEY,
    is_mergeable,
    get_latest_coverage,
    merge_coverage,
)
from sievehouse.runtime.actions import run_concurrently
from sievehouse.runtime.scratch import materialize
from sievehouse.schemas import INSURANCE_RECORD
from sievehouse.sinks.batch_table import BatchTable
from sievehouse.sinks.keyed_table import KeyedTable


class CurrentCoverage:
    """Manages the ``current`` table under ``path``, plus a ``quarantine`` for records missing a key or date."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        schema = (
            StructType(list(INSURANCE_RECORD))
            .add("outcome", "string")
            .add("merge_no", "long")
        )
        self.current = KeyedTable(spark, f"{path}/current", schema, COVERAGE_KEY)
        self.quarantine = BatchTable(spark, f"{path}/quarantine", INSURANCE_RECORD)

    def build_from(self, archive: DataFrame) -> None:
        """Rebuild the table from the archive (full refresh)."""
        latest = get_latest_coverage(archive).withColumns(
            {"outcome": F.lit(None), "merge_no": F.lit(None)}
        )
        self._store(lambda: self.current.replace(latest), archive)

    def merge(self, updates: DataFrame) -> DataFrame:
        """Upsert typed records, which must include ``file_path`` and ``line_no``, and return the full table.

        Only the incoming keys are written. A record never overwrites a newer one, so the merge is idempotent
        except for ``outcome``.
        """
        merge_no = self.current.last_batch_id() + 1

        def upsert() -> None:
            incoming = materialize(get_latest_coverage(updates, "file_path", "line_no"))
            merged = merge_coverage(
                self.current.read(matching=incoming.select(*COVERAGE_KEY)), incoming
            )
            self.current.upsert(
                merged.withColumn("merge_no", F.lit(merge_no)), merge_no
            )

        self._store(upsert, updates)
        return self.read()

    def read(self) -> DataFrame:
        """Return the table with the ``outcome`` of the last merge, or 'kept' for keys that were not part of it."""
        in_last_merge = F.col("merge_no") == self.current.last_batch_id()
        outcome = F.when(in_last_merge, F.col("outcome")).otherwise("kept")
        return self.current.read().withColumn("outcome", outcome).drop("merge_no")

    def _store(self, write_table: Callable[[], None], source: DataFrame) -> None:
        batch_id = len(self.quarantine.batch_ids())
        run_concurrently(
            self.spark,
            write_table,
            lambda: self.quarantine.append(source.filter(~is_mergeable()), batch_id),
        )
