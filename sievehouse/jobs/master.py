"""Jobs that process the customer and state master files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievehouse.operators.joins import Lookup
from sievehouse.plans import master
from sievehouse.runtime.actions import run_concurrently
from sievehouse.runtime.scratch import materialize
from sievehouse.sinks.batch_table import BatchTable
from sievehouse.sinks.files import write_parquet
from sievehouse.sinks.keyed_table import KeyedTable

_CUSTOMER_LINE_SCHEMA = "fname string, lname string, age string, profession string, file_path string, line_no bigint"


def split_by_populated_fields(lines: DataFrame, output: str) -> DataFrame:
    """Write customers, states and unclassified lines partitioned by ``kind``, and return them read back from storage."""
    return _write_partitioned_by_kind(
        master.split_by_filled_fields(_with_raw_text(lines)), output
    )


def split_by_field_count(lines: DataFrame, output: str) -> DataFrame:
    """The same by number of fields. The folder ``kind=neither`` holds the rejects."""
    return _write_partitioned_by_kind(
        master.route_by_field_count(_with_raw_text(lines)), output
    )


def _with_raw_text(lines: DataFrame) -> DataFrame:
    return lines.withColumn("raw_text", F.col("line_text"))


def _write_partitioned_by_kind(records: DataFrame, output: str) -> DataFrame:
    unclassified_text = F.when(F.col("kind") == master.NEITHER, F.col("raw_text"))
    written = write_parquet(
        records.withColumn("raw_text", unclassified_text), output, partition_by=["kind"]
    )
    return written.drop("raw_text")


class CustomerMaster:
    """Maintains one current row per customer under ``path``, plus a quarantine and a log of applied files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        schema = f"custnum bigint, {_CUSTOMER_LINE_SCHEMA}, n_lines bigint"
        self.customers = KeyedTable(spark, f"{path}/customers", schema, ["custnum"])
        self.quarantine = BatchTable(
            spark, f"{path}/quarantine", f"custid string, {_CUSTOMER_LINE_SCHEMA}"
        )
        self.applied_files = BatchTable(
            spark, f"{path}/applied_files", "file_path string"
        )

    def apply(self, lines: DataFrame) -> None:
        """Upsert customers from complete master files. Idempotent and independent of file arrival order.

        The upsert runs last and commits the batch: after a failure, the next call reuses the same
        batch ID and overwrites any partial output.
        """
        batch_id = self.customers.last_batch_id() + 1
        if batch_id > 0:
            applied_files = Lookup(
                self.applied_files.read(before=batch_id), ["file_path"]
            )
            lines = applied_files.join_to(lines, ["line_no"], "left_anti")
        incoming = materialize(master.customers(master.split_by_filled_fields(lines)))
        run_concurrently(
            self.spark,
            lambda: self.applied_files.append(
                incoming.select("file_path").distinct(), batch_id
            ),
            lambda: self.quarantine.append(
                incoming.filter(F.col("custnum").isNull()), batch_id
            ),
        )
        existing = self.customers.read(matching=incoming.select("custnum").distinct())
        self.customers.upsert(
            master.get_current_customers(incoming, existing), batch_id
        )


def load_and_upsert_customers(lines: DataFrame, path: str) -> DataFrame:
    """Load the first master file, upsert all later ones as corrections, and return the customer table."""
    customer_master = CustomerMaster(lines.sparkSession, path)
    is_first_file = F.col("file_path") == lines.select(F.min("file_path")).first()[0]
    customer_master.apply(lines.filter(is_first_file))
    customer_master.apply(lines.filter(~is_first_file))
    return customer_master.customers.read()
