"""Jobs for the archive of typed but uncleansed records loaded by the legacy system."""

import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievehouse.errors import ReconciliationError
from sievehouse.functions.checksums import quick_checksum
from sievehouse.functions.text import register_sanitize
from sievehouse.operators.columns import with_missing_columns
from sievehouse.operators.migration import SchemaMigration, with_load_timestamp
from sievehouse.operators.profiling import profile_columns
from sievehouse.plans.curation import (
    REQUIRED_FIELDS,
    CURATED_MIGRATION,
    derive_facts,
    is_complete,
)
from sievehouse.runtime.actions import WriteMetrics, run_concurrently
from sievehouse.schemas import CURATED_RECORD
from sievehouse.sinks.catalog import create_table_if_absent, overwrite_table
from sievehouse.sinks.files import write_parquet
from sievehouse.sinks.publication import Publication

log = logging.getLogger(__name__)


def migrate_archive(
    archive: DataFrame,
    table: str,
    migration: SchemaMigration = CURATED_MIGRATION,
    load_time: datetime | None = None,
) -> DataFrame:
    """Overwrite ``table`` with all archive rows, including incomplete ones, and return the written table.

    A missing table is created with the curated schema. Nothing is written if a target column has no source.
    """
    spark = archive.sparkSession
    create_table_if_absent(spark, table, CURATED_RECORD)
    migrated = overwrite_table(
        with_load_timestamp(migration.apply(archive), load_time), table
    )
    n_source, n_target = run_concurrently(spark, archive.count, migrated.count)
    if n_source != n_target:
        raise ReconciliationError(
            f"The archive has {n_source} rows but {table} has {n_target}."
        )
    log.info("Migrated %d rows to %s.", n_target, table)
    return migrated


def quarantine_incomplete(records: DataFrame, output: str) -> DataFrame:
    """Write the folders ``status=complete`` and ``status=quarantined`` in one pass, and return the latter."""
    status = F.when(is_complete(), "complete").otherwise("quarantined")
    flagged = with_missing_columns(records, REQUIRED_FIELDS).withColumn(
        "status", status
    )
    metrics = WriteMetrics(flagged, n_before=F.lit(1), n_after=is_complete())
    written = write_parquet(metrics.rows, output, partition_by=["status"])
    log.info(
        "Rows before and after dropping the incomplete ones: %s.", metrics.totals()
    )
    return written.filter(F.col("status") == "quarantined").drop("status")


def register_derived_view(
    records: DataFrame, view_name: str, load_time: datetime | None = None
) -> DataFrame:
    """Register the ``sanitize`` SQL function and a temp view of the derived facts, and return the view."""
    register_sanitize(records.sparkSession)
    derive_facts(records, load_time).createOrReplaceTempView(view_name)
    return records.sparkSession.table(view_name)


def export_to_all_targets(df: DataFrame, publisher: Publication) -> DataFrame:
    """Publish ``df``, write a Parquet copy, verify all five targets and return a column profile of each."""
    published, parquet_df = run_concurrently(
        df.sparkSession,
        lambda: publisher.replace_with(df),
        lambda: write_parquet(df, f"{publisher.folder}/parquet"),
    )
    targets = {**published, "parquet": parquet_df}
    verify_copies(df, targets)
    columns = ["column_name", "n_rows", "n_null", "n_distinct", "total_length"]
    profiles = [
        profile_columns(copy).select(F.lit(name).alias("target"), *columns)
        for name, copy in targets.items()
    ]
    return reduce(DataFrame.unionByName, profiles)


def verify_copies(source_df: DataFrame, copies: dict[str, DataFrame]) -> None:
    """Raise unless every copy matches the source, including duplicates. Uses checksums to avoid shuffling rows."""
    checksum = quick_checksum(*map(F.col, source_df.columns))
    dfs = [source_df, *copies.values()]
    expected, *copy_checksums = run_concurrently(
        source_df.sparkSession, *(df.select(checksum).first for df in dfs)
    )
    if mismatched := [
        name for name, actual in zip(copies, copy_checksums) if actual != expected
    ]:
        raise ReconciliationError(
            f"The rows of {', '.join(mismatched)} differ from the source's."
        )
