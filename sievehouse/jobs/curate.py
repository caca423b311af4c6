"""The three-stage curation job: publish curated records, enrich them, and load the KPIs into a database."""

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievehouse.functions.fields import is_blank
from sievehouse.functions.text import register_sanitize
from sievehouse.operators.typed_lines import parse_lines, get_typed_records
from sievehouse.plans.curation import curate, is_complete
from sievehouse.plans.enrichment import (
    CUSTOMER_COLUMNS,
    Dimensions,
    StarSchema,
    transform_curated_records,
    build_transformed_facts,
)
from sievehouse.plans.kpis import compute_age_kpis_from_enriched
from sievehouse.runtime.actions import WriteMetrics, run_concurrently
from sievehouse.schemas import INSURANCE_RECORD
from sievehouse.sinks.catalog import write_managed_table
from sievehouse.sinks.database import DatabaseTable
from sievehouse.sinks.files import write_parquet
from sievehouse.sinks.publication import Publication
from sievehouse.sources.text_files import read_lines

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CurateResult:
    """The published outputs, read back from storage, and row counts before and after dropping incomplete records."""

    outputs: dict[str, DataFrame]
    n_malformed: int
    n_typed: int
    n_complete: int


def run_curate(
    spark: SparkSession,
    inputs: str | Sequence[str],
    publisher: Publication,
    load_time: datetime | None = None,
) -> CurateResult:
    """Parse raw files or line tables against the schema, and publish the complete records in the curated layout.

    ``load_time`` defaults to the start of the run and is the same in all outputs.
    """
    curated, counts = _write_curated(
        read_lines(spark, inputs, numbered=False), publisher.managed_table, load_time
    )
    return CurateResult(publisher.copy_out(curated), **counts)


def _write_curated(
    lines: DataFrame, table: str, load_time: datetime | None
) -> tuple[DataFrame, dict[str, int]]:
    is_typed = F.col("reason").isNull()
    metrics = WriteMetrics(
        parse_lines(lines, INSURANCE_RECORD),
        n_malformed=~is_typed & ~is_blank(F.col("line_text")),
        n_typed=is_typed,
        n_complete=is_typed & is_complete(),
    )
    curated = write_managed_table(
        curate(get_typed_records(metrics.rows), load_time), table
    )
    log.info("Curated %s. Lines: %s.", curated.schema.simpleString(), metrics.totals())
    return curated, metrics.totals()


def run_enrich(
    spark: SparkSession,
    inputs: str | Sequence[str],
    master_inputs: str | Sequence[str],
    output: str,
    *,
    n_files: int | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Join the complete records to customers and states, overwrite ``output`` as Parquet and return the result.

    Also registers the temp views ``insurance_facts``, ``master_customers``, ``master_states`` and
    ``transformed_facts``, and the SQL function ``sanitize``.
    """
    lines, master_lines = (
        read_lines(spark, paths, numbered=False) for paths in (inputs, master_inputs)
    )
    star = StarSchema(lines, master_lines, load_time)
    transformed = write_parquet(build_transformed_facts(star), output, n_files=n_files)
    _register_sql_views(star, transformed)
    return transformed


def _register_sql_views(star: StarSchema, transformed: DataFrame) -> None:
    star.facts.createOrReplaceTempView("insurance_facts")
    star.customers.createOrReplaceTempView("master_customers")
    star.states.createOrReplaceTempView("master_states")
    transformed.createOrReplaceTempView("transformed_facts")
    register_sanitize(transformed.sparkSession)


def run_kpis(
    spark: SparkSession,
    inputs: str | Sequence[str],
    master_inputs: str | Sequence[str],
    publisher: Publication,
    database: DatabaseTable,
    *,
    n_files: int | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Run all three stages and return the KPI rows appended by this run, read back from the database.

    The input is read and parsed once: enriched rows are derived from the curated table and written to ``transformed``
    in the publisher's directory. The database is written last, so an earlier failure leaves it unchanged.
    Each KPI row's ``run_id`` is the run's start time in microseconds.
    """
    run_id = time.time_ns() // 1000
    load_time = load_time or datetime.now(timezone.utc)
    lines, master_lines = (
        read_lines(spark, paths, numbered=False) for paths in (inputs, master_inputs)
    )

    def read_master() -> tuple[StarSchema, Dimensions]:
        star = StarSchema(lines, master_lines, load_time)
        return star, star.dimensions(*CUSTOMER_COLUMNS)

    (curated, _), (star, dimensions) = run_concurrently(
        spark,
        lambda: _write_curated(lines, publisher.managed_table, load_time),
        read_master,
    )
    output_path = f"{publisher.folder}/transformed"
    transformed, _ = run_concurrently(
        spark,
        lambda: write_parquet(
            transform_curated_records(curated, dimensions), output_path, n_files=n_files
        ),
        lambda: publisher.copy_out(curated),
    )
    _register_sql_views(star, transformed)
    appended = database.append_run(compute_age_kpis_from_enriched(transformed), run_id)
    log.info("Appended run %d to %s.", run_id, database.name)
    return appended
