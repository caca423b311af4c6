"""Queries for the curation job stages, enrichment audits and age KPIs."""

from pyspark.sql import DataFrame, SparkSession

from sievehouse.jobs.curate import run_curate, run_enrich, run_kpis
from sievehouse.jobs.deidentify import run_deidentify
from sievehouse.plans import enrichment, kpis
from sievehouse.queries.defaults import (
    LOAD_TIME,
    get_database_table,
    create_scratch_publication,
)
from sievehouse.runtime.scratch import new_scratch_path
from sievehouse.sources.tables import read_table, get_table_path

_INPUT_TABLES = ("insurance_lines", "cust_state_lines")


def _load_star_schema(spark: SparkSession, data_dir: str) -> enrichment.StarSchema:
    return enrichment.StarSchema(
        *(read_table(spark, data_dir, name) for name in _INPUT_TABLES), LOAD_TIME
    )


def _get_input_paths(data_dir: str) -> list[str]:
    return [get_table_path(data_dir, name) for name in _INPUT_TABLES]


def insurance_curate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish curated records to two directories and two tables, and return the managed table's rows."""
    input_path = get_table_path(data_dir, "insurance_lines")
    return run_curate(
        spark, input_path, create_scratch_publication(spark), LOAD_TIME
    ).outputs["managed"]


def insurance_enrich_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join complete records to their customers and states, and return the written output."""
    return run_enrich(
        spark,
        *_get_input_paths(data_dir),
        new_scratch_path(spark, "transformed"),
        load_time=LOAD_TIME
    )


def insurance_kpi_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full curation job and return the age KPIs it appends to the session's database."""
    kpi_table = get_database_table(spark, "insurance_kpis")
    return run_kpis(
        spark,
        *_get_input_paths(data_dir),
        create_scratch_publication(spark),
        kpi_table,
        load_time=LOAD_TIME
    )


def insurance_enrich_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all curated and derived columns, enriched with the state name and the customer's age and profession."""
    return enrichment.build_wide_facts(_load_star_schema(spark, data_dir))


def enrich_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find state and customer keys with no master record and count the records that enrichment drops for each."""
    return enrichment.find_orphan_keys(_load_star_schema(spark, data_dir))


def enrich_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate master keys and count the extra rows each adds through join fan-out."""
    return enrichment.find_duplicate_master_keys(_load_star_schema(spark, data_dir))


def enrich_row_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile enrichment's input, dropped, fan-out and output row counts per business date."""
    return enrichment.reconcile_enrichment(_load_star_schema(spark, data_dir))


def kpi_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age KPIs, numbered within each protocol by descending count."""
    return kpis.with_protocol_seqno(kpis.age_kpis(_load_star_schema(spark, data_dir)))


def kpi_second_highest_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the professions with the second-highest average age per state and protocol."""
    return kpis.find_nth_oldest_professions(
        kpis.age_kpis(_load_star_schema(spark, data_dir)), 2
    )


def kpi_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts, distinct customer counts and average age, with subtotals and a grand total."""
    return kpis.compute_age_subtotals(_load_star_schema(spark, data_dir))


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate age quantiles per state and protocol."""
    return kpis.estimate_age_quantiles(_load_star_schema(spark, data_dir))


def insurance_deidentify_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-identify enriched rows for sharing by dropping IDs and generalizing values to reach k-anonymity (k=5)."""
    return run_deidentify(
        spark, *_get_input_paths(data_dir), new_scratch_path(spark, "released")
    ).rows
