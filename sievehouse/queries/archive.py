"""Queries that profile, migrate, export and analyze the archive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sievehouse.jobs.archive import (
    export_to_all_targets,
    migrate_archive,
    register_derived_view,
    quarantine_incomplete,
)
from sievehouse.jobs.coverage import CurrentCoverage
from sievehouse.jobs.predict import train_coverage_model
from sievehouse.jobs.warehouse import Warehouse
from sievehouse.operators.columns import sanitize_text_columns
from sievehouse.operators.drift import compute_column_drift
from sievehouse.operators.profiling import (
    find_most_frequent_values,
    simulate_partition_sizes,
    profile_columns,
)
from sievehouse.plans import issuers, networks
from sievehouse.plans.coverage import estimate_customers_per_state
from sievehouse.plans.deliveries import parse_insurance_records
from sievehouse.queries.defaults import LOAD_TIME, create_scratch_publication
from sievehouse.runtime.scratch import create_scratch_database, new_scratch_path
from sievehouse.sources.tables import read_table, get_table_path

_JOIN_AND_SPLIT_KEYS = ("issuerid", "businessdate", "statecode", "custnum")


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "insurance_archive")


def archive_schema_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the full archive to a table with the curated schema."""
    return migrate_archive(
        _read_archive(spark, data_dir),
        f"{create_scratch_database(spark)}.curated",
        load_time=LOAD_TIME,
    )


def archive_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each archive column's type, null count, distinct count and value range."""
    return profile_columns(_read_archive(spark, data_dir)).drop("total_length")


def archive_null_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows that curation would drop as incomplete and return them with their missing columns."""
    return quarantine_incomplete(
        _read_archive(spark, data_dir), new_scratch_path(spark, "completeness")
    )


def archive_sanitize_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's text columns with special characters removed."""
    return sanitize_text_columns(_read_archive(spark, data_dir))


def archive_derived_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the ``archive_facts`` view: complete records with date parts, sanitized name and protocol."""
    return register_derived_view(
        _read_archive(spark, data_dir), "archive_facts", LOAD_TIME
    )


def archive_export_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive to five targets and return a column profile of each verified export."""
    return export_to_all_targets(
        _read_archive(spark, data_dir), create_scratch_publication(spark)
    )


def archive_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent values of each join and partition key."""
    return find_most_frequent_values(
        _read_archive(spark, data_dir), _JOIN_AND_SPLIT_KEYS, 20
    )


def archive_partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate how evenly each join and partition key would distribute the archive across eight partitions."""
    return simulate_partition_sizes(
        _read_archive(spark, data_dir), _JOIN_AND_SPLIT_KEYS, 8
    )


def insurance_archive_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current coverage from the archive, upsert the delivered records and return the result."""
    coverage = CurrentCoverage(spark, new_scratch_path(spark, "coverage"))
    coverage.build_from(_read_archive(spark, data_dir))
    return coverage.merge(
        parse_insurance_records(read_table(spark, data_dir, "insurance_lines"))
    )


def insurance_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated archive and delivery records into a star schema and return facts joined to dimensions."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    deliveries_path, master_path = (
        get_table_path(data_dir, name)
        for name in ("insurance_lines", "cust_state_lines")
    )
    warehouse.load(_read_archive(spark, data_dir), deliveries_path, master_path)
    return warehouse.records()


def insurance_feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-column distribution drift between the archive and the deliveries."""
    archive = _read_archive(spark, data_dir)
    feed = parse_insurance_records(read_table(spark, data_dir, "insurance_lines"))
    drift = compute_column_drift(archive, feed, archive.drop("businessdate").columns)
    return drift.withColumnsRenamed(
        {"old_null_share": "archive_null_share", "new_null_share": "feed_null_share"}
    )


def approx_customers_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer counts per state and year, per state and overall."""
    return estimate_customers_per_state(_read_archive(spark, data_dir))


def market_coverage_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on rows before March 2019 and predict market coverage for all rows outside the training set."""
    return train_coverage_model(
        _read_archive(spark, data_dir),
        date(2019, 3, 1),
        new_scratch_path(spark, "model"),
    ).rows


def composite_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct issuer pairs that produce the same composite key."""
    return issuers.find_composite_key_collisions(_read_archive(spark, data_dir))


def issuer_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster affiliated issuers into families."""
    return issuers.cluster_issuer_families(_read_archive(spark, data_dir))


def protocol_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of records with a secure URL per state and month."""
    return networks.compute_monthly_protocol_shares(_read_archive(spark, data_dir))


def top_networks_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five networks per state by distinct customer count."""
    return networks.find_largest_networks(_read_archive(spark, data_dir))


def network_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each issuer's spelling variants of a network name to the most frequent variant."""
    return networks.find_spelling_variants(_read_archive(spark, data_dir))


def network_url_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each network's URL history with validity periods."""
    return networks.build_url_history(_read_archive(spark, data_dir))


def network_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each issuer's misspelled and renamed networks into entities based on shared URLs."""
    return networks.cluster_by_shared_url(_read_archive(spark, data_dir))
