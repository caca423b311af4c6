"""Queries on the customer and state master data."""

from pyspark.sql import DataFrame, SparkSession

from sievehouse.jobs.customer_merge import merge_customers
from sievehouse.jobs.master import (
    load_and_upsert_customers,
    split_by_field_count,
    split_by_populated_fields,
)
from sievehouse.plans import master
from sievehouse.plans.coverage import summarize_coverage
from sievehouse.runtime.scratch import new_scratch_path
from sievehouse.sources.tables import read_table, get_table_path


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cust_state_lines")


def _load_current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return master.get_current_customers(
        master.customers(master.split_by_filled_fields(_lines(spark, data_dir)))
    )


def cust_state_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each master line as a customer, a state or neither, based on which fields are populated."""
    return split_by_populated_fields(
        _lines(spark, data_dir), new_scratch_path(spark, "master")
    )


def cust_state_arity_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each master line by field count and flag whether the populated-fields rule gives the same result."""
    return split_by_field_count(
        _lines(spark, data_dir), new_scratch_path(spark, "master")
    )


def customer_master_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the initial master file, upsert all corrections and return the customer table."""
    return load_and_upsert_customers(
        _lines(spark, data_dir), new_scratch_path(spark, "customers")
    )


def customer_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of customer numbers that likely refer to the same person."""
    return master.find_likely_duplicate_customers(
        _load_current_customers(spark, data_dir)
    )


def customer_coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's archived coverage, including customers with no coverage."""
    return summarize_coverage(
        _load_current_customers(spark, data_dir),
        read_table(spark, data_dir, "insurance_archive"),
    )


def customer_correction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level change history per customer and correction file."""
    return master.build_correction_history(
        master.customers(master.split_by_filled_fields(_lines(spark, data_dir)))
    )


def customer_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate customers and return each ID's surviving record with archive row counts before and after."""
    archive = read_table(spark, data_dir, "insurance_archive")
    return merge_customers(
        spark,
        get_table_path(data_dir, "cust_state_lines"),
        archive,
        new_scratch_path(spark, "merged"),
    )
