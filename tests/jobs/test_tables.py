"""Tests for the jobs that maintain the customer, coverage and archive tables. All customer data is synthetic."""

import pytest
from pyspark.sql import functions as F

from sievehouse.errors import ReconciliationError, SchemaMismatchError
from sievehouse.jobs.archive import (
    migrate_archive,
    quarantine_incomplete,
    verify_copies,
)
from sievehouse.jobs.coverage import CurrentCoverage
from sievehouse.jobs.master import CustomerMaster, split_by_populated_fields
from sievehouse.plans.coverage import is_mergeable
from sievehouse.plans.deliveries import parse_insurance_records
from sievehouse.queries import archive_sql, master_sql
from sievehouse.queries.defaults import LOAD_TIME
from sievehouse.runtime.scratch import create_scratch_database
from sievehouse.sources.tables import read_table
from tests.builders import create_lines_df, list_subfolders
from tests.comparison import assert_matches_sql, assert_rows
from tests.jobs.conftest import THIRD_DAY_LINE


@pytest.fixture
def archive(spark, awkward_dir):
    return read_table(spark, awkward_dir, "insurance_archive")


def test_master_load_is_order_independent_and_idempotent(spark, awkward_dir, output):
    lines = read_table(spark, awkward_dir, "cust_state_lines")
    master = CustomerMaster(spark, str(output))
    for names in ("é", "B", "é", "Ba"):
        master.apply(
            lines.filter(
                F.col("file_path").isin([f"/master/{name}.csv" for name in names])
            )
        )
    assert_matches_sql(
        master.customers.read(), master_sql.CURRENT_CUSTOMERS, awkward_dir
    )


def test_customer_with_non_integer_id_is_quarantined_once(spark, output):
    master = CustomerMaster(spark, str(output))
    for _ in range(2):
        master.apply(
            create_lines_df(spark, {"f": ["x7,Di,Day,30,Pilot", "7,Ed,Elm,31,Cook"]})
        )
    assert_rows(master.quarantine.read().select("custid", "line_no"), [("x7", 1)])


def test_unclassified_master_lines_preserve_raw_text(spark, output):
    split_by_populated_fields(
        create_lines_df(
            spark, {"f": ["7,Ed,Elm,31,Cook", "AA,Alpha", "8,Flo,,32,Cook"]}
        ),
        str(output),
    )
    assert list_subfolders(output) == ["kind=customer", "kind=neither", "kind=state"]
    assert_rows(
        spark.read.parquet(f"{output}/kind=neither").select("raw_text"),
        [("8,Flo,,32,Cook",)],
    )


def test_coverage_merge_is_idempotent(spark, awkward_dir, archive, output):
    coverage = CurrentCoverage(spark, str(output))
    coverage.build_from(archive)
    assert_rows(
        coverage.quarantine.read().drop("batch_id"),
        archive.filter(~is_mergeable()).collect(),
    )

    updates_df = parse_insurance_records(
        read_table(spark, awkward_dir, "insurance_lines")
    )
    first_merge_rows = coverage.merge(updates_df).drop("outcome").collect()
    assert_rows(coverage.merge(updates_df).drop("outcome"), first_merge_rows)


def test_small_merge_writes_only_upserted_keys(spark, archive, output):
    coverage = CurrentCoverage(spark, str(output))
    coverage.build_from(archive)
    (snapshot_dir,) = list_subfolders(output / "current")
    merged = coverage.merge(
        parse_insurance_records(create_lines_df(spark, {"f": [f"987{THIRD_DAY_LINE}"]}))
    )
    (changes_dir,) = set(list_subfolders(output / "current")) - {snapshot_dir}
    assert spark.read.parquet(f"{output}/current/{changes_dir}").count() == 1
    assert_rows(
        merged.filter("outcome != 'kept'").select("issuerid", "outcome"),
        [(98733, "inserted")],
    )


def test_migration_ignores_column_order_and_case_and_overwrites_rows(
    spark, awkward_dir, archive
):
    table = f"{create_scratch_database(spark)}.curated"
    migrate_archive(archive, table)
    reordered_df = archive.select(
        *(F.col(name).alias(name.upper()) for name in reversed(archive.columns))
    )
    migrate_archive(reordered_df, table, load_time=LOAD_TIME)
    with pytest.raises(SchemaMismatchError, match="networkurl"):
        migrate_archive(archive.drop("networkurl"), table)
    assert_matches_sql(spark.table(table), archive_sql.MIGRATED_RECORDS, awkward_dir)


def test_quarantine_split_preserves_all_archive_rows(spark, archive, output):
    quarantine_incomplete(archive, str(output))
    assert list_subfolders(output) == ["status=complete", "status=quarantined"]
    assert_rows(
        spark.read.parquet(str(output)).select(*archive.columns), archive.collect()
    )


def test_verify_copies_detects_changed_values_and_dropped_duplicates(archive):
    copies = {
        "true": archive.repartition(3),
        "nulled": archive.replace("", None),
        "thinned": archive.distinct(),
    }
    with pytest.raises(ReconciliationError, match="of nulled, thinned differ"):
        verify_copies(archive, copies)
