"""Tests for schema migration and table profiling."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.types import IntegralType, StructType

from sievehouse.errors import SchemaMismatchError
from sievehouse.operators.columns import sanitize_text_columns, select_by_type
from sievehouse.operators.migration import (
    SchemaMigration,
    conform_to_schema,
    with_load_timestamp,
)
from sievehouse.operators.profiling import get_partition_sizes, profile_columns
from sievehouse.queries.archive import archive_partition_balance
from sievehouse.sources.tables import read_table
from tests.builders import create_df
from tests.comparison import assert_rows


@pytest.fixture
def parts(spark):
    return create_df(
        spark,
        [("Nut 1", 9, 23), ("", 10, None), (None, 10, 3)],
        "Name string, MAKER int, batch bigint",
    )


def test_migration_matches_column_names_case_insensitively(parts):
    migration = SchemaMigration(
        {"name": "label"},
        {"code": ("maker", "batch")},
        ("maker", "BATCH"),
        key_separator="/",
    )
    migrated_df = migration.apply(parts)
    assert migrated_df.columns == ["label", "code"]
    assert_rows(migrated_df, [("Nut 1", "9/23"), ("", None), (None, "10/3")])


def test_migration_raises_on_missing_column(parts):
    with pytest.raises(SchemaMismatchError, match="colour"):
        SchemaMigration(renames={"colour": "shade"}).apply(parts)


def test_conform_to_schema_resolves_columns_by_name(parts):
    conformed_df = conform_to_schema(
        parts, StructType.fromDDL("maker string, name string")
    )
    assert conformed_df.dtypes == [("maker", "string"), ("name", "string")]
    assert_rows(conformed_df, [("9", "Nut 1"), ("10", ""), ("10", None)])


def test_default_load_timestamp_is_stable_across_actions(parts):
    timestamped_df = with_load_timestamp(parts)
    assert timestamped_df.first().systs == timestamped_df.first().systs


def test_timezone_aware_load_timestamp_is_converted_to_utc(parts):
    timestamped_df = with_load_timestamp(
        parts, datetime(2019, 11, 5, 1, tzinfo=timezone(timedelta(hours=2)))
    )
    assert timestamped_df.select("sysdt", "systs").first() == (
        date(2019, 11, 4),
        datetime(2019, 11, 4, 23),
    )


def test_columns_are_selected_by_type(parts):
    assert select_by_type(parts, IntegralType).columns == ["MAKER", "batch"]
    assert_rows(sanitize_text_columns(parts), [("Nut",), ("",), (None,)])


def test_profile_computes_min_and_max_in_native_column_type(parts):
    expected = [
        (1, "Name", "string", 3, 1, 1, 2, "", "Nut 1", 5, 5),
        (2, "MAKER", "int", 3, 0, 0, 2, "9", "10", 2, 5),
        (3, "batch", "bigint", 3, 1, 0, 2, "3", "23", 2, 3),
    ]
    assert_rows(profile_columns(parts), expected)


def test_predicted_partition_balance_matches_actual_repartition(spark, data_dir):
    archive_df = read_table(spark, data_dir, "insurance_archive")
    mean_size = archive_df.count() / 8
    expected = [
        (key, partition_no, n_rows, n_rows / mean_size)
        for key in ("issuerid", "businessdate", "statecode", "custnum")
        for partition_no, n_rows in get_partition_sizes(
            archive_df.repartition(8, key)
        ).collect()
    ]
    assert_rows(archive_partition_balance(spark, data_dir), expected)
