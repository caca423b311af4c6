"""Tests for loading and verifying the warehouse. All customer data is synthetic."""

import pytest
from pyspark.sql import functions as F

from sievehouse.errors import ReconciliationError
from sievehouse.jobs.warehouse import Warehouse
from sievehouse.plans.deliveries import parse_insurance_records
from sievehouse.queries import archive, archive_sql
from sievehouse.runtime.session import MAX_BROADCAST_SETTING, temporary_settings
from tests.builders import (
    create_lines_df,
    recorded_reads,
    recorded_shuffles,
    write_file,
)
from tests.comparison import assert_matches_sql, assert_rows
from tests.jobs.conftest import SECOND_DAY_LINE, THIRD_DAY_LINE

_KEYS = ("network_key", "customer_key", "state_key")


def test_facts_match_sql_and_surrogate_keys_map_one_to_one_to_natural_keys(
    spark, data_dir
):
    records = archive.insurance_warehouse_job(spark, data_dir)
    assert_matches_sql(records.drop(*_KEYS), archive_sql.WAREHOUSE_RECORDS, data_dir)
    rows = records.collect()
    assert all(
        row.network_key > 0 and (row.customer_key == 0) == (row.age is None)
        for row in rows
    )
    for surrogate_key, natural_key in zip(
        _KEYS, (("issuerid", "networkname"), ("custnum",), ("statecode",))
    ):
        pairs = {
            (row[surrogate_key], tuple(row[name] for name in natural_key))
            for row in rows
            if row[surrogate_key]
        }
        assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))


@pytest.mark.usefixtures("no_broadcasts")
def test_incremental_loads_preserve_keys_and_are_idempotent(
    spark, landing, master_file, tmp_path, output
):
    archive_df = parse_insurance_records(
        create_lines_df(spark, {"old": [SECOND_DAY_LINE, SECOND_DAY_LINE]})
    )

    def load_warehouse() -> Warehouse:
        warehouse = Warehouse(spark, str(output))
        warehouse.load(archive_df, str(landing), f"{tmp_path}/master")
        return warehouse

    initial_df = load_warehouse().records()
    assert_rows(
        initial_df.select("issuerid", "origin"),
        [(22, "archive"), *((key, "delivery") for key in (11, 33, None))],
    )
    keys_before = set(initial_df.select("networkname", *_KEYS).collect())
    files_before = sorted(output.rglob("*"))
    load_warehouse()
    assert sorted(output.rglob("*")) == files_before

    write_file(landing / "third.csv", [f"1{THIRD_DAY_LINE}"])
    write_file(
        tmp_path / "master" / "extract_2.csv", ["1,Al,Arn,20,Cook", "15,Bo,Bay,61,Cook"]
    )
    warehouse = load_warehouse()
    assert keys_before < set(
        warehouse.records().select("networkname", *_KEYS).collect()
    )
    assert_rows(
        warehouse.records().filter("custnum = 15").select("issuerid", "age"),
        [(33, "61"), (133, "61")],
    )

    warehouse.customers.table.replace(
        warehouse.customers.table.read().filter("customer_key > 0")
    )
    with pytest.raises(ReconciliationError, match="customer_key 0 find 0 rows"):
        warehouse.verify()


def test_facts_resolve_late_arriving_dimensions(spark, master_file, tmp_path, output):
    orphan_line = "44,3,2019-10-04,CC,DESK,Fir,http://fir.example,99,Retiree,No"
    archive_df = parse_insurance_records(
        create_lines_df(spark, {"old": [orphan_line, SECOND_DAY_LINE]})
    )
    delivery_path = write_file(tmp_path / "resent.csv", [orphan_line])
    warehouse = Warehouse(spark, str(output))

    def load_and_assert(expected_age: str | None, expected_state: str | None) -> None:
        warehouse.load(archive_df, delivery_path, f"{tmp_path}/master")
        records = warehouse.records().select("issuerid", "origin", "age", "statedesc")
        assert_rows(
            records,
            [
                (22, "archive", "40", "Beta"),
                (44, "archive", expected_age, expected_state),
            ],
        )

    load_and_assert(None, None)
    write_file(tmp_path / "master" / "extract_2.csv", ["99,Eli,Elm,33,Pilot"])
    load_and_assert("33", None)
    write_file(tmp_path / "master" / "extract_3.csv", ["CC,Gamma"])
    load_and_assert("33", "Gamma")
    files_before = sorted(output.rglob("*"))
    load_and_assert("33", "Gamma")
    assert sorted(output.rglob("*")) == files_before


def test_load_shuffles_each_source_only_twice(spark, master_file, tmp_path, output):
    blank_line = ",,,,,,,,,"
    archive_df = parse_insurance_records(
        create_lines_df(spark, {"old": [SECOND_DAY_LINE, blank_line] * 300})
    ).repartition(3)
    delivery_path = write_file(
        tmp_path / "resent.csv", [blank_line, THIRD_DAY_LINE, SECOND_DAY_LINE] * 300
    )
    warehouse = Warehouse(spark, str(output))
    broadcast_states_only = {MAX_BROADCAST_SETTING: "100"}
    with temporary_settings(
        spark, broadcast_states_only
    ), recorded_shuffles() as shuffles:
        warehouse.load(archive_df, delivery_path, f"{tmp_path}/master")
    assert sum("networkurl" in columns for columns in shuffles) == 4
    records = warehouse.records().select("issuerid", "origin")
    assert_rows(records, [(22, "archive"), (None, "archive"), (33, "delivery")])


def test_load_samples_once_and_verifies_facts_in_one_scan(
    spark, master_file, tmp_path, output, caplog
):
    caplog.set_level("INFO", "sievehouse")
    blank_line = ",,,,,,,,,"
    parse_insurance_records(
        create_lines_df(spark, {"old": [SECOND_DAY_LINE, blank_line] * 2})
    ).write.parquet(f"{tmp_path}/archive")
    delivery_path = write_file(
        tmp_path / "deliveries" / "resent.csv",
        [blank_line, "", THIRD_DAY_LINE, SECOND_DAY_LINE] * 2,
    )
    warehouse = Warehouse(spark, str(output))
    with recorded_reads(spark) as load_scans:
        warehouse.load(
            spark.read.parquet(f"{tmp_path}/archive"), delivery_path, master_file
        )
    with recorded_reads(spark) as query_scans:
        records = warehouse.records().select("issuerid", "origin", "age")
        assert_rows(
            records,
            [
                (22, "archive", "40"),
                (None, "archive", None),
                (33, "delivery", "unknown"),
            ],
        )

    assert (
        "Added 2 facts of origin archive" in caplog.text
        and "Added 1 facts of origin delivery" in caplog.text
    )
    assert [
        load_scans.count(folder) for folder in ("archive", "deliveries", "batch_id=1")
    ] == [3, 3, 1]
    assert query_scans.count("batch_id=1") == 3


def test_verify_reports_missing_null_and_duplicate_dimension_keys(
    spark, master_file, tmp_path, output
):
    warehouse = Warehouse(spark, str(output))
    archive_df = parse_insurance_records(
        create_lines_df(spark, {"old": [SECOND_DAY_LINE]})
    )
    warehouse.load(archive_df, write_file(tmp_path / "empty.csv", []), master_file)
    facts = warehouse.facts.read()
    # There are two customers and two states, but only one network.
    for key, value in (("network_key", 2), ("customer_key", None), ("state_key", 3)):
        warehouse.facts.append(facts.withColumn(key, F.lit(value)), 1)
        with pytest.raises(ReconciliationError, match=f"{key} {value} find 0 rows"):
            warehouse.verify()

    warehouse.facts.append(facts, 1)
    states = warehouse.states.table
    states.replace(states.read().union(states.read().filter("statecode = 'AA'")))
    warehouse.verify()
    states.replace(states.read().union(states.read().filter("statecode = 'BB'")))
    with pytest.raises(ReconciliationError, match=r"state_key \d find 2 rows"):
        warehouse.verify()
