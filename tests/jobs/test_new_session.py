"""Rerun table-writing jobs in a new Spark session whose catalog no longer lists the existing tables."""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

import pytest
from pyspark.errors import SparkRuntimeException

from sievehouse.jobs.archive import export_to_all_targets, migrate_archive
from sievehouse.jobs.curate import run_curate, run_kpis
from sievehouse.plans.deliveries import parse_insurance_records
from sievehouse.runtime.session import build_session
from sievehouse.sinks.catalog import write_managed_table
from sievehouse.sinks.database import CatalogTable
from sievehouse.sinks.publication import Publication
from sievehouse.sources.text_files import read_lines
from tests.builders import write_file
from tests.conftest import SESSION_SETTINGS


def _run_table_jobs(base_dir: str, input_path: str, master_file: str) -> dict[str, int]:
    spark = build_session(
        master="local[4]",
        settings={**SESSION_SETTINGS, "spark.sql.warehouse.dir": f"{base_dir}/tables"},
    )

    def create_publisher(name: str) -> Publication:
        return Publication(f"{base_dir}/{name}", name, f"{name}_text")

    records = parse_insurance_records(read_lines(spark, input_path, numbered=False))
    run_curate(spark, input_path, create_publisher("curated"))
    run_kpis(
        spark,
        input_path,
        master_file,
        create_publisher("curated"),
        CatalogTable("kpis", f"{base_dir}/kpis"),
    )
    migrate_archive(records, "migrated")
    export_to_all_targets(
        records.select("custnum", "networkname"), create_publisher("exported")
    )
    table_names = [
        table.name for table in spark.catalog.listTables() if not table.isTemporary
    ]
    row_counts = {name: spark.table(name).count() for name in table_names}
    spark.stop()
    return row_counts


def test_new_session_overwrites_tables_and_appends_kpis(landing, master_file, output):
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        first_counts, second_counts = (
            pool.submit(_run_table_jobs, str(output), input_path, master_file).result()
            for input_path in (str(landing), f"{landing}/second.csv")
        )
    assert first_counts == {
        "curated": 3,
        "curated_text": 3,
        "migrated": 6,
        "exported": 6,
        "exported_text": 6,
        "kpis": 1,
    }
    assert second_counts == dict.fromkeys(first_counts, 2)


def test_managed_table_does_not_overwrite_unrelated_directory(spark, tmp_path):
    spark.sql("CREATE DATABASE occupied LOCATION {location}", location=str(tmp_path))
    write_file(tmp_path / "curated" / "notes.txt", ["someone else's"])
    with pytest.raises(SparkRuntimeException, match="LOCATION_ALREADY_EXISTS"):
        write_managed_table(spark.range(1), "occupied.curated")
    assert (tmp_path / "curated" / "notes.txt").exists()
