from datetime import date, datetime

import pytest

from sievehouse.jobs import curate
from sievehouse.jobs.curate import run_curate, run_enrich, run_kpis
from sievehouse.queries import defaults
from sievehouse.runtime.scratch import create_scratch_database
from sievehouse.schemas import CURATED_RECORD
from sievehouse.sinks.catalog import write_managed_table
from sievehouse.sinks.database import create_embedded_table
from sievehouse.sinks.publication import Publication
from tests.builders import list_subfolders, read_output_lines
from tests.comparison import assert_rows


@pytest.fixture
def publication(spark, output) -> Publication:
    database = create_scratch_database(spark)
    return Publication(str(output), f"{database}.curated", f"{database}.curated_text")


def test_curate_writes_complete_records_to_all_four_outputs(
    spark, landing, output, publication
):
    audit_values = (date(2019, 11, 5), datetime(2019, 11, 5, 6))
    result = run_curate(spark, str(landing), publication, audit_values[1])

    second_day_row = (
        date(2019, 10, 2),
        "BB",
        "DESK",
        "NetA@b",
        "http://birch.example",
        14,
        "Personal",
        "223",
        *audit_values,
    )
    third_day_row = (
        date(2019, 10, 3),
        "BB",
        "DESK",
        "Cedar",
        "http://cedar.example",
        15,
        "Retiree",
        "333",
        *audit_values,
    )
    assert list(result.outputs) == ["json", "csv", "external", "managed"]
    for output_df in result.outputs.values():
        assert_rows(output_df, [second_day_row, second_day_row, third_day_row])
    assert read_output_lines(output / "csv")[0] == "~".join(CURATED_RECORD.names)
    assert (result.n_malformed, result.n_typed, result.n_complete) == (6, 6, 3)


def test_enrich_writes_output_and_registers_inputs_as_views(
    spark, landing, master_file, output
):
    enriched_df = run_enrich(spark, str(landing), master_file, str(output), n_files=1)

    assert len(enriched_df.inputFiles()) == 1
    assert_rows(
        enriched_df.select("custid", "mth", "age"),
        [("14", 2, "40"), ("14", 2, "40"), ("015", 3, "unknown")],
    )
    ad_hoc_query = """SELECT DISTINCT sanitize(networkname), fname, statedesc
        FROM insurance_facts JOIN master_customers USING (custnum) JOIN master_states ON stcd = stated"""
    assert_rows(
        spark.sql(ad_hoc_query), [("NetA@b", "Ada", "Beta"), ("Cedar", "Bo", "Beta")]
    )


def test_each_run_overwrites_files_and_appends_to_database(
    spark, landing, master_file, output, publication
):
    table = create_embedded_table(spark, "age_kpis")
    for _ in range(2):
        appended_df = run_kpis(spark, str(landing), master_file, publication, table)
        assert_rows(appended_df, [(40.0, 3, "Beta", "non secured", "Cook")])

    assert table.read(spark).count() == 2
    assert list_subfolders(output) == ["csv", "external", "json", "transformed"]
    assert (
        spark.table(publication.external_table).count()
        == spark.table(publication.managed_table).count()
        == 3
    )


def test_input_is_not_reread_after_curation(
    spark, landing, master_file, publication, monkeypatch
):
    def write_and_delete_input(df, table):
        written_df = write_managed_table(df, table)
        for file in landing.iterdir():
            file.unlink()
        return written_df

    monkeypatch.setattr(curate, "write_managed_table", write_and_delete_input)
    appended_df = run_kpis(
        spark,
        str(landing),
        master_file,
        publication,
        create_embedded_table(spark, "parsed_once"),
    )
    assert_rows(appended_df, [(40.0, 3, "Beta", "non secured", "Cook")])


def test_cluster_runs_without_database_share_one_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(defaults, "shared_folder", lambda _: str(tmp_path))
    monkeypatch.setattr(defaults, "runs_on_one_machine", lambda _: False)
    for run_id in (1, 2):
        defaults.get_database_table(spark, "shared_kpis").append_run(
            spark.range(1), run_id
        )
    assert_rows(
        defaults.get_database_table(spark, "shared_kpis").read(spark), [(0, 1), (0, 2)]
    )
