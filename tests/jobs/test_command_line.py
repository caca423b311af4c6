import os

import pytest

from sievehouse.cli import QUERIES, main
from sievehouse.jobs.master import CustomerMaster
from sievehouse.queries import deliveries_sql, streams_sql
from sievehouse.runtime.scratch import create_scratch_database
from sievehouse.sinks.database import create_embedded_table
from sievehouse.sources.tables import read_table, get_table_path
from sievehouse.streaming.insurance import FileLoader
from sievehouse.streaming.word_counts import WordCountJob
from tests.awkward_tables import HEADER
from tests.builders import list_subfolders, write_file, read_output_lines
from tests.comparison import assert_matches_sql, assert_rows
from tests.jobs.conftest import THIRD_DAY_LINE


@pytest.fixture
def run(spark):
    """Return a function that runs a CLI command in the test session, passing keyword arguments as options."""
    time_zone_conf = (
        f"spark.sql.session.timeZone={spark.conf.get('spark.sql.session.timeZone')}"
    )

    def run_command(*args: str, **options) -> None:
        main(
            [
                *args,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ),
                "--conf",
                time_zone_conf,
            ]
        )

    return run_command


@pytest.fixture
def tables(spark) -> dict[str, str]:
    database = create_scratch_database(spark)
    return {
        "managed_table": f"{database}.curated",
        "external_table": f"{database}.curated_text",
    }


@pytest.fixture
def chat_inputs(awkward_dir) -> dict[str, str]:
    return {
        "records": get_table_path(awkward_dir, "chat_records"),
        "stopwords": get_table_path(awkward_dir, "stopwords"),
    }


def test_cleanse(run, landing, output):
    run("cleanse", input=f"{landing}/*.csv", output=output, split_dates="2019-10-03")
    assert read_output_lines(output / "by_date" / "day=20191003") == [THIRD_DAY_LINE]


def test_gate(spark, run, landing, output):
    run("gate", input=landing, output=output, min_good_share=0.6)
    assert_rows(
        spark.read.parquet(f"{output}/outcomes").select("outcome"),
        [("published",), ("too_dirty",)],
    )


def test_warehouse(spark, run, awkward_dir, landing, master_file, output):
    archive_path = get_table_path(awkward_dir, "insurance_archive")
    run(
        "warehouse",
        archive=archive_path,
        input=landing,
        master_files=master_file,
        output=output,
    )
    assert (
        spark.read.parquet(f"{output}/facts").filter("origin = 'delivery'").count() == 4
    )


def test_merge_people(run, awkward_dir, master_file, output):
    run(
        "merge-people",
        archive=get_table_path(awkward_dir, "insurance_archive"),
        master_files=master_file,
        output=output,
    )
    assert list_subfolders(output) == ["archive", "mapping", "master"]


def test_deidentify(spark, run, landing, master_file, output):
    run(
        "deidentify",
        input=landing,
        master_files=master_file,
        output=output,
        min_group_size=1,
    )
    assert_rows(
        spark.read.parquet(str(output)).select("level_no", "age_band"),
        [(3, 40), (3, 40), (3, None)],
    )


def test_curate(spark, run, landing, output, tables):
    run("curate", input=landing, output=output, load_time="2020-01-02T03:04", **tables)
    assert (
        spark.table(tables["external_table"]).filter("sysdt = '2020-01-02'").count()
        == 3
    )


def test_enrich(spark, run, landing, master_file, output):
    run("enrich", input=landing, master_files=master_file, output=output, n_files=1)
    assert spark.read.parquet(str(output)).count() == 3


def test_kpis(spark, run, landing, master_file, tmp_path, output, tables):
    table = create_embedded_table(spark, "command_line_kpis")
    # This is a dummy password; the embedded database accepts any value.
    credentials = {
        "jdbc_property": "user=app",
        "jdbc_password_file": write_file(tmp_path / "password", ["not-real"]),
    }
    paths = {"input": landing, "master_files": master_file, "output": output}
    run(
        "kpis",
        jdbc_url=table.url,
        jdbc_table=table.name,
        **paths,
        **tables,
        **credentials,
    )
    assert_rows(
        table.read(spark).drop("run_id"), [(40.0, 3, "Beta", "non secured", "Cook")]
    )


def test_customers(spark, run, master_file, output):
    run("customers", master_files=master_file, output=output)
    assert_rows(
        CustomerMaster(spark, str(output))
        .customers.read()
        .select("custnum", "line_no"),
        [(14, 1), (15, 2)],
    )


def test_migrate(spark, run, awkward_dir, tables):
    run(
        "migrate",
        archive=get_table_path(awkward_dir, "insurance_archive"),
        managed_table=tables["managed_table"],
    )
    assert (
        spark.table(tables["managed_table"]).count()
        == read_table(spark, awkward_dir, "insurance_archive").count()
    )


def test_load_files_ingests_only_new_files_since_last_run(spark, run, landing, output):
    os.utime(landing / "second.csv", (0, (landing / "first.csv").stat().st_mtime - 60))
    run("load-files", "--backlog", landing=landing, output=output)
    write_file(
        landing / "next day" / "[3] é+%.csv",
        [HEADER, THIRD_DAY_LINE, f"4{THIRD_DAY_LINE}", "footer count is 2"],
    )
    run("load-files", "--backlog", landing=landing, output=output)
    write_file(landing / "empty.csv", [])
    run("load-files", "--backlog", landing=landing, output=output)

    load_log_df = FileLoader(spark, str(output)).load_log.read()
    entries_df = load_log_df.selectExpr(
        "substring_index(file_path, '/', -1)", "n_accepted", "n_new"
    )
    assert_rows(
        entries_df,
        [
            ("second.csv", 2, 2),
            ("first.csv", 3, 1),
            ("[3] é+%.csv", 2, 1),
            ("empty.csv", 0, 0),
        ],
    )


def test_daily_ages(run, landing, master_file, output, capsys):
    run(
        "daily-ages",
        "--backlog",
        landing=landing,
        master_files=master_file,
        output=output,
    )
    assert "|2019-10-02|Beta|nonsecured|2|40.0|" in capsys.readouterr().out.replace(
        " ", ""
    )


def test_chat_feed(spark, run, awkward_dir, chat_inputs, output):
    run(
        "chat-feed",
        "messages",
        "--backlog",
        records=chat_inputs["records"],
        output=output,
    )
    messages_df = spark.read.parquet(f"{output}/messages").drop("batch_id")
    assert_matches_sql(messages_df, streams_sql.DEDUPLICATED_MESSAGES, awkward_dir)


def test_chat_words(spark, run, awkward_dir, chat_inputs, output):
    run(
        "chat-words",
        "--backlog",
        history=get_table_path(awkward_dir, "chat_word_history"),
        output=output,
        **chat_inputs,
    )
    assert_matches_sql(
        WordCountJob(spark, str(output)).counts.read(),
        streams_sql.CUMULATIVE_WORD_COUNTS,
        awkward_dir,
    )


def test_dashboard(run, chat_inputs, output):
    run("dashboard", day="2019-03-10", output=output, **chat_inputs)
    assert list_subfolders(output / "metrics") == ["sent_date=2019-03-10"]


def test_query(spark, run, awkward_dir, output, capsys):
    run("query", "insurance_trailer_check", data_dir=awkward_dir)
    assert "declared_lines" in capsys.readouterr().out
    run("query", "insurance_trailer_check", data_dir=awkward_dir, save=output)
    assert_matches_sql(
        spark.read.parquet(str(output)), deliveries_sql.CONTROL_TOTALS, awkward_dir
    )


def test_list_prints_each_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES)
