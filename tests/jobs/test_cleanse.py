from collections import Counter
from datetime import date

import pytest

from sievehouse import schemas
from sievehouse.errors import ReconciliationError
from sievehouse.jobs import cleanse, typed_intake
from sievehouse.operators.envelope import EnvelopePatterns
from sievehouse.runtime.session import temporary_settings
from sievehouse.sinks.files import write_lines
from tests.awkward_tables import HEADER
from tests.builders import (
    create_df,
    create_lines_df,
    recorded_reads,
    list_subfolders,
    read_output_lines,
)
from tests.comparison import assert_rows
from tests.jobs.conftest import INCOMPLETE_LINE, SECOND_DAY_LINE, THIRD_DAY_LINE


def test_cleanse_produces_merged_records_date_partitions_rejects_and_ledger(
    spark, landing, output
):
    result = cleanse.run_cleanse(spark, str(landing), str(output))

    assert sorted(read_output_lines(output / "merged")) == [
        INCOMPLETE_LINE,
        INCOMPLETE_LINE,
        SECOND_DAY_LINE,
        SECOND_DAY_LINE,
        THIRD_DAY_LINE,
    ]
    assert read_output_lines(output / "by_date" / "day=20191001") == [INCOMPLETE_LINE]
    assert read_output_lines(output / "by_date" / "day=20191002") == [SECOND_DAY_LINE]
    assert list_subfolders(output / "rejects") == ["source_name=first"]
    assert sorted(read_output_lines(output / "rejects" / "source_name=first")) == [
        "11,33",
        "3,1",
    ]
    assert_rows(
        result.ledger.drop("file_path"),
        [(9, 1, 1, 1, 2, 1, 3, 5), (4, 1, 1, 0, 0, 0, 2, 2)],
    )
    assert (
        result.line_counts["n_raw"],
        result.line_counts["n_accepted"],
        result.n_duplicates,
    ) == (13, 5, 2)
    assert result.rows_per_date == {"2019-10-01": 1, "2019-10-02": 1}


def test_rerun_overwrites_all_outputs(spark, landing, output):
    cleanse.run_cleanse(spark, str(landing), str(output))
    result = cleanse.run_cleanse(
        spark,
        f"{landing}/second.csv",
        str(output),
        [date(2019, 10, 3), date(2020, 1, 1)],
    )

    assert sorted(read_output_lines(output / "merged")) == [
        SECOND_DAY_LINE,
        THIRD_DAY_LINE,
    ]
    assert list_subfolders(output / "by_date") == ["day=20191003"]
    assert list_subfolders(output / "rejects") == []
    assert result.rows_per_date == {"2019-10-03": 1, "2020-01-01": 0}


def test_duplicates_are_counted_without_split_dates(spark, landing, output):
    result = cleanse.run_cleanse(spark, str(landing), str(output), split_dates=[])
    assert (result.n_duplicates, result.rows_per_date, result.by_date.count()) == (
        2,
        {},
        0,
    )


@pytest.mark.parametrize("records_per_file", [0, 1])
def test_leading_bom_in_record_is_preserved(spark, tmp_path, output, records_per_file):
    bom_lines = [
        f"\ufeff{SECOND_DAY_LINE}",
        f"\ufeff{SECOND_DAY_LINE}",
        f"\ufeff\ufeff{INCOMPLETE_LINE}",
    ]
    create_lines_df(
        spark, {"f": [HEADER, *bom_lines, SECOND_DAY_LINE, "end"]}
    ).write.parquet(f"{tmp_path}/lines.parquet")
    with temporary_settings(
        spark, {"spark.sql.files.maxRecordsPerFile": str(records_per_file)}
    ):
        result = cleanse.run_cleanse(spark, f"{tmp_path}/lines.parquet", str(output))

    assert_rows(result.merged, [(line,) for line in (*bom_lines, SECOND_DAY_LINE)])
    assert_rows(
        result.by_date,
        [
            ("20191002", bom_lines[0]),
            ("20191002", SECOND_DAY_LINE),
            ("20191001", bom_lines[2]),
        ],
    )
    assert result.n_duplicates == 1


def test_reconciliation_fails_if_merged_records_are_missing(
    spark, landing, output, monkeypatch
):
    monkeypatch.setattr(
        cleanse,
        "write_lines",
        lambda df, path, **kwargs: write_lines(df.distinct(), path, **kwargs),
    )
    with pytest.raises(ReconciliationError, match="5 records were accepted, 3 merged"):
        cleanse.run_cleanse(spark, str(landing), str(output))


def test_reads_each_table_at_most_twice_and_merged_output_once(spark, tmp_path, output):
    create_lines_df(
        spark, {"f": [HEADER, SECOND_DAY_LINE, "cut,off", "end"]}
    ).write.parquet(f"{tmp_path}/lines.parquet")
    with recorded_reads(spark) as folders:
        cleanse.run_cleanse(spark, f"{tmp_path}/lines.parquet", str(output))
    assert folders.count("merged") == 1 and max(Counter(folders).values()) == 2


def test_counts_and_deduplication_handle_null_paths_duplicate_rows_and_carriage_returns(
    spark, tmp_path, output
):
    # These malformed lines are synthetic test data.
    rows = [
        ("f", *line)
        for line in enumerate(
            [HEADER, SECOND_DAY_LINE, f"{SECOND_DAY_LINE}\r", "", "end"]
        )
    ]
    edge_case_rows = [rows[1], (None, 1, SECOND_DAY_LINE)]
    create_df(spark, [*rows, *edge_case_rows], schemas.LINES).write.parquet(
        f"{tmp_path}/lines.parquet"
    )
    result = cleanse.run_cleanse(spark, f"{tmp_path}/lines.parquet", str(output))

    assert (
        result.line_counts["n_raw"],
        result.line_counts["n_accepted"],
        result.n_duplicates,
    ) == (6, 3, 1)
    assert_rows(result.by_date, [("20191002", SECOND_DAY_LINE)] * 2)


# These malformed lines are synthetic test data.
@pytest.mark.parametrize(
    ("text", "n_merged"),
    [
        (None, 0),
        *(
            (f"{SECOND_DAY_LINE}{suffix}", 4)
            for suffix in ("\n", "\rx", "\r\r", "\r\nx")
        ),
    ],
)
def test_reconciliation_fails_if_record_is_not_read_back_as_one_line(
    spark, tmp_path, output, text, n_merged
):
    create_lines_df(spark, {"f": [HEADER, text, text, "end"]}).write.parquet(
        f"{tmp_path}/lines.parquet"
    )
    with pytest.raises(
        ReconciliationError, match=f"2 records were accepted, {n_merged} merged"
    ):
        cleanse.run_cleanse(spark, f"{tmp_path}/lines.parquet", str(output))


def test_custom_envelope_patterns_rescue_first_and_last_records(spark, output):
    lines_df = create_lines_df(
        spark,
        {"f": [INCOMPLETE_LINE, "#columns", "", "cut,off", "END 2", THIRD_DAY_LINE]},
    )
    records_df = cleanse.cleanse_by_content(
        lines_df, str(output), EnvelopePatterns(header="^#", footer=r"^END (\d+)$")
    )
    assert_rows(records_df.select("issuerid", "rescued"), [("11", True), ("33", True)])
    assert_rows(spark.read.parquet(str(output)), [("f", 4, "cut,off")])


def test_unrepairable_lines_are_quarantined(spark, output):
    lines_df = create_lines_df(
        spark,
        {
            "f": [
                HEADER,
                THIRD_DAY_LINE.replace(",", "~"),
                "cut,off",
                "footer count is 2",
            ]
        },
    )
    assert_rows(
        cleanse.repair_rejects(lines_df, str(output)).select("repair", "networkname"),
        [("tilde", "Cedar")],
    )
    assert_rows(spark.read.parquet(str(output)), [("f", 3, "cut,off")])


def test_union_by_header_reports_layouts_and_quarantines_mismatched_lines(
    spark, output
):
    records_df = typed_intake.union_files_by_header(
        create_lines_df(spark, {"f": ["STCD,Tier", "AA,gold", THIRD_DAY_LINE]}),
        str(output),
    )
    assert_rows(records_df.select("statecode", "issuerid"), [("AA", None)])
    assert_rows(
        spark.read.parquet(f"{output}/layouts").select("unknown_columns"), [(["tier"],)]
    )
    assert_rows(
        spark.read.parquet(f"{output}/quarantine").select("line_text", "reason"),
        [(THIRD_DAY_LINE, "field_count")],
    )
