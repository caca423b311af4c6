import pytest

from sievehouse.jobs.gate import run_gate
from sievehouse.operators.envelope import mark_with_footer_length
from tests.awkward_tables import HEADER
from tests.builders import create_lines_df, write_file
from tests.comparison import assert_rows
from tests.jobs.conftest import MISSING_ISSUER_LINE, SECOND_DAY_LINE, THIRD_DAY_LINE

_FILE_NAME = "substring_index(file_path, '/', -1)"


def test_gate_assigns_first_matching_outcome_to_each_file(spark, tmp_path, output):
    valid_file_lines = [
        HEADER.upper(),
        *[SECOND_DAY_LINE] * 9,
        MISSING_ISSUER_LINE,
        "",
        "footer count is 11",
    ]
    files = {
        "a": valid_file_lines,
        "b": valid_file_lines,
        "c": [HEADER, " ", "footer count is 1"],
        "d": [f"{HEADER} ", THIRD_DAY_LINE, "footer count is 2"],
        "e": [HEADER, THIRD_DAY_LINE, "footer count is 2"],
        "f": [HEADER, *[THIRD_DAY_LINE] * 8, "cut,off", "footer count is 9"],
    }
    for name, lines in files.items():
        write_file(tmp_path / "in" / name, lines)
    outcomes_df = run_gate(spark, f"{tmp_path}/in", str(output))

    expected = [
        ("a", "published", 10, 9, 9),
        ("b", "resent", 10, 9, 0),
        ("c", "empty", 0, 0, 0),
    ]
    expected += [
        ("d", "bad_header", 1, 1, 0),
        ("e", "bad_total", 1, 1, 0),
        ("f", "too_dirty", 9, 8, 0),
    ]
    assert_rows(outcomes_df.selectExpr(_FILE_NAME, *outcomes_df.columns[1:]), expected)
    assert_rows(
        spark.read.parquet(f"{output}/rejects").drop("file_path"),
        [(11, MISSING_ISSUER_LINE, "no_issuer")],
    )
    quarantined_df = spark.read.parquet(f"{output}/quarantine").selectExpr(
        _FILE_NAME, "line_text", "outcome"
    )
    assert_rows(
        quarantined_df,
        [
            (name, line, outcome)
            for name, outcome, *_ in expected[1:]
            for line in files[name]
        ],
    )

    run_gate(spark, f"{tmp_path}/in/f", str(output), n_footer_lines=2, min_good_share=1)
    for name, n_rows in {"published": 8, "rejects": 0, "quarantine": 0}.items():
        assert spark.read.parquet(f"{output}/{name}").count() == n_rows


@pytest.mark.parametrize(
    ("n_lines", "footer"), [(0, ""), (1, "c"), (2, "bc"), (9, "abc")]
)
def test_last_n_non_header_lines_are_marked_as_footer(spark, n_lines, footer):
    marked_df = mark_with_footer_length(
        create_lines_df(spark, {"f": "habhch", "g": "h"}), n_lines
    )
    assert_rows(
        marked_df.drop("file_path", "line_no"),
        [(line, line == "h", line in footer) for line in "habhchh"],
    )
