"""Tests for header and footer validation, line classification and typed parsing, using synthetic files."""

from datetime import date

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from sievehouse.operators.envelope import (
    EnvelopePatterns,
    check_control_totals,
    check_envelopes,
    mark_by_position,
)
from sievehouse.operators.header_mapping import (
    infer_file_layouts,
    summarize_layouts,
    parse_by_layout,
)
from sievehouse.operators.line_classes import (
    classify_lines,
    count_lines,
    build_line_ledger,
)
from sievehouse.operators.repair import repair_lines
from sievehouse.operators.typed_lines import (
    parse_lines,
    get_rejected_lines,
    get_typed_records,
)
from sievehouse.runtime.session import MAX_BROADCAST_SETTING, temporary_settings
from tests.builders import create_df, create_lines_df, get_physical_plan
from tests.comparison import assert_rows

_PATTERNS = EnvelopePatterns(header="^key", footer=r"^total (\d+)$")
_LINES = st.sampled_from(
    ["key;value", "1;a", "2;", ";b", " ;b", "3", "4;c;d", "", " \t", "total 2"]
)
_SCHEMA = "id int, day date, note string"


def _classify_by_position(lines: list[str]) -> list[str]:
    footer_index = max(
        (index for index, line in enumerate(lines) if line != lines[0]), default=None
    )

    def classify(index: int, line: str) -> str:
        conditions = {
            "header": line == lines[0],
            "footer": index == footer_index,
            "blank": not line.strip(),
            "ragged": line.count(";") != 1,
            "empty_key": line.startswith(";"),
        }
        return next(
            (line_class for line_class, matches in conditions.items() if matches),
            "accepted",
        )

    return [classify(index, line) for index, line in enumerate(lines)]


@given(st.lists(st.lists(_LINES, max_size=6), min_size=30))
def test_line_classification_matches_sequential_reference(spark, contents):
    files = {str(file_no): lines for file_no, lines in enumerate(contents)}
    classified_df = classify_lines(
        mark_by_position(create_lines_df(spark, files)),
        2,
        key_positions=[0],
        delimiter=";",
    )
    expected = [
        (path, *entry)
        for path, lines in files.items()
        for entry in enumerate(_classify_by_position(lines), 1)
    ]
    assert_rows(classified_df.drop("line_text"), expected)


def test_only_header_and_footer_candidates_are_joined_above_broadcast_limit(spark):
    templates = [
        ["key", "1", "total 1"],
        ["1", "key", "1", "2"],
        ["key", "2", "3", "total 1", "key"],
        ["3"],
    ]
    lines_df = create_lines_df(
        spark, {str(file_no): templates[file_no % 4] for file_no in range(100)}
    )
    expected = mark_by_position(lines_df).collect()
    with temporary_settings(spark, {MAX_BROADCAST_SETTING: "1000"}):
        marked_df = mark_by_position(lines_df)
    assert "LeftSemi" in get_physical_plan(marked_df)
    assert_rows(marked_df, expected)


def test_ledger_covers_all_lines_and_listed_files(spark):
    lines_df = create_lines_df(
        spark, {"a": ["key,value", "1,a", "key,value", "", "3", ",b", "1,a", "total 6"]}
    )
    listing_df = create_df(spark, [("a",), ("empty",)], "file_path string")
    ledger_df = build_line_ledger(
        count_lines(classify_lines(mark_by_position(lines_df), 2, [0])), listing_df
    )
    assert_rows(
        ledger_df, [("a", 8, 2, 1, 1, 1, 1, 2, 5), ("empty", 0, 0, 0, 0, 0, 0, 0, 0)]
    )


def test_trailing_blank_line_is_treated_as_footer(spark):
    files = {
        "sound": ["key", "1", "total 1"],
        "blank end": ["key", "1", "total 1", ""],
        "one line": ["1", "1"],
    }
    expected = [
        ("sound", True, "total 1", True, 0, 0),
        ("blank end", True, "", False, 0, 1),
        ("one line", False, None, False, 0, 0),
    ]
    assert_rows(check_envelopes(create_lines_df(spark, files), _PATTERNS), expected)


def test_control_totals_are_summed_across_concatenated_deliveries(spark):
    files = {
        "joined": ["key", "1", "total 1", "key", "2", "", "total 2"],
        "cut": ["key", "total 5"],
        "padded": ["key", "1", "total 0"],
        "open": ["key", "1"],
    }
    expected = [
        ("joined", 2, 3, 3, "match"),
        ("cut", 1, 5, 0, "short"),
        ("padded", 1, 0, 1, "over"),
        ("open", 0, None, 1, "no_footer"),
    ]
    assert_rows(
        check_control_totals(create_lines_df(spark, files), _PATTERNS), expected
    )


def test_every_line_is_parsed_rejected_or_blank(spark):
    lines_df = create_lines_df(
        spark,
        {
            "f": [
                "1|2019-10-01| a,b",
                "||",
                " ",
                "x|2019-02-30|",
                "3000000000||",
                "1|2019-10-01",
            ]
        },
    )
    parsed_df = parse_lines(lines_df, StructType.fromDDL(_SCHEMA), "|")
    assert_rows(
        get_typed_records(parsed_df),
        [("f", 1, 1, date(2019, 10, 1), " a,b"), ("f", 2, None, None, None)],
    )
    assert_rows(
        get_rejected_lines(parsed_df, "|").drop("file_path", "line_text"),
        [
            (4, 3, "bad_value", "id,day"),
            (5, 3, "bad_value", "id"),
            (6, 2, "field_count", None),
        ],
    )


def test_column_pruning_does_not_affect_validation(spark):
    lines_df = create_lines_df(spark, {"f": ["1,,a", "x,,b", "1,,c,surplus"]})
    records_df = get_typed_records(parse_lines(lines_df, StructType.fromDDL(_SCHEMA)))
    assert records_df.count() == 1
    assert_rows(records_df.select("note"), [("a",)])


def test_columns_are_mapped_by_header_per_file(spark):
    schema = StructType.fromDDL(_SCHEMA)
    files = {
        "mapped": [" Remark ,tier,ID,id", "a,gold,1,9", "b,gold,x,9", "c,2"],
        "plain": ["3,2019-10-01,d"],
    }
    lines_df = create_lines_df(spark, files)
    layouts = infer_file_layouts(lines_df, schema, {"remark": "note"})
    parsed_df = parse_by_layout(lines_df, layouts, schema)

    assert_rows(
        get_typed_records(parsed_df),
        [("mapped", 2, 1, None, "a"), ("plain", 1, 3, date(2019, 10, 1), "d")],
    )
    assert_rows(
        get_rejected_lines(parsed_df).select("n_fields", "reason"),
        [(4, "bad_value"), (2, "field_count")],
    )
    assert_rows(
        summarize_layouts(layouts, schema),
        [(files["mapped"][0], 4, ["tier"], ["day"], 1), (None, 3, [], [], 1)],
    )


def test_blank_lines_are_skipped_in_single_column_file(spark):
    schema = StructType.fromDDL(_SCHEMA)
    lines_df = create_lines_df(spark, {"f": ["note", "", " ", "a"]})
    records_df = get_typed_records(
        parse_by_layout(lines_df, infer_file_layouts(lines_df, schema, {}), schema)
    )
    assert_rows(records_df.select("note"), [("a",)])


def test_repair_uses_first_matching_strategy(spark):
    lines_df = create_lines_df(
        spark, {"f": ['"a,b",c', "a,b,,", "a~b", "a,b,c", "a~b,,"]}
    )
    expected = [
        (1, "quoted", ["a,b", "c"]),
        (2, "trailing", ["a", "b"]),
        (3, "tilde", ["a", "b"]),
        (4, None, None),
        (5, "trailing", ["a~b", ""]),
    ]
    assert_rows(
        repair_lines(lines_df, 2).select("line_no", "repair", "fields"), expected
    )
