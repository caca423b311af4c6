import csv
import io

from hypothesis import given
from hypothesis import strategies as st

from sievehouse.functions.fields import (
    count_fields,
    field_at,
    is_blank,
    split_fields,
    split_quoted_fields,
    split_up_to_last_value,
)
from tests.builders import evaluate

_TEXTS = st.text(alphabet='a é,|~"\\', max_size=12)


def test_is_blank_allows_only_spaces_and_control_characters(spark):
    assert evaluate(spark, is_blank, ["", " \t\x00", " x", "\xa0", ","]) == [
        True,
        True,
        False,
        False,
        False,
    ]


@given(st.lists(_TEXTS, min_size=20), st.sampled_from([",", "|", "é", "~|"]))
def test_split_and_count_fields_match_python_split(spark, lines, delimiter):
    expected = [line.split(delimiter) for line in lines]
    assert (
        evaluate(spark, lambda line: split_fields(line, delimiter), lines) == expected
    )
    assert evaluate(spark, lambda line: count_fields(line, delimiter), lines) == list(
        map(len, expected)
    )


def test_field_at_extracts_field_by_index(spark):
    assert evaluate(spark, lambda line: field_at(line, 1), ["a,b,c", ",,", "a, b"]) == [
        "b",
        "",
        " b",
    ]


def test_only_trailing_empty_fields_are_dropped(spark):
    assert evaluate(spark, split_up_to_last_value, [",a,,b,,", ",,,", "a, "]) == [
        ["", "a", "", "b"],
        [],
        ["a", " "],
    ]


@given(st.lists(st.lists(_TEXTS, min_size=1, max_size=4), min_size=20))
def test_quoted_fields_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert (
        evaluate(spark, split_quoted_fields, buffer.getvalue().splitlines()) == records
    )


def test_quote_opens_only_at_field_start_and_must_be_closed(spark):
    assert evaluate(spark, split_quoted_fields, ['a"b,c"', '"a,b', '"a"b,c']) == [
        ['a"b', 'c"'],
        None,
        None,
    ]


def test_parses_very_long_quoted_field(spark):
    assert evaluate(spark, split_quoted_fields, ['"' + 'x,""' * 50_000 + '",y']) == [
        ['x,"' * 50_000, "y"]
    ]
