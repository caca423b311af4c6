"""Tests for strict JSON parsing, using synthetic and deliberately malformed input."""

import json
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from sievehouse.operators.json_objects import may_contain_string, parse_objects
from tests.builders import evaluate, create_df

_VALUES = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(),
    st.text(max_size=5),
    st.sampled_from([1.0, [], {"n": 1}]),
)
_FAULTS = {
    "empty": [None, "", " \n"],
    "invalid_json": [
        '{"n": 1',
        '{"n": 1} x',
        "{},{}",
        "{}]",
        "{},1]",
        '{"n": 01}',
        "{'n': 1}",
        '{"s": "a\tb"}',
        "{,}",
    ],
    "not_an_object": ["null", "7", '"{}"', '[{"n": 1}]'],
    "bad_n": [
        '{"n": "1"}',
        '{"n": 1.0}',
        '{"n": 1e2}',
        '{"n": 9223372036854775808}',
        '{"s": 1, "n": true}',
    ],
    "bad_s": ['{"s": 5}', '{"s": ["a"]}', '{"s": {}}'],
}


def _parse(spark, payloads: list, schema: str = "n bigint, s string") -> list[tuple]:
    raw_df = create_df(spark, enumerate(payloads), "place int, text string")
    parsed_df = parse_objects(raw_df, "text", StructType.fromDDL(schema))
    return [tuple(row[2:]) for row in sorted(parsed_df.collect())]


@pytest.mark.parametrize("fault", _FAULTS)
def test_malformed_json_returns_error_code_and_null_fields(spark, fault):
    assert _parse(spark, _FAULTS[fault]) == [(False, fault, None, None)] * len(
        _FAULTS[fault]
    )


@given(
    st.lists(
        st.dictionaries(st.sampled_from(["n", "s", "N", "other"]), _VALUES), min_size=30
    ),
    st.booleans(),
)
def test_objects_round_trip_only_when_field_types_match_schema(
    spark, objects, ensure_ascii
):
    def get_expected_row(obj: dict) -> tuple:
        n, s = obj.get("n"), obj.get("s")
        if not (n is None or (type(n) is int and -(2**63) <= n < 2**63)):
            return False, "bad_n", None, None
        return (
            (True, None, n, s)
            if s is None or isinstance(s, str)
            else (False, "bad_s", None, None)
        )

    payloads = [json.dumps(obj, ensure_ascii=ensure_ascii, indent=1) for obj in objects]
    assert _parse(spark, payloads) == list(map(get_expected_row, objects))


def test_edge_case_payloads_parse_identically_with_leading_space(spark):
    numbers = [
        "0",
        "-0",
        "01",
        "-",
        "9" * 18,
        str(2**63 - 1),
        str(2**63),
        "1.5",
        "null",
    ]
    strings = ['""', '" :, é😀}"', '"a\\"b"', '"a"b"', '"a\\"', '"\t"', '"\x7f\u2028"']
    payloads = [
        f'{{"n":{number}, "s": {string},"ok":{flag}}}{suffix}'
        for number, string, flag, suffix in product(
            numbers, strings, ["true", "false", "1"], ["", "\n", "}"]
        )
    ]
    schema = "n bigint, s string, ok boolean"
    parsed = _parse(spark, payloads, schema)
    assert parsed == _parse(spark, [f" {payload}" for payload in payloads], schema)
    assert (True, None, int("9" * 18), " :, é😀}", False) in parsed


def test_string_prefilter_keeps_escaped_strings(spark):
    payloads = ['{"s": "c"}', '{"s": "\\u0063"}', '{"s": "cc"}']
    assert evaluate(
        spark, lambda payload: may_contain_string(payload, "c"), payloads
    ) == [True, True, False]
