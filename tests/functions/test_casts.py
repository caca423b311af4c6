from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from sievehouse.functions.casts import strict_cast, to_day, to_integer, to_number
from tests.builders import evaluate


def test_to_integer_accepts_sign_and_leading_zeros(spark):
    values = ["7", "+7", "-007", "0" * 30 + "7", str(2**63 - 1), str(-(2**63))]
    assert evaluate(spark, to_integer, values) == [7, 7, -7, 7, 2**63 - 1, -(2**63)]


def test_to_integer_returns_null_for_invalid_input(spark):
    values = [None, "", "-", " 7", "7 ", "7\n", "7.0", "1e3", "７", "0x7", str(2**63)]
    assert evaluate(spark, to_integer, values) == [None] * len(values)


def test_to_number_accepts_only_plain_decimals(spark):
    values = ["41.5", "-3", "+0.25", "41.", ".5", "1e2", "NaN", "Infinity", "41,5"]
    assert evaluate(spark, to_number, values) == [41.5, -3.0, 0.25] + [None] * 6


def test_to_day_accepts_only_valid_full_iso_dates(spark):
    values = [
        "2020-02-29",
        "2019-02-29",
        "2019-1-1",
        "2019-10",
        "2019-10-01 ",
        "2019-10-01T00:00",
        "0000-01-01",
    ]
    assert evaluate(spark, to_day, values) == [date(2020, 2, 29)] + [None] * 6


def test_strict_cast_rejects_unsupported_type(spark):
    with pytest.raises(TypeError, match="boolean"):
        strict_cast(F.lit("true"), BooleanType())
