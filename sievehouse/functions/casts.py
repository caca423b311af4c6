"""Strict string casts that return null for input that Spark's own casts would coerce or fail on.

A plain cast trims spaces, parses ``2019-1`` as a date, and raises on invalid input in ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FractionalType,
    IntegralType,
    LongType,
    StringType,
)

_TYPE_PATTERNS = (
    (IntegralType, r"^[+-]?[0-9]+\z"),
    (FractionalType, r"^[+-]?[0-9]+(\.[0-9]+)?\z"),
    (DateType, r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
)


def strict_cast(text: Column, data_type: DataType) -> Column:
    """Parse text as a string, integer, plain decimal number or yyyy-MM-dd date, returning null if invalid."""
    if isinstance(data_type, StringType):
        return text
    for base_type, pattern in _TYPE_PATTERNS:
        if isinstance(data_type, base_type):
            return F.when(text.rlike(pattern), text.try_cast(data_type))
    raise TypeError(f"There is no strict written form for {data_type.simpleString()}.")


def to_integer(text: Column) -> Column:
    """Parse a 64-bit integer: an optional sign followed by ASCII digits."""
    return strict_cast(text, LongType())


def to_number(text: Column) -> Column:
    """Parse a double: an optional sign, ASCII digits and an optional fractional part."""
    return strict_cast(text, DoubleType())


def to_day(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return strict_cast(text, DateType())
