"""Helpers for splitting delimited lines into fields."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers avoid recursion in the regex engine, so long fields cannot overflow the stack.
_QUOTED_OR_PLAIN_FIELD = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'


def is_blank(line: Column) -> Column:
    """Return whether a line contains only spaces and control characters."""
    starts_blank = line < "!"
    return starts_blank & ~line.rlike(r"[^\x00-\x20]")


def split_fields(line: Column, delimiter: str = ",") -> Column:
    """Split a line on the delimiter, keeping empty fields. Quotes are treated as literal characters."""
    return F.split(line, re.escape(delimiter), -1)


def count_fields(line: Column, delimiter: str = ",") -> Column:
    """Count the fields that :func:`split_fields` would return, without building the array."""
    delimiter_bytes = F.octet_length(line) - F.octet_length(
        F.replace(line, F.lit(delimiter))
    )
    return (delimiter_bytes / len(delimiter.encode())).cast("int") + 1


def field_at(line: Column, index: int, delimiter: str = ",") -> Column:
    """Return the field at a zero-based index, which must be in range. Cheaper than splitting the whole line."""
    return F.substring_index(
        F.substring_index(line, delimiter, index + 1), delimiter, -1
    )


def split_up_to_last_value(line: Column, delimiter: str = ",") -> Column:
    """Split a line, dropping trailing empty fields. The delimiter must be a single character."""
    trimmed_line = F.rtrim(line, F.lit(delimiter))
    return F.when(trimmed_line == "", F.array()).otherwise(
        split_fields(trimmed_line, delimiter)
    )


def split_quoted_fields(line: Column) -> Column:
    """Split a CSV line, preserving commas inside quoted fields. Return null if a quote is not properly closed.

    A field is quoted only if it starts with a quote. Within a quoted field, quotes are escaped by doubling.
    """
    terminated_line = F.concat(line, F.lit(","))
    fields = F.regexp_extract_all(
        terminated_line, F.lit(rf"\G({_QUOTED_OR_PLAIN_FIELD}),")
    )

    def unquote(field: Column) -> Column:
        inner = F.substring(field, 2, F.length(field) - 2)
        return F.when(
            field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    return F.when(
        terminated_line.rlike(rf"^(?:(?:{_QUOTED_OR_PLAIN_FIELD}),)++\z"),
        F.transform(fields, unquote),
    )


def named_fields(fields: Column, names: Sequence[str]) -> list[Column]:
    """Expand an array into named columns by position, using null for missing elements."""
    return [F.get(fields, index).alias(name) for index, name in enumerate(names)]


def empty_to_null(text: Column) -> Column:
    return F.when(text != "", text)
