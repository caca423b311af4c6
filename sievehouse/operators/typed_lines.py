"""Parse delimited lines with strict schema validation.

Spark's CSV reader validates only the columns a query uses, so the rows it drops as malformed vary from
query to query. Here every line is validated against the full schema, and rejected lines can be listed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from sievehouse.functions.casts import strict_cast
from sievehouse.functions.fields import (
    count_fields,
    empty_to_null,
    is_blank,
    split_fields,
)
from sievehouse.operators.columns import evaluate_once

FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"


def parse_lines(
    lines: DataFrame, schema: StructType, delimiter: str = ","
) -> DataFrame:
    """Parse ``line_text`` by position into the schema's columns and add the validation result.

    The result consists of ``reason`` (null for a valid record) and ``bad_columns``. Empty fields become null.
    """
    return parse_fields(lines, split_fields(F.col("line_text"), delimiter), schema)


def parse_fields(lines: DataFrame, fields: Column, schema: StructType) -> DataFrame:
    """Parse and validate like :func:`parse_lines`, from a ``fields`` array that is already in schema order."""
    raw_values = {
        name: empty_to_null(F.get("fields", position))
        for position, name in enumerate(schema.names)
    }
    cast_values = {
        column.name: strict_cast(F.get("fields", position), column.dataType)
        for position, column in enumerate(schema)
        if not isinstance(column.dataType, StringType)
    }
    parsed = evaluate_once(lines, fields=fields)
    if cast_values:
        parsed = evaluate_once(parsed, **cast_values)

    cast_failures = {
        name: F.col(name).isNull() & raw_values[name].isNotNull()
        for name in cast_values
    }
    reason = F.when(F.size("fields") != len(schema), FIELD_COUNT)
    for failure in cast_failures.values():
        reason = reason.when(failure, BAD_VALUE)
    bad_columns = F.concat_ws(
        ",", *(F.when(failure, name) for name, failure in cast_failures.items())
    )
    return parsed.select(
        *lines.columns,
        *(
            name if name in cast_values else raw_values[name].alias(name)
            for name in schema.names
        ),
        reason.alias("reason"),
        F.when(reason == BAD_VALUE, bad_columns).alias("bad_columns"),
    )


def get_typed_records(parsed: DataFrame) -> DataFrame:
    """Return the valid records, without the raw text and validation columns."""
    return parsed.filter(F.col("reason").isNull()).drop(
        "line_text", "reason", "bad_columns"
    )


def get_rejected_lines(parsed: DataFrame, delimiter: str = ",") -> DataFrame:
    """Return the non-blank lines that failed validation, with their field count and validation result."""
    line = F.col("line_text")
    return parsed.filter(F.col("reason").isNotNull() & ~is_blank(line)).select(
        "file_path",
        "line_no",
        count_fields(line, delimiter).alias("n_fields"),
        "reason",
        "bad_columns",
        line,
    )
