"""Fallback parsing for comma-separated lines that have the wrong number of fields."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievehouse.functions.fields import (
    split_fields,
    split_quoted_fields,
    split_up_to_last_value,
)
from sievehouse.operators.columns import evaluate_once


def repair_lines(ragged_lines: DataFrame, n_fields: int) -> DataFrame:
    """Add ``repair``, the first parsing strategy that yields ``n_fields`` fields, and the resulting ``fields``.

    ``quoted`` ignores commas inside quotes, ``trailing`` drops extra trailing empty fields, and
    ``tilde`` uses '~' as the delimiter. Both columns are null if no strategy succeeds.
    """
    line = F.col("line_text")
    extra_fields_empty = F.size(split_up_to_last_value(line)) <= n_fields
    strategies = {
        "quoted": split_quoted_fields(line),
        "trailing": F.when(
            extra_fields_empty, F.slice(split_fields(line), 1, n_fields)
        ),
        "tilde": split_fields(line, "~"),
    }
    is_valid = {name: F.array_size(name) == n_fields for name in strategies}
    return evaluate_once(ragged_lines, **strategies).select(
        *ragged_lines.columns,
        F.coalesce(*(F.when(is_valid[name], name) for name in strategies)).alias(
            "repair"
        ),
        F.coalesce(*(F.when(is_valid[name], F.col(name)) for name in strategies)).alias(
            "fields"
        ),
    )
