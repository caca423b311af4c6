"""Classify the lines of delimited files so that every input line is accounted for."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievehouse.functions.fields import count_fields, field_at, is_blank
from sievehouse.functions.text import source_name
from sievehouse.operators.columns import evaluate_once

HEADER = "header"
FOOTER = "footer"
BLANK = "blank"
RAGGED = "ragged"
EMPTY_KEY = "empty_key"
ACCEPTED = "accepted"
LINE_CLASSES = (HEADER, FOOTER, BLANK, RAGGED, EMPTY_KEY, ACCEPTED)


def classify_lines(
    lines: DataFrame, n_fields: int, key_positions: Sequence[int], delimiter: str = ","
) -> DataFrame:
    """Replace the header and footer flags with ``line_class``, the first matching class in ``LINE_CLASSES``.

    A line is ragged if its field count differs from ``n_fields``. ``key_positions`` are the zero-based
    indexes of the fields that must not be empty.
    """
    line = F.col("line_text")
    line_class = (
        F.when(F.col("is_header"), HEADER)
        .when(F.col("is_footer"), FOOTER)
        .when(is_blank(line), BLANK)
        .when(count_fields(line, delimiter) != n_fields, RAGGED)
    )
    for position in key_positions:
        line_class = line_class.when(
            field_at(line, position, delimiter) == "", EMPTY_KEY
        )
    return evaluate_once(lines, line_class=line_class.otherwise(ACCEPTED)).drop(
        "is_header", "is_footer"
    )


def filter_by_line_class(classified: DataFrame, line_class: str) -> DataFrame:
    return classified.filter(F.col("line_class") == line_class).drop("line_class")


def count_lines(classified: DataFrame, itemize: str | None = None) -> DataFrame:
    """Count the lines per file and class as ``n_lines``.

    Lines of class ``itemize`` get one row each and keep their ``line_no`` and ``line_text``, so one small
    table can feed both the ledger and the reject report.
    """
    detail_names = () if itemize is None else ("line_no", "line_text")
    detail_columns = [
        F.when(F.col("line_class") == itemize, F.col(name)).alias(name)
        for name in detail_names
    ]
    return classified.groupBy("file_path", "line_class", *detail_columns).agg(
        F.count("*").alias("n_lines")
    )


def describe_rejects(ragged_lines: DataFrame, delimiter: str = ",") -> DataFrame:
    """Return each ragged line's location, field count and first field so the data provider can find it."""
    line = F.col("line_text")
    return ragged_lines.select(
        "file_path",
        "line_no",
        source_name(F.col("file_path")).alias("source_name"),
        count_fields(line, delimiter).alias("n_fields"),
        field_at(line, 0, delimiter).alias("first_field"),
    )


def build_line_ledger(counts: DataFrame, listing: DataFrame | None = None) -> DataFrame:
    """Pivot the output of :func:`count_lines` into total and per-class line counts for each file.

    Files that appear only in ``listing`` get zero counts. ``n_removed`` counts the lines that are neither
    accepted records nor records with an empty key.
    """
    if listing is not None:
        counts = counts.unionByName(
            listing.select("file_path", F.lit(0).alias("n_lines")),
            allowMissingColumns=True,
        )
    class_counts = [
        F.sum(F.when(F.col("line_class") == name, F.col("n_lines")).otherwise(0)).alias(
            f"n_{name}"
        )
        for name in LINE_CLASSES
    ]
    return (
        counts.groupBy("file_path")
        .agg(F.sum("n_lines").alias("n_raw"), *class_counts)
        .withColumn(
            "n_removed", F.col("n_raw") - F.col("n_empty_key") - F.col("n_accepted")
        )
    )
