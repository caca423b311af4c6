"""Map file columns to a schema by header name, handling reordered, renamed, added and dropped columns."""

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sievehouse.functions.fields import is_blank, split_fields
from sievehouse.operators.columns import evaluate_once
from sievehouse.operators.envelope import (
    build_file_lookup,
    summarize_files,
    with_file_columns,
)
from sievehouse.operators.joins import Lookup
from sievehouse.operators.typed_lines import parse_fields

_LAYOUT_COLUMNS = ("header", "width", "positions")


def infer_file_layouts(
    lines: DataFrame,
    schema: StructType,
    aliases: Mapping[str, str],
    delimiter: str = ",",
) -> Lookup:
    """Infer each file's ``header``, ``width``, schema column ``positions`` and ``unknown_columns``.

    The first line is a header if it contains a schema column name or one of the ``aliases``, ignoring ASCII
    case and surrounding spaces. Files without a header get a null ``header`` and default to the schema's layout.
    Columns missing from a header have position -1.
    """
    schema_names = F.lit([name.lower() for name in schema.names])

    def normalize_column_name(field: Column) -> Column:
        name = F.translate(
            F.trim(field), string.ascii_uppercase, string.ascii_lowercase
        )
        return F.coalesce(
            *(
                F.when(name == alias.lower(), canonical.lower())
                for alias, canonical in aliases.items()
            ),
            name
        )

    header_names = F.transform(
        split_fields(F.col("first_text"), delimiter), normalize_column_name
    )
    has_header = F.arrays_overlap("first_names", schema_names)
    column_names = F.when(has_header, F.col("first_names")).otherwise(schema_names)
    return build_file_lookup(
        evaluate_once(summarize_files(lines), first_names=header_names).select(
            "file_path",
            "n_lines",
            F.when(has_header, F.col("first_text")).alias("header"),
            F.size(column_names).alias("width"),
            F.transform(
                schema_names,
                lambda name: F.array_position(column_names, name).cast("int") - 1,
            ).alias("positions"),
            F.array_except(column_names, schema_names).alias("unknown_columns"),
        )
    )


def parse_by_layout(
    lines: DataFrame, layouts: Lookup, schema: StructType, delimiter: str = ","
) -> DataFrame:
    """Parse lines like ``typed_lines.parse_lines``, using each file's layout and skipping header and blank lines."""
    data_lines = _with_layouts(
        lines.filter(~is_blank(F.col("line_text"))), layouts
    ).filter("NOT line_text <=> header")
    reordered_fields = F.array(
        *(
            F.get("as_written", F.get("positions", index))
            for index in range(len(schema))
        )
    )
    fields = F.when(F.size("as_written") == F.col("width"), reordered_fields).otherwise(
        F.array()
    )
    parsed = parse_fields(
        evaluate_once(
            data_lines, as_written=split_fields(F.col("line_text"), delimiter)
        ),
        fields,
        schema,
    )
    return parsed.select(*lines.columns, *schema.names, "reason", "bad_columns")


def _with_layouts(lines: DataFrame, layouts: Lookup) -> DataFrame:
    """Add each line's layout. If too large to broadcast, default to the most common layout and join only the rest."""
    layout_counts = (
        layouts.rows.groupBy(*_LAYOUT_COLUMNS).count().orderBy(F.desc("count"))
    )
    default_layout = None if layouts.fits_in_memory else layout_counts.first()
    if default_layout is None:
        return with_file_columns(lines, layouts)
    overrides = layouts.rows.filter(
        ~F.col("header").eqNullSafe(default_layout.header)
    ).select("file_path", *_LAYOUT_COLUMNS)
    joined = Lookup(overrides, ["file_path"]).join_to(lines, ["line_no"], "left")
    uses_default = F.col("width").isNull()
    return joined.withColumns(
        {
            name: F.when(uses_default, F.lit(default_layout[name])).otherwise(
                F.col(name)
            )
            for name in _LAYOUT_COLUMNS
        }
    )


def summarize_layouts(layouts: Lookup, schema: StructType) -> DataFrame:
    """Return each distinct header with its unknown columns, missing columns and file count."""
    missing = F.filter(
        F.lit(schema.names), lambda _, index: F.get("positions", index) < 0
    )
    return layouts.rows.groupBy(
        "header", "width", "unknown_columns", missing.alias("missing_columns")
    ).agg(F.count("*").alias("n_files"))
