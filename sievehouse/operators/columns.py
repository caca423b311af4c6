"""Column-level DataFrame operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from sievehouse.functions.text import sanitize


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row, however often it is referenced downstream.

    Spark pushes a filter below ``withColumn`` by inlining the column's expression at every reference in the
    predicate. A generator blocks this predicate pushdown, and a single-row generator has negligible overhead.
    """
    struct_col = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(struct_col)))


def select_by_type(df: DataFrame, data_type: type[DataType]) -> DataFrame:
    """Select the columns of a given type or type family, such as ``IntegralType``."""
    return df.select(
        *(field.name for field in df.schema if isinstance(field.dataType, data_type))
    )


def sanitize_text_columns(df: DataFrame) -> DataFrame:
    """Select only the string columns and remove their special characters."""
    return df.select(
        *(
            sanitize(F.col(name)).alias(name)
            for name in select_by_type(df, StringType).columns
        )
    )


def with_missing_columns(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Add ``missing_columns``: a comma-separated list of the required columns that are null, or '' if none are."""
    missing = (F.when(F.col(name).isNull(), name) for name in required_columns)
    return df.withColumn("missing_columns", F.concat_ws(",", *missing))
