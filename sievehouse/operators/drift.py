"""Measure per-column distribution drift between two tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievehouse.functions.fields import empty_to_null
from sievehouse.runtime.actions import WriteMetrics
from sievehouse.runtime.scratch import materialize


def compute_column_drift(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return null rates, added and removed value counts, and total variation ``distance`` per ``column_name``.

    Empty strings are treated as null, and duplicate rows are counted. All metrics are exact and computed in a
    single pass over each table. Returns no rows if either table is empty.
    """

    def unpivot_columns(df: DataFrame, is_new: bool) -> DataFrame:
        values = [
            empty_to_null(F.col(name).cast("string")).alias(name) for name in columns
        ]
        return df.select(*values, F.lit(is_new).alias("is_new")).unpivot(
            "is_new", None, "column_name", "value"
        )

    n_old = F.col("n_old")
    n_new = F.col("n_new")
    is_null = F.col("value").isNull()
    by_value = (
        unpivot_columns(old_df, False)
        .union(unpivot_columns(new_df, True))
        .groupBy("column_name", "value")
    )
    aggregated = by_value.agg(
        F.count_if(~F.col("is_new")).alias("n_old"), F.count_if("is_new").alias("n_new")
    )
    metrics = WriteMetrics(aggregated, old=n_old, new=n_new)
    value_counts = materialize(metrics.rows)
    n_old_rows, n_new_rows = (
        metrics.totals()[side] // len(columns) for side in ("old", "new")
    )

    is_added = ~is_null & (n_old == 0)
    is_removed = ~is_null & (n_new == 0)
    return (
        value_counts.filter(F.lit(n_old_rows > 0 and n_new_rows > 0))
        .groupBy("column_name")
        .agg(
            (F.sum(n_old * is_null.cast("int")) / n_old_rows).alias("old_null_share"),
            (F.sum(n_new * is_null.cast("int")) / n_new_rows).alias("new_null_share"),
            F.count_if(is_added).alias("n_new_values"),
            F.count_if(is_removed).alias("n_gone_values"),
            (F.sum(n_new * is_added.cast("int")) / n_new_rows).alias("new_share"),
            (F.sum(F.abs(n_old / n_old_rows - n_new / n_new_rows)) / 2).alias(
                "distance"
            ),
        )
    )
