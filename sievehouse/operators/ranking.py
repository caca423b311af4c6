"""Select the top-ranked rows of each group.

Spark applies a rank limit within each partition before the shuffle, so only a few rows of a skewed
group reach the task that ranks it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a one-based ``rank_no``."""
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= n)


def nth_highest(
    df: DataFrame, group_by: Sequence[str], column: str, n: int
) -> DataFrame:
    """Return all rows with their group's ``n``-th highest distinct value of ``column``, ignoring nulls."""
    rank = F.dense_rank().over(Window.partitionBy(*group_by).orderBy(F.desc(column)))
    ranked = df.filter(F.col(column).isNotNull()).withColumn("value_rank", rank)
    return ranked.filter(F.col("value_rank") == n).drop("value_rank")


def most_frequent(value_column: str, count_column: str) -> Column:
    """Return an aggregate expression for the value with the highest count. Ties go to the smallest value."""
    return F.min(
        F.struct(
            (-F.col(count_column)).alias("rarity"), F.col(value_column).alias("value")
        )
    )["value"]
