"""A fixed-size sketch for finding frequent items (heavy hitters) in arbitrarily large data.

This is the mergeable form of the Misra-Gries summary (Agarwal et al., 2012). With ``capacity`` counters,
counts are never overestimated and are underestimated by at most 1 / (``capacity`` + 1) of the total count,
regardless of how the data is batched.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievehouse.runtime.scratch import materialize


def summarize_counts(
    counts: DataFrame, item_col: str, count_col: str, capacity: int
) -> DataFrame:
    """Reduce counts to at most ``capacity`` items, plus a null item holding the remainder to preserve the total.

    To update an existing summary, pass in its union with the new counts.
    """
    totals = materialize(
        counts.groupBy(item_col).agg(F.sum(count_col).alias(count_col))
    )
    top_counts = (
        totals.dropna().select(count_col).orderBy(F.desc(count_col)).take(capacity + 1)
    )
    threshold = top_counts[capacity][0] if len(top_counts) > capacity else 0

    adjusted_count = F.when(
        F.col(item_col).isNotNull() & (F.col(count_col) > threshold),
        F.col(count_col) - threshold,
    )
    remainder = F.zeroifnull(F.sum(F.col(count_col) - F.zeroifnull(adjusted_count)))
    return (
        totals.select(item_col, adjusted_count.alias(count_col))
        .dropna()
        .union(totals.select(F.lit(None), remainder))
    )
