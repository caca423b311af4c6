"""Running aggregates over ordered groups that are too large for one task.

A window function processes an entire group in one task. Here the caller splits each group into *blocks* of
consecutive rows. Windows run within each block, and across one summary row per block.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POSITIONS_PER_BLOCK = 16_384


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` and a function to combine two partial results, either of which may be null."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least)


def block_index(position: Column, size: int = POSITIONS_PER_BLOCK) -> Column:
    """Return the index of the block containing ``position``, using floor division by ``size``."""
    return F.call_function("div", position, F.lit(size)) - (position % size < 0).cast(
        "bigint"
    )


def with_preceding_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    block_by: Sequence[Column],
    order_by: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add aggregates over the rows that precede each row in its group.

    Rows are ordered by ``block_by``, ascending with nulls first, then by ``order_by``; the combined ordering
    must have no ties. ``df`` is read twice, so materialize it if it is expensive to compute.
    """
    group_key = F.struct(*group_by).alias("group")
    block_key = F.struct(
        *(part.alias(f"part_{index}") for index, part in enumerate(block_by))
    ).alias("number")
    blocked = df.withColumn("block", F.struct(group_key, block_key))

    preceding_frame = (Window.unboundedPreceding, -1)
    row_window = (
        Window.partitionBy("block").orderBy(*order_by).rowsBetween(*preceding_frame)
    )
    block_window = (
        Window.partitionBy("block.group")
        .orderBy("block.number")
        .rowsBetween(*preceding_frame)
    )

    within_blocks = blocked.withColumns(
        {
            name: agg.aggregate(agg.value).over(row_window)
            for name, agg in aggregates.items()
        }
    )
    summaries = blocked.groupBy("block").agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    prefix_aggs = [
        agg.aggregate(F.col(name)).over(block_window).alias(name)
        for name, agg in aggregates.items()
    ]
    return within_blocks.join(
        summaries.select("block", F.struct(*prefix_aggs).alias("carried")), "block"
    ).select(
        *df.columns,
        *(
            agg.combine(F.col(name), F.col("carried")[name]).alias(name)
            for name, agg in aggregates.items()
        ),
    )


def with_row_number(
    df: DataFrame,
    name: str,
    group_by: Sequence[str],
    block_by: Sequence[Column],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add a one-based row number within each group, ordered as in :func:`with_preceding_aggregates`."""
    counted = with_preceding_aggregates(
        df, group_by, block_by, order_by, **{name: running_sum(F.lit(1))}
    )
    return counted.withColumn(name, F.col(name) + 1)
