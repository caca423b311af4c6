"""Tests for ranking and running aggregates."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from sievehouse.operators.ranking import most_frequent, nth_highest, top_n_per_group
from sievehouse.operators.running import (
    block_index,
    running_max,
    running_min,
    running_sum,
    with_preceding_aggregates,
    with_row_number,
)
from tests.builders import (
    evaluate,
    create_df,
    largest_partition_share,
    get_physical_plan,
)
from tests.comparison import assert_rows


def test_block_index_matches_floor_division(spark):
    positions = [-11, -10, -1, 0, 9, 10, 2**63 - 1, -(2**63)]
    assert evaluate(
        spark, lambda value: block_index(value, 10), positions, "bigint"
    ) == [p // 10 for p in positions]


def test_blockwise_running_aggregates_match_single_window(spark):
    rng = random.Random(0)
    positions = rng.sample(range(-500, 500), 400)
    rows = [
        (
            rng.choice(["a", "a", "b", None]),
            pos,
            rng.choice([None, rng.randint(-99, 99)]),
        )
        for pos in positions
    ]
    df = create_df(spark, rows, "team string, place bigint, value bigint")
    value = F.col("value")

    aggregates = {
        "total": running_sum(value),
        "most": running_max(value),
        "least": running_min(value),
    }
    actual_df = with_preceding_aggregates(
        df, ["team"], [block_index(F.col("place"), 20)], ["place"], **aggregates
    )
    window = (
        Window.partitionBy("team")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_cols = [
        F.zeroifnull(F.sum(value).over(window)),
        F.max(value).over(window),
        F.min(value).over(window),
    ]
    assert_rows(actual_df, df.select("*", *expected_cols).collect())


def test_row_numbering_distributes_single_group_across_partitions(
    spark, fixed_partitions
):
    df = spark.range(50_000).withColumn("team", F.lit("all"))
    numbered_df = with_row_number(
        df, "number", ["team"], [block_index(F.col("id"), 100)], ["id"]
    )
    assert largest_partition_share(numbered_df.filter("number > 0")) < 1 / 5
    assert numbered_df.filter("number = id + 1").count() == 50_000


def test_top_n_applies_partial_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(100).withColumn("team", F.col("id") % 2),
        ["team"],
        [F.desc("id")],
        2,
    )
    assert_rows(top_df, [(98, 0, 1), (96, 0, 2), (99, 1, 1), (97, 1, 2)])
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


def test_nth_highest_returns_all_tied_rows(spark):
    df = create_df(
        spark,
        [("a", 9), ("a", 9), ("a", 5), ("a", 5), ("a", 1), ("b", 3), ("b", None)],
        "team string, n int",
    )
    assert_rows(nth_highest(df, ["team"], "n", 2), [("a", 5), ("a", 5)])


def test_most_frequent_breaks_ties_by_lowest_code_point(spark):
    counts_df = create_df(
        spark, [("😀", 2), ("～", 2), ("a", 1)], "value string, n int"
    )
    assert counts_df.select(most_frequent("value", "n")).first()[0] == "～"
