import pytest
from pyspark.sql import functions as F

from sievehouse.operators.joins import Lookup, find_hot_keys
from sievehouse.runtime.session import MAX_BROADCAST_SETTING, temporary_settings
from tests.builders import create_df, largest_partition_share, get_physical_plan
from tests.comparison import assert_rows


def _create_skewed_df(spark, n_rows: int):
    """Create a DataFrame where a third of the rows have key 0 and a few have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 100 != 1, F.col("id"))
    return spark.range(n_rows).select("id", key.alias("key"))


def test_lookup_is_broadcast_only_within_size_limit(spark):
    skewed_df = _create_skewed_df(spark, 10)
    small_df, large_df = (
        create_df(spark, [(0, "x" * width)], "key bigint, name string")
        for width in (10, 1000)
    )
    with temporary_settings(spark, {MAX_BROADCAST_SETTING: "500"}):
        assert "SortMergeJoin" not in get_physical_plan(
            Lookup(small_df, ["key"]).join_to(skewed_df, ["id"])
        )
        assert "SortMergeJoin" in get_physical_plan(
            Lookup(large_df, ["key"]).join_to(skewed_df, ["id"])
        )


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_salted_join_matches_unsalted_join(spark, how, key_type):
    df = _create_skewed_df(spark, 3_000)
    lookup_rows = [
        (0, "hot"),
        (0, "hot again"),
        (2, "cold"),
        (-1, "unused"),
        (None, "keyless"),
    ]
    lookup_df = create_df(spark, lookup_rows, f"key {key_type}, name string")
    assert_rows(
        Lookup(lookup_df, ["key"]).join_to(df, ["id"], how),
        df.join(lookup_df, "key", how).collect(),
    )


@pytest.mark.usefixtures("no_broadcasts", "fixed_partitions")
def test_salting_distributes_hot_key_across_partitions(spark):
    skewed_df = _create_skewed_df(spark, 90_000)
    keys_df = spark.range(90_000).toDF("key")
    assert largest_partition_share(skewed_df.join(keys_df, "key")) > 1 / 3
    assert (
        largest_partition_share(Lookup(keys_df, ["key"]).join_to(skewed_df, ["id"]))
        < 1 / 5
    )

    weighted_lookup = Lookup(skewed_df.groupBy("key").count(), ["key"], weight="count")
    assert largest_partition_share(weighted_lookup.join_to(skewed_df, ["id"])) < 1 / 5


def test_find_hot_keys_returns_only_skewed_keys(spark):
    assert (
        find_hot_keys(
            _create_skewed_df(spark, 90_000).dropna().groupBy("key").count()
        ).count()
        == 1
    )


def test_oversized_lookup_fits_in_memory_after_pruning_unused_keys(spark):
    with temporary_settings(spark, {MAX_BROADCAST_SETTING: "1000"}):
        lookup = Lookup(spark.range(1_000).toDF("key"), ["key"])
        pruned_lookup = lookup.narrowed_to(_create_skewed_df(spark, 5))
    assert not lookup.fits_in_memory and pruned_lookup.fits_in_memory
    assert_rows(pruned_lookup.rows, [(0,), (2,), (4,)])
