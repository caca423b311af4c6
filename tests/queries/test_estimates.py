"""Verify that approximate queries stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

from pyspark.sql import functions as F

from sievehouse.plans.coverage import estimate_customers_per_state
from sievehouse.plans.kpis import AGE_QUANTILES
from sievehouse.queries import (
    archive,
    archive_sql,
    chat,
    chat_sql,
    curation,
    curation_sql,
    deliveries,
    deliveries_sql,
    streams,
    streams_sql,
)
from tests.comparison import assert_rows, fetch_sql_rows


def _is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def _join_results_by_key(actual: list, exact: list, n_keys: int) -> list[tuple]:
    """Join both results on their first `n_keys` columns and return pairs of non-key values.

    Each key must appear exactly once in each result.
    """
    assert Counter(row[:n_keys] for row in actual) == Counter(
        row[:n_keys] for row in exact
    )
    exact_by_key = {row[:n_keys]: row[n_keys:] for row in exact}
    return [(row[n_keys:], exact_by_key[row[:n_keys]]) for row in actual]


def test_approx_customers_per_state(spark, data_dir):
    actual = archive.approx_customers_per_state(spark, data_dir).collect()
    for estimated, exact in _join_results_by_key(
        actual, fetch_sql_rows(archive_sql.EXACT_CUSTOMERS_PER_STATE, data_dir), 2
    ):
        assert estimated[0] == exact[0] and _is_close(estimated[1], exact[1])


def test_approx_customers_per_state_when_cardinality_exceeds_sketch_size(spark):
    records_df = spark.range(1_500_000).select(
        (F.col("id") % 3).cast("string").alias("statecode"),
        F.lit("2019-10-01").cast("date").alias("businessdate"),
        (F.col("id") % 500_000).alias("custnum"),
    )
    assert all(
        _is_close(row.est_customers, 500_000)
        for row in estimate_customers_per_state(records_df).collect()
    )


def test_approx_weekly_users_and_words(spark, data_dir):
    actual = chat.approx_weekly_chat_users(spark, data_dir).collect()
    for estimated, exact in _join_results_by_key(
        actual, fetch_sql_rows(chat_sql.EXACT_WEEKLY_METRICS, data_dir), 1
    ):
        assert estimated[0] == exact[0] and all(
            map(_is_close, estimated[1:], exact[1:])
        )


def test_approx_age_quantiles(spark, data_dir):
    actual = curation.approx_age_quantiles(spark, data_dir).collect()
    for (n_ages, *estimates), (ages,) in _join_results_by_key(
        actual, fetch_sql_rows(curation_sql.SORTED_AGES, data_dir), 2
    ):
        assert (
            n_ages == len(ages)
            and estimates == sorted(estimates)
            and set(estimates) <= set(ages)
        )
        for quantile, age in zip(AGE_QUANTILES.values(), estimates, strict=True):
            assert bisect_left(ages, age) <= (quantile + 0.01) * n_ages + 1
            assert bisect_right(ages, age) >= (quantile - 0.01) * n_ages - 1


def test_approx_frequent_words(spark, data_dir):
    exact = Counter(dict(fetch_sql_rows(streams_sql.EXACT_WORD_COUNTS, data_dir)))
    actual = streams.approx_frequent_words(spark, data_dir).collect()
    total = exact.total()
    assert {word for word, count in exact.items() if count >= 0.002 * total} <= {
        row.word for row in actual
    }
    for word, estimate, n_total in actual:
        assert (
            n_total == total
            and exact[word] >= 0.001 * total
            and abs(estimate - exact[word]) <= 0.001 * total
        )


def test_export_shards_are_balanced_and_contain_each_record_once(spark, data_dir):
    exported_df = deliveries.insurance_even_export(spark, data_dir)
    assert_rows(
        exported_df.select("line_text"),
        fetch_sql_rows(deliveries_sql.DISTINCT_ACCEPTED_LINES, data_dir),
    )
    shard_sizes = Counter(row.shard_no for row in exported_df.collect())
    mean_size = shard_sizes.total() / 8
    assert set(shard_sizes) <= set(range(8))
    assert all(
        abs(shard_sizes[shard_no] - mean_size) <= 0.05 * mean_size + 100
        for shard_no in range(8)
    )
