import pytest
from pyspark.sql import functions as F

from sievehouse.functions.checksums import quick_checksum
from sievehouse.functions.means import MEAN_STATE_COLUMNS, finalize_mean, to_mean_state
from tests.builders import create_df


def _compute_mean(spark, *values):
    state_df = create_df(spark, zip(values), "text string").select(
        *to_mean_state(F.col("text"))
    )
    return (
        state_df.agg(*(F.sum(name).alias(name) for name in MEAN_STATE_COLUMNS))
        .select(finalize_mean())
        .first()[0]
    )


def _compute_checksum(spark, *rows):
    return (
        create_df(spark, rows, "a string, b string")
        .select(quick_checksum(F.col("a"), F.col("b")))
        .first()
    )


def test_mathematically_equal_means_are_equal(spark):
    assert (0.1 + 0.2) / 2 != 0.15
    assert _compute_mean(spark, "0.1", "0.2") == _compute_mean(spark, "0.15")
    assert _compute_mean(spark, "1", "0", "0") == _compute_mean(
        spark, *["1", "0", "0"] * 7
    )


def test_mean_ignores_non_numeric_values(spark):
    assert _compute_mean(spark, "-20", "unknown", "41.", "+5") == -7.5
    assert _compute_mean(spark, "unknown") is None


def test_mean_includes_very_large_and_very_small_values(spark):
    assert _compute_mean(spark, "1" + "0" * 40, "0") == pytest.approx(5e39)
    assert _compute_mean(spark, "0.000000000004", "0") == pytest.approx(2e-12, abs=0)


def test_checksum_ignores_row_order_but_not_duplicates_or_nulls(spark):
    original = _compute_checksum(spark, ("x", None), ("x", None), ("y", ""))
    assert _compute_checksum(spark, ("y", ""), ("x", None), ("x", None)) == original
    assert _compute_checksum(spark, ("x", None), ("y", ""), ("y", "")) != original
    assert _compute_checksum(spark, ("x", None), (None, "x"), ("y", "")) != original
    assert _compute_checksum(spark, ("x", None), ("x", None), ("y", None)) != original
