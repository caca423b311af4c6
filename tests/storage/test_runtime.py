import pytest
from pyspark.sql import functions as F

from sievehouse.runtime.actions import WriteMetrics, run_concurrently
from sievehouse.runtime.filesystem import exists
from sievehouse.runtime.scratch import (
    drop_materialized,
    materialize,
    short_lived_tables,
)
from sievehouse.runtime.session import temporary_settings
from tests.builders import get_physical_plan


def test_materialize_writes_to_checkpoint_dir_and_truncates_lineage(spark):
    df = materialize(spark.range(10))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert df.inputFiles() and all(
        checkpoint_dir.removeprefix("file:") in path for path in df.inputFiles()
    )
    assert "Range" not in get_physical_plan(df)


def test_short_lived_tables_drops_only_tables_created_in_scope(spark):
    before_df = materialize(spark.range(1))
    with short_lived_tables(spark):
        scoped_dfs = [
            materialize(before_df),
            *run_concurrently(spark, lambda: materialize(before_df)),
        ]
    after_df = materialize(before_df)
    assert [
        exists(spark, df.inputFiles()[0]) for df in (before_df, *scoped_dfs, after_df)
    ] == [True, False, False, True]


def test_only_materialized_tables_can_be_dropped(spark, tmp_path):
    materialized_df = materialize(spark.range(1))
    materialized_df.write.parquet(f"{tmp_path}/own")
    first_file = materialized_df.inputFiles()[0]
    drop_materialized(materialized_df)
    with pytest.raises(KeyError):
        drop_materialized(spark.read.parquet(f"{tmp_path}/own"))
    assert not exists(spark, first_file) and exists(spark, f"{tmp_path}/own")


@pytest.mark.parametrize(
    ("n_rows", "expected"),
    [(5, {"total": 10, "n_odd": 2}), (0, {"total": 0, "n_odd": 0})],
)
def test_metrics_are_collected_during_write(spark, n_rows, expected):
    metrics = WriteMetrics(
        spark.range(n_rows), total=F.col("id"), n_odd=F.col("id") % 2 == 1
    )
    materialize(metrics.rows)
    assert metrics.totals() == expected


def test_run_concurrently_waits_for_other_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]


def test_temporary_settings_are_restored_after_a_failure(spark):
    settings = {"spark.sql.shuffle.partitions": "3", "spark.sievehouse.unset": "set"}
    original_values = [spark.conf.get(key, None) for key in settings]
    with pytest.raises(RuntimeError), temporary_settings(spark, settings):
        raise RuntimeError
    assert [spark.conf.get(key, None) for key in settings] == original_values
