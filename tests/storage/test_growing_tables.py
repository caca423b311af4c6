from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from sievehouse.errors import StaleVersionError
from sievehouse.runtime.filesystem import write_small_file
from sievehouse.sinks.batch_table import BatchTable
from sievehouse.sinks.keyed_table import KeyedTable
from tests.builders import create_df, get_physical_plan, list_subfolders
from tests.comparison import assert_rows

_SCHEMA = "key string, n bigint"


def _get_input_folders(df: DataFrame) -> set[str]:
    return {Path(file).parent.name for file in df.inputFiles()}


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, values, _SCHEMA).coalesce(1)


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    return KeyedTable(spark, str(tmp_path), _SCHEMA, ["key"], max_folders=3)


def test_batch_append_is_idempotent_and_reads_skip_uncommitted_batches(
    spark, tmp_path, rows
):
    batch_table = BatchTable(spark, str(tmp_path), _SCHEMA)
    assert_rows(batch_table.read(), [])
    for batch_id in (0, 1, 1, 2):
        batch_table.append(rows(("a", batch_id)), batch_id)
    (tmp_path / "batch_id=2" / "_SUCCESS").unlink()
    assert_rows(batch_table.read(), [("a", 0, 0), ("a", 1, 1)])
    assert_rows(batch_table.read(before=1), [("a", 0, 0)])


def test_upsert_inserts_updates_and_deletes_by_key(spark, table, rows):
    table.upsert(rows(("a", 1), ("b", 1), (None, 1)), 0)
    table.upsert(
        create_df(
            spark,
            [("b", 0, True), ("c", 2, False), (None, 2, False)],
            f"{_SCHEMA}, deleted boolean",
        ),
        1,
    )
    assert_rows(table.read(), [("a", 1), ("c", 2), (None, 2)])
    assert_rows(table.read(before=1), [("a", 1), ("b", 1), (None, 1)])
    assert_rows(
        table.read(matching=create_df(spark, [("b",), (None,), (None,)], "key string")),
        [(None, 2)],
    )


def test_replays_are_idempotent_before_during_and_after_compaction(table, rows):
    for batch_id in range(5):
        for _ in range(2):
            table.add(rows(("all", 1), (f"only {batch_id}", 1)), batch_id)
    assert len(_get_input_folders(table.read())) <= 3
    assert_rows(
        table.read(), [("all", 5), *((f"only {batch_id}", 1) for batch_id in range(5))]
    )


def test_small_upserts_are_compacted_without_rewriting_large_base_folder(
    spark, tmp_path, table, rows
):
    table.upsert(spark.range(20_000).selectExpr("string(id) AS key", "id AS n"), 0)
    (base_folder,) = list_subfolders(tmp_path)
    for batch_id in range(1, 16):
        table.upsert(rows(("7", -batch_id)), batch_id)
        assert len(list_subfolders(tmp_path)) <= 6
    assert (
        base_folder in _get_input_folders(table.read())
        and len(_get_input_folders(table.read())) <= 3
    )
    assert_rows(table.read().filter("key IN ('7', '8')"), [("7", -15), ("8", 8)])


def test_partial_compaction_preserves_tombstones(spark, table, rows):
    table.upsert(spark.range(20_000).selectExpr("string(id) AS key", "id AS n"), 0)
    table.upsert(
        create_df(spark, [("7", None, True)], f"{_SCHEMA}, deleted boolean"), 1
    )
    for batch_id in range(2, 5):
        table.upsert(rows(("8", -batch_id)), batch_id)
    assert_rows(table.read().filter("key IN ('7', '8')"), [("8", -4)])


def test_key_lookup_prunes_buckets(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), _SCHEMA, ["key"], bucket_bytes=20_000)
    table.upsert(spark.range(20_000).selectExpr("string(id) AS key", "id AS n"), 0)
    table.upsert(rows(("8", -8)), 1)
    assert_rows(
        table.read(matching=rows(("7", 0), ("8", 0), (None, 0)).select("key")),
        [("7", 7), ("8", -8)],
    )
    assert len(_get_input_folders(table.read())) > 8
    assert "PartitionFilters: [isnotnull(bucket" in get_physical_plan(
        table.read(matching=rows(("7", 0)).select("key"))
    )


def test_truncated_manifest_falls_back_to_previous_batch(tmp_path, table, rows):
    for batch_id in range(4):
        table.upsert(rows(("a", batch_id)), batch_id)
    write_small_file(table.spark, f"{tmp_path}/_manifest_0.json", "[4, 3, [[")
    assert table.last_batch_id() == 2
    assert_rows(table.read(), [("a", 2)])


def test_replace_deletes_keys_missing_from_input(table, rows):
    table.upsert(rows(("a", 1), ("b", 1)), 0)
    table.replace(table.read().filter("key = 'b'"))
    table.upsert(rows(("c", 1)), 1)
    assert_rows(table.read(), [("b", 1), ("c", 1)])


def test_upsert_rejects_stale_batch_id_after_checkpoint_loss(table, rows):
    table.upsert(rows(("a", 1)), 5)
    with pytest.raises(StaleVersionError):
        table.upsert(rows(("a", 2)), 0)
