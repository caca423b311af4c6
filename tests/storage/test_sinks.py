from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from sievehouse.errors import SchemaMismatchError
from sievehouse.queries.defaults import get_configured_index, create_scratch_publication
from sievehouse.runtime.scratch import create_scratch_database, new_scratch_path
from sievehouse.runtime.session import temporary_settings
from sievehouse.sinks.catalog import overwrite_table, write_managed_table
from sievehouse.sinks.database import CatalogTable, JdbcTable, create_embedded_table
from sievehouse.sinks.files import write_csv, write_parquet, write_partitioned_parquet
from sievehouse.sinks.search_index import FolderIndex, SearchIndex
from tests.builders import create_df, list_subfolders
from tests.comparison import assert_rows

_NULL_LIKE_VALUES = [None, "", " ", "NULL", "\\N"]
_SPECIAL_CHARACTER_VALUES = [
    " a ",
    '"',
    '""',
    'a"b',
    "\\",
    '\\"',
    ",",
    "~",
    "#",
    "\n",
    "\r",
    "a\r\nb",
]


def test_edge_case_values_round_trip_through_every_publication_target(spark):
    texts = [
        *_NULL_LIKE_VALUES,
        *_SPECIAL_CHARACTER_VALUES,
        "\x00",
        "\ufeffa",
        "😀",
        "x" * 100_000,
    ]
    rows = [
        (text, date(1, 1, 1), datetime(2019, 3, 10, 2, 30, 0, 1), text)
        for text in texts
    ] + [(None,) * 4]
    df = create_df(
        spark, rows, "first string, day date, time timestamp_ntz, last string"
    ).repartition(len(rows) * 2)
    publication = create_scratch_publication(spark)
    publication.replace_with(df.union(df))
    for published_df in publication.replace_with(df).values():
        assert_rows(published_df, rows)


@given(
    st.lists(
        st.tuples(*[st.none() | st.text(alphabet='a ,~"\\\r\n\t#', max_size=5)] * 2),
        min_size=50,
    )
)
def test_arbitrary_text_round_trips_through_csv(spark, rows):
    assert_rows(
        write_csv(
            create_df(spark, rows, "a string, b string"),
            new_scratch_path(spark, "csv"),
            delimiter="~",
        ),
        rows,
    )


def test_rerun_removes_stale_partitions_even_in_dynamic_overwrite_mode(spark, tmp_path):
    with temporary_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        for day in ("01", "02"):
            result_df = write_partitioned_parquet(
                create_df(spark, [(day, 1)], "day string, n int"), str(tmp_path), "day"
            )
    assert list_subfolders(tmp_path) == ["day=02"]
    assert_rows(result_df, [("02", 1)])


def test_output_file_count_is_configurable(spark, tmp_path):
    assert (
        len(write_parquet(spark.range(100), str(tmp_path), n_files=3).inputFiles()) == 3
    )


def test_overwrite_table_matches_columns_by_name_and_rejects_schema_mismatch(spark):
    table_name = f"{create_scratch_database(spark)}.pairs"
    write_managed_table(create_df(spark, [], "a string, b string"), table_name)
    overwrite_table(create_df(spark, [("b", "a")], "B string, A string"), table_name)
    with pytest.raises(SchemaMismatchError):
        overwrite_table(
            create_df(spark, [("x", "y")], "a string, c string"), table_name
        )
    assert_rows(spark.table(table_name), [("a", "b")])


@pytest.mark.parametrize("kind", ["jdbc", "catalog"])
def test_append_run_preserves_rows_from_earlier_runs(spark, tmp_path, kind):
    table = (
        create_embedded_table(spark, "runs")
        if kind == "jdbc"
        else CatalogTable("runs", str(tmp_path))
    )
    rows = [(1 / 3, "Bêta 😀"), (None, None), (1.0, "a"), (1.0, "a ")]
    for run_id in (1, 2):
        assert_rows(
            table.append_run(
                create_df(spark, rows, "mean double, name string"), run_id
            ),
            rows,
        )
    assert table.read(spark).count() == 2 * len(rows)


def test_append_run_removes_duplicates_from_task_retries(spark, monkeypatch):
    table = create_embedded_table(spark, "retried")
    df = create_df(spark, [(1,), (2,)], "n int")
    append = JdbcTable.append
    table.append_run(df, 1)

    def append_with_simulated_retry(self, batch_df):
        monkeypatch.undo()
        append(self, batch_df.union(batch_df.limit(1)))

    monkeypatch.setattr(JdbcTable, "append", append_with_simulated_retry)
    table.append_run(df, 2)
    assert_rows(table.read(spark), [(1, 1), (2, 1), (1, 2), (2, 2)])


def test_jdbc_table_repr_omits_credentials():
    # The URL and password are dummy test values.
    table = JdbcTable(
        "kpis",
        "jdbc:mysql://db.example/reports?password=not-real",
        {"password": "not-real"},
    )
    assert "not-real" not in repr(table)


def test_document_ids_are_deterministic_and_unique_per_key(spark, tmp_path):
    index = SearchIndex(str(tmp_path), connector="json")
    keys = [(1, "23"), (12, "3"), (None, "1"), (1, None), (1, "")]
    for count in (1, 2):
        index.publish(
            create_df(
                spark, [(*key, count) for key in keys], "id int, word string, n int"
            ),
            ["id", "word"],
        )
    assert_rows(
        spark.read.json(str(tmp_path)).groupBy("doc_id").sum("n").drop("doc_id"),
        [(3,)] * len(keys),
    )


def test_publish_upserts_documents_by_key(spark, tmp_path):
    index = FolderIndex(spark, str(tmp_path), "id int, n int")
    for rows in ([(1, 5), (None, 5)], [(1, 2)]):
        index.publish(create_df(spark, rows, "id int, n int"), ["id"])
    assert_rows(index.documents(spark).drop("doc_id"), [(1, 2), (None, 5)])


def test_search_index_is_configured_from_spark_settings(spark):
    settings = {
        "spark.sievehouse.index.resource": "words",
        "spark.sievehouse.index.es.nodes": "search.example",
    }
    with temporary_settings(spark, settings):
        assert get_configured_index(spark) == SearchIndex(
            "words", {"es.nodes": "search.example"}
        )
    assert get_configured_index(spark) is None
