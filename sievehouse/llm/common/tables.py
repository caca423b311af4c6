"""Helpers for deduplicating corpus rows by id and materializing intermediate results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sievehouse.runtime.scratch import materialize
from sievehouse.runtime.session import temporary_settings

_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each batch is copied several times between the JVM and Python, so the 64 MB default is expensive for text.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.compression.codec": "zstd",
}


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory, clean up its shuffle files, and return the stored table."""
    with temporary_settings(df.sparkSession, _MATERIALIZE_CONF):
        return materialize(df)


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new, persistent Parquet directory using the same settings as :func:`store`."""
    with temporary_settings(df.sparkSession, _MATERIALIZE_CONF):
        df.write.mode("errorifexists").parquet(path)


def text_or_empty(col_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(col_name), F.lit(""))


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep one row per id, choosing the greatest ``content_col`` value.

    The duplicate check reads only the id column, so the content is not shuffled when ids are already unique.
    """
    non_null_df = df.filter(F.col(id_col).isNotNull())
    if (
        non_null_df.select(F.col(id_col).alias("id"))
        .groupBy("id")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return non_null_df
    struct_df = non_null_df.select(F.struct("*").alias("row"))
    sort_key = F.struct(struct_df.row[content_col], F.to_json("row"))
    return (
        struct_df.groupBy(struct_df.row[id_col])
        .agg(F.max_by("row", sort_key).alias("kept"))
        .select("kept.*")
    )


def encode_documents(documents_df: DataFrame) -> DataFrame:
    """Return one row per ``doc_id`` with ``text`` encoded as UTF-8 bytes. Null text becomes empty."""
    deduplicated_df = deduplicate_by_id(documents_df.select("doc_id", "text"))
    return deduplicated_df.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
    )


def count_text_bytes(df: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return df.select(F.sum(F.octet_length("text"))).first()[0] or 0
