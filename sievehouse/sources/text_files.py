"""Readers that load raw text files as line tables and word lists."""

import re
from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sievehouse import schemas
from sievehouse.operators.joins import Lookup
from sievehouse.runtime.scratch import materialize
from sievehouse.sources.streams import FILES_PER_BATCH, uri_to_path

_GLOB_METACHARACTERS = re.compile(r"[\\*?\[\]{}]")


def is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_lines(
    spark: SparkSession, paths: str | Sequence[str], *, numbered: bool = True
) -> DataFrame:
    """Read files, glob patterns or directories (recursively) as ``file_path``, ``line_no`` and ``line_text``.

    Paths ending in ``.parquet`` are already line tables; all others are read as raw text. Jobs that don't
    need exact line numbers can pass ``numbered=False`` to skip a pass over the raw files: ``line_no`` is
    then the starting byte offset of the line's input split.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    dfs = []
    if parquet_paths := [path for path in paths if is_parquet(path)]:
        dfs.append(spark.read.schema(schemas.LINES).parquet(*parquet_paths))
    if text_paths := [path for path in paths if not is_parquet(path)]:
        raw_df = spark.read.text(text_paths, recursiveFileLookup=True).selectExpr(
            "_metadata.file_path AS file_uri",
            "_metadata.file_block_start AS split_start",
            "value AS line_text",
        )
        unnumbered_df = raw_df.select(
            _file_path(), F.col("split_start").alias("line_no"), "line_text"
        )
        dfs.append(_number_lines(raw_df) if numbered else unnumbered_df)
    if not dfs:
        raise ValueError("No input paths were given.")
    return reduce(DataFrame.unionByName, dfs)


def read_listed_files(
    listing_df: DataFrame, files_per_scan: int = FILES_PER_BATCH
) -> DataFrame:
    """Read the raw files listed in ``file_path`` as lines. ``listing_df`` may be arbitrarily large, but not empty."""
    paths = (
        _GLOB_METACHARACTERS.sub(r"\\\g<0>", row.file_path)
        for row in listing_df.select("file_path").toLocalIterator()
    )
    return reduce(
        DataFrame.union,
        (
            read_lines(listing_df.sparkSession, chunk)
            for chunk in batched(paths, files_per_scan)
        ),
    )


def _number_lines(raw_df: DataFrame) -> DataFrame:
    """Assign 1-based line numbers per file, without sorting lines or shuffling a whole file into one task.

    A large file is read as multiple splits. Row IDs are consecutive within a split, so a line's number is
    its position in the split plus the line counts of all preceding splits. Row IDs depend on how the scan
    was scheduled, so the lines are materialized to keep the IDs stable across later passes.
    """
    split_key = ["file_uri", "split_start"]
    lines_df = materialize(raw_df.withColumn("row_id", F.monotonically_increasing_id()))
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_uri").orderBy("split_start")
    )
    splits_df = (
        lines_df.groupBy(*split_key)
        .agg(F.count("*").alias("n_lines"), F.max("row_id").alias("last_row_id"))
        .select(
            *split_key,
            "n_lines",
            _file_path(),
            (cumulative_lines - F.col("last_row_id")).alias("shift"),
        )
    )
    joined_df = Lookup(splits_df, split_key, weight="n_lines").join_to(
        lines_df, spread_by=["row_id"]
    )
    return joined_df.select(
        "file_path", (F.col("row_id") + F.col("shift")).alias("line_no"), "line_text"
    )


def _file_path() -> Column:
    return uri_to_path(F.col("file_uri")).alias("file_path")


def read_stopwords(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``stopword`` column from a Parquet table or a text file with one word per line."""
    if is_parquet(path):
        return spark.read.schema(schemas.STOPWORD).parquet(path)
    return spark.read.text(path).toDF("stopword").filter(F.col("stopword") != "")
