"""File sinks. Each writer overwrites its output directory; returned DataFrames are read back from that output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, Window
from pyspark.sql import functions as F

from sievehouse.runtime.actions import WriteMetrics
from sievehouse.runtime.session import get_shuffle_partitions

# CSV readers need a null sentinel that no real value can equal, or they also parse "" as null.
# U+FFFF is reserved by Unicode for sentinels like this.
NULL_MARKER = "\\N\uffff"

_BYTE_ORDER_MARK = "\ufeff"
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def lossless_csv_options(delimiter: str, *, header: bool) -> dict[str, str]:
    """Return CSV options that round-trip quotes, delimiters, newlines, surrounding whitespace and empty strings."""
    return {
        "sep": delimiter,
        "header": str(header).lower(),
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nullValue": NULL_MARKER,
        **_TIMESTAMP_FORMAT_OPTIONS,
    }


def _build_overwrite_writer(
    df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
    )


def _build_reader(df: DataFrame) -> DataFrameReader:
    return df.sparkSession.read.schema(df.schema)


def write_parquet(
    df: DataFrame,
    path: str,
    *,
    partition_by: Sequence[str] = (),
    n_files: int | None = None
) -> DataFrame:
    """Write Parquet, partitioned by ``partition_by``. ``n_files`` limits write parallelism, not upstream stages."""
    _build_overwrite_writer(
        df if n_files is None else df.repartition(n_files), partition_by
    ).parquet(path)
    return _build_reader(df).parquet(path).select(*df.columns)


def write_partitioned_parquet(df: DataFrame, path: str, column: str) -> DataFrame:
    """Write Parquet partitioned by ``column``, rebalanced so small partitions get one file and skewed ones several."""
    return write_parquet(df.hint("rebalance", column), path, partition_by=[column])


def write_json(df: DataFrame, path: str) -> DataFrame:
    """Write JSON Lines with microsecond-precision timestamps."""
    _build_overwrite_writer(df).options(**_TIMESTAMP_FORMAT_OPTIONS).json(path)
    return _build_reader(df).options(**_TIMESTAMP_FORMAT_OPTIONS).json(path)


def write_csv(
    df: DataFrame, path: str, *, delimiter: str = ",", header: bool = True
) -> DataFrame:
    """Write CSV, encoding null as an empty field and the empty string as ``""``."""
    options = lossless_csv_options(delimiter, header=header)
    _build_overwrite_writer(df).options(**options).option("nullValue", "").csv(path)
    return _build_reader(df).options(**options).csv(path)


def write_text(df: DataFrame, path: str, *, partition_by: Sequence[str] = ()) -> None:
    """Write the single non-partition column verbatim as plain text, one row per line."""
    _build_overwrite_writer(df, partition_by).text(path)


def write_lines(
    df: DataFrame, path: str, *, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write an all-string DataFrame with :func:`write_text` and read it back losslessly.

    Readers strip a byte order mark (BOM) at the start of a file, so the rare lines that begin with one are written
    to separate files prefixed with an extra BOM.
    """
    (text_col,) = (name for name in df.columns if name not in partition_by)
    has_bom = F.col(text_col).startswith(_BYTE_ORDER_MARK)
    metrics = WriteMetrics(df, n_lines=F.lit(1), n_marked=has_bom)
    write_text(metrics.rows.filter(~has_bom), path, partition_by=partition_by)
    if metrics.totals()["n_marked"]:
        n_writers = get_shuffle_partitions(df.sparkSession)
        bom_df = df.filter(has_bom).withColumn(
            "writer", F.pmod(F.hash(text_col), F.lit(n_writers))
        )
        is_first_line = (
            F.row_number().over(
                Window.partitionBy(*partition_by, "writer").orderBy(text_col)
            )
            == 1
        )
        escaped_line = F.concat(
            F.when(is_first_line, _BYTE_ORDER_MARK).otherwise(""), F.col(text_col)
        ).alias(text_col)
        writer = (
            bom_df.repartitionById(n_writers, "writer")
            .select(escaped_line, *partition_by)
            .write
        )
        writer.mode("append").option("maxRecordsPerFile", 0).partitionBy(
            *partition_by
        ).text(path)
    written_df = _build_reader(df).text(path).select(*df.columns)
    # Empty output has no partition directories, so Spark would treat the partition columns as extra data columns.
    return written_df if metrics.totals()["n_lines"] else written_df.limit(0)
