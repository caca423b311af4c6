"""Streaming sources. All start from the earliest record, include files of any age, and limit micro-batch size."""

import json
import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from sievehouse.functions.times import utc_clock_time
from sievehouse.runtime.filesystem import (
    read_small_file,
    get_directory_size,
    write_small_file,
)

FILES_PER_BATCH = 10_000

_BATCH_BYTES_PER_CORE = 128 * 1024 * 1024
_BATCH_RECORDS_PER_CORE = 1_000_000
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class Replay(NamedTuple):
    stream: DataFrame
    n_rows: int


def get_max_records_per_batch(spark: SparkSession) -> int:
    """Return the maximum number of small records per micro-batch for this cluster."""
    return _BATCH_RECORDS_PER_CORE * spark.sparkContext.defaultParallelism


def fits_one_batch(spark: SparkSession, path: str) -> bool:
    """Return whether :func:`stream_parquet` would read the whole directory in one micro-batch."""
    return get_directory_size(spark, path) <= _get_max_bytes_per_batch(spark)


def _get_max_bytes_per_batch(spark: SparkSession) -> int:
    return _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def _build_file_stream_reader(
    spark: SparkSession, **rate_limits: int
) -> DataStreamReader:
    """Build a recursive file stream reader that accepts files of any age.

    By default Spark skips files a week older than the newest it has seen, and moved files keep their timestamps.
    """
    return spark.readStream.options(
        maxFileAge="365000d", recursiveFileLookup=True, **rate_limits
    )


def _to_glob_pattern(path: str) -> str:
    """Convert a path to a glob matching only that path, because file streams reject plain single-file paths."""
    parent, slash, name = path.rstrip("/").rpartition("/")
    return f"{parent}{slash}{{{name}}}"


def stream_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream a Parquet file, or all files under a directory recursively."""
    return (
        _build_file_stream_reader(
            spark, maxBytesPerTrigger=_get_max_bytes_per_batch(spark)
        )
        .schema(schema)
        .parquet(_to_glob_pattern(path))
    )


def stream_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream the lines of text files arriving anywhere under a directory as ``line_text``."""
    return (
        _build_file_stream_reader(
            spark, maxBytesPerTrigger=_get_max_bytes_per_batch(spark)
        )
        .text(path)
        .toDF("line_text")
    )


def stream_file_listing(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream ``file_path`` and ``landed_at`` for files arriving anywhere under a directory, oldest first.

    Senders must move files in only once they are fully written. File contents are not read. An empty file belongs
    to its batch but produces no row; :func:`list_batch_files` does include it.
    """
    reader = (
        _build_file_stream_reader(spark, maxFilesPerTrigger=files_per_batch)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    landed_at = utc_clock_time(F.col("modificationTime"))
    return reader.load(path).select(
        F.col("path").alias("file_path"), landed_at.alias("landed_at")
    )


def list_batch_files(
    spark: SparkSession, checkpoint_dir: str, batch_id: int
) -> DataFrame:
    """Return ``file_path`` and ``landed_at`` for every file in a micro-batch, from the file stream's checkpoint."""

    def read_log_offset(batch: int) -> int:
        offsets = read_small_file(spark, f"{checkpoint_dir}/offsets/{batch}")
        return (
            -1 if offsets is None else json.loads(offsets.splitlines()[-1])["logOffset"]
        )

    log_offsets = list(
        range(read_log_offset(batch_id - 1) + 1, read_log_offset(batch_id) + 1)
    )
    log_names = ",".join(f"{offset},{offset}.compact" for offset in log_offsets)
    log_df = spark.read.json(
        f"{checkpoint_dir}/sources/0/{{{log_names}}}",
        "path string, timestamp bigint, batchId bigint",
    )
    columns = uri_to_path(F.col("path")), utc_clock_time(
        F.timestamp_millis("timestamp")
    )
    return (
        log_df.filter(F.col("batchId").isin(log_offsets))
        .select(*columns)
        .toDF("file_path", "landed_at")
    )


def uri_to_path(uri: Column) -> Column:
    """Percent-decode a file URI and drop an empty authority. Plus signs are preserved, not decoded as spaces."""
    return F.url_decode(
        F.replace(F.replace(uri, F.lit(":///"), F.lit(":/")), F.lit("+"), F.lit("%2B"))
    )


def stream_ticks(spark: SparkSession, path: str, n_batches: int) -> DataFrame:
    """Create a dummy stream of exactly ``n_batches`` micro-batches, for jobs that look up stored input by batch ID."""
    for batch_id in range(n_batches):
        write_small_file(spark, f"{path}/{batch_id}", "tick")
    return _build_file_stream_reader(spark, maxFilesPerTrigger=1).text(
        _to_glob_pattern(path)
    )


def replay(df: DataFrame, staging_dir: str, min_batches: int) -> Replay:
    """Stage ``df`` in a new directory and replay it as a stream of size-limited micro-batches.

    Produces at least ``min_batches`` batches unless the input has very few rows.
    """
    spark, n_rows = df.sparkSession, df.count()
    n_files = min_batches * max(min_batches, spark.sparkContext.defaultParallelism)
    df.write.option("maxRecordsPerFile", math.ceil(n_rows / n_files)).parquet(
        staging_dir
    )
    # Whole files rarely fill a batch exactly, so set the limit slightly above an even split.
    bytes_per_batch = math.ceil(
        get_directory_size(spark, staging_dir) / (min_batches - 0.5)
    )
    reader = _build_file_stream_reader(
        spark, maxBytesPerTrigger=min(bytes_per_batch, _get_max_bytes_per_batch(spark))
    )
    return Replay(reader.schema(df.schema).parquet(staging_dir), n_rows)


def stream_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    options: Mapping[str, str] | None = None,
    connector: str = "kafka",
) -> DataFrame:
    """Stream a Kafka topic as ``schemas.CHAT_RECORD`` rows. The connector must be on the classpath."""
    kafka_options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": get_max_records_per_batch(spark),
        **(options or {}),
    }
    records_df = spark.readStream.format(connector).options(**kafka_options).load()
    return records_df.select(
        F.col("partition").cast("bigint").alias("partition_no"),
        F.col("offset").alias("offset_no"),
        utc_clock_time(F.col("timestamp")).alias("sent_at"),
        F.col("value").cast("string").alias("payload"),
    )
