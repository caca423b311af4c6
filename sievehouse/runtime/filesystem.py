"""Hadoop FileSystem helpers for operations the DataFrame API lacks, on any storage Spark supports."""

import re
from contextlib import closing

from pyspark.sql import SparkSession


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def get_directory_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def list_partition_values(
    spark: SparkSession, base_path: str, column: str
) -> list[int]:
    """Return the integer values of the ``column=N`` partitions under ``base_path``, in ascending order."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, base_path)
    if not filesystem.exists(hadoop_path):
        return []
    statuses = filesystem.listStatus(hadoop_path)
    # Fetch the listing as a single string, because one JVM call per entry is slow.
    apache = spark.sparkContext._jvm.org.apache
    listing = apache.commons.lang3.ArrayUtils.toString(
        apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    )
    return sorted(map(int, re.findall(rf"/{column}=(-?[0-9]+)(?:,|}}$)", listing)))


def read_small_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    with closing(filesystem.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(filesystem.create(hadoop_path, True)) as stream:
        stream.write(text.encode())
