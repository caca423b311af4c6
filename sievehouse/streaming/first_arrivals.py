"""Streaming deduplication with no limit on the time between duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it. Requires update output mode.

    Streaming ``dropDuplicates`` shuffles every duplicate of a row to a single task, whereas an aggregation
    combines duplicates map-side. Spark gives all rows in a batch the same timestamp and preserves it on
    replay, so a row is new if it has been seen with only one batch timestamp.
    """
    grouped = stream.withColumn("batch_time", F.current_timestamp()).groupBy(
        *stream.columns
    )
    flagged = grouped.agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    return flagged.filter("is_new").drop("is_new")
