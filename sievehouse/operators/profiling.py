"""Profile a table's schema, column statistics and data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sievehouse.operators.ranking import top_n_per_group


def _count_values(df: DataFrame) -> DataFrame:
    """Count rows as ``n_rows`` per ``column_no`` and value, for all columns in one pass.

    Values keep their data type, and therefore their sort order: there is one ``value_<i>`` column per type in
    the table, and at most one of them is non-null in each row.
    """
    dtypes = list(dict.fromkeys(column.dataType for column in df.schema))
    value_structs = [
        F.struct(
            F.lit(column_no).alias("column_no"),
            *(
                (
                    F.col(column.name)
                    if column.dataType == dtype
                    else F.lit(None).cast(dtype)
                ).alias(f"value_{index}")
                for index, dtype in enumerate(dtypes)
            ),
        )
        for column_no, column in enumerate(df.schema, start=1)
    ]
    unpivoted = df.select(F.inline(F.array(*value_structs)))
    return unpivoted.groupBy(*unpivoted.columns).agg(F.count("*").alias("n_rows"))


def _get_value_columns(counts: DataFrame) -> list[Column]:
    return [F.col(name) for name in counts.columns if name.startswith("value_")]


def _coalesce_as_string(columns: Sequence[Column]) -> Column:
    return F.coalesce(*(column.cast("string") for column in columns))


def describe_schema(df: DataFrame) -> DataFrame:
    """Return the one-based ``column_no``, ``column_name`` and ``type_name`` of each column."""
    columns = [
        F.struct(
            F.lit(column_no).alias("column_no"),
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("type_name"),
        )
        for column_no, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    return df.sparkSession.tvf.inline(F.array(*columns))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's type, exact null, empty-string and distinct counts, min/max and length statistics."""
    counts = _count_values(df)
    value_columns = _get_value_columns(counts)
    n_rows = F.col("n_rows")
    text = _coalesce_as_string(value_columns)
    stats = counts.groupBy("column_no").agg(
        F.sum(n_rows).alias("n_rows"),
        F.sum(F.when(text.isNull(), n_rows)).alias("n_null"),
        F.sum(F.when(text == "", n_rows)).alias("n_empty"),
        F.count(text).alias("n_distinct"),
        _coalesce_as_string([F.min(column) for column in value_columns]).alias(
            "min_value"
        ),
        _coalesce_as_string([F.max(column) for column in value_columns]).alias(
            "max_value"
        ),
        F.max(F.length(text)).alias("max_length"),
        F.sum(F.length(text) * n_rows).alias("total_length"),
    )
    profile = describe_schema(df).join(stats, "column_no", "left")
    return profile.fillna(
        0, ["n_rows", "n_null", "n_empty", "n_distinct", "total_length"]
    )


def find_most_frequent_values(
    df: DataFrame, columns: Sequence[str], n: int
) -> DataFrame:
    """Return the ``n`` most frequent values of each column, including null, with their fraction of all rows."""
    counts = _count_values(df.select(*columns))
    named_counts = counts.select(
        F.element_at(F.lit(list(columns)), F.col("column_no")).alias("column_name"),
        _coalesce_as_string(_get_value_columns(counts)).alias("key_value"),
        "n_rows",
    )
    row_share = F.col("n_rows") / df.select(F.count("*")).scalar()
    top_values = top_n_per_group(
        named_counts, ["column_name"], [F.desc("n_rows"), "key_value"], n
    )
    return top_values.select(
        "column_name", "rank_no", "key_value", "n_rows", row_share.alias("row_share")
    )


def get_partition_sizes(df: DataFrame) -> DataFrame:
    """Return ``n_rows`` per non-empty Spark partition, to detect skew or verify a repartition."""
    return df.groupBy(F.spark_partition_id().alias("partition_no")).agg(
        F.count("*").alias("n_rows")
    )


def simulate_partition_sizes(
    df: DataFrame, columns: Sequence[str], n_partitions: int
) -> DataFrame:
    """Predict :func:`get_partition_sizes` for hash partitioning by each of ``columns``, without repartitioning.

    ``load`` is a partition's size relative to a uniform distribution.
    """
    assignments = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.pmod(F.hash(name), F.lit(n_partitions)).alias("partition_no"),
        )
        for name in columns
    ]
    mean_size = F.sum("n_rows").over(Window.partitionBy("column_name")) / n_partitions
    return (
        df.select(F.inline(F.array(*assignments)))
        .groupBy("column_name", "partition_no")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("load", F.col("n_rows") / mean_size)
    )
