"""An append-only Parquet table with idempotent batch writes."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sievehouse.operators.migration import conform_to_schema
from sievehouse.runtime.filesystem import exists, list_partition_values


class BatchTable:
    """Stores each batch in a ``batch_id=N`` partition, which is overwritten if the batch is replayed.

    Batches are written sequentially, and the latest becomes visible to readers only once it is committed.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def folder_of(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return exists(self.spark, f"{self.folder_of(batch_id)}/_SUCCESS")

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order, optionally only those less than ``before``."""
        all_ids = list_partition_values(self.spark, self.path, "batch_id")
        committed_ids = (
            all_ids[:-1] if all_ids and not self.has_batch(all_ids[-1]) else all_ids
        )
        return [
            batch_id
            for batch_id in committed_ids
            if before is None or batch_id < before
        ]

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch and read it back."""
        writer = conform_to_schema(df, self.schema).write.mode("overwrite")
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(self.folder_of(batch_id))
        return self.spark.read.schema(self.schema).parquet(self.folder_of(batch_id))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the committed rows with their ``batch_id``. Pass a batch ID as ``before`` for earlier batches only."""
        batch_ids = self.batch_ids(before)
        if len(batch_ids) < 2:
            return self.read_batches(batch_ids)
        return (
            self._reader().parquet(self.path).filter(F.col("batch_id") <= batch_ids[-1])
        )

    def read_batches(self, batch_ids: list[int]) -> DataFrame:
        """Read the given committed batches, including the ``batch_id`` column."""
        if not batch_ids:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return (
                self.spark.range(1)
                .select(*null_columns, F.col("id").alias("batch_id"))
                .limit(0)
            )
        return self._reader().parquet(*map(self.folder_of, batch_ids))

    def _reader(self) -> DataFrameReader:
        schema = StructType(list(self.schema)).add("batch_id", "long")
        return self.spark.read.schema(schema).option("basePath", self.path)
