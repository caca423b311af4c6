"""Search index sinks. Document IDs are derived from key columns, so republishing a document overwrites it."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievehouse.sinks.keyed_table import KeyedTable


class DocumentIndex(ABC):
    def publish(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Index one document per row, replacing any existing document with the same ``keys``."""
        self._write(df.withColumn("doc_id", F.sha2(F.to_json(F.struct(*keys)), 256)))

    @abstractmethod
    def documents(self, spark: SparkSession) -> DataFrame:
        """Return all indexed documents, including their ``doc_id``."""

    @abstractmethod
    def _write(self, documents_df: DataFrame) -> None:
        """Upsert documents by ``doc_id``."""


@dataclass(frozen=True)
class SearchIndex(DocumentIndex):
    """A remote index. ``options`` such as ``es.nodes`` are passed to the connector, which must be on the classpath."""

    resource: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "org.elasticsearch.spark.sql"

    def documents(self, spark: SparkSession) -> DataFrame:
        return (
            spark.read.format(self.connector)
            .options(**self.options)
            .load(self.resource)
        )

    def _write(self, documents_df: DataFrame) -> None:
        options = {
            "es.mapping.id": "doc_id",
            "es.index.auto.create": "true",
            **self.options,
        }
        documents_df.write.format(self.connector).options(**options).mode(
            "append"
        ).save(self.resource)


class FolderIndex(DocumentIndex):
    """A file-backed index that needs no server. ``fields`` is the document schema as a DDL string."""

    def __init__(self, spark: SparkSession, path: str, fields: str):
        self._table = KeyedTable(spark, path, f"{fields}, doc_id string", ["doc_id"])

    def documents(self, spark: SparkSession) -> DataFrame:
        return self._table.read()

    def _write(self, documents_df: DataFrame) -> None:
        self._table.upsert(documents_df, self._table.last_batch_id() + 1)
