"""Database table sinks that each job run appends to."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievehouse.errors import ReconciliationError

_MAX_ATTEMPTS = 3


@dataclass(frozen=True)
class DatabaseTable(ABC):
    """An append-only table whose rows are tagged with the run that wrote them."""

    name: str

    @abstractmethod
    def append(self, df: DataFrame) -> None:
        """Append rows, creating the table if it does not exist."""

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read the rows from all runs."""

    def append_run(self, df: DataFrame, run_id: int) -> DataFrame:
        """Append rows under a new ``run_id`` and read them back. The input rows must be distinct."""
        self.append(df.withColumn("run_id", F.lit(run_id).cast("bigint")))
        return (
            self.read(df.sparkSession)
            .filter(F.col("run_id") == run_id)
            .select(*df.columns)
        )


@dataclass(frozen=True)
class JdbcTable(DatabaseTable):
    """A relational table accessed over JDBC. Pass ``user`` and ``password`` in the connection ``properties``."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8
    rows_per_insert: int = 10_000

    def append(self, df: DataFrame) -> None:
        writer = df.repartition(self.max_connections, *df.columns).write.option(
            "batchsize", self.rows_per_insert
        )
        writer.jdbc(
            self.url, self.name, mode="append", properties=dict(self.properties)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.jdbc(self.url, self.name, properties=dict(self.properties))

    def append_run(self, df: DataFrame, run_id: int) -> DataFrame:
        """Append rows exactly once under a new ``run_id`` and read them back. The input rows must be distinct.

        If an executor is lost just after committing, the task retry inserts its rows again. When duplicates are
        detected, the run is deleted from the table and rewritten.
        """
        for _ in range(_MAX_ATTEMPTS):
            written_df = super().append_run(df, run_id)
            if (
                written_df.groupBy(*df.columns)
                .agg(F.count("*").alias("n_copies"))
                .filter("n_copies > 1")
                .isEmpty()
            ):
                return written_df
            self._delete_run(df.sparkSession, run_id)
        raise ReconciliationError(
            f"Run {run_id} had repeated rows in {self.name} after each of {_MAX_ATTEMPTS} tries."
        )

    def _delete_run(self, spark: SparkSession, run_id: int) -> None:
        jvm = spark.sparkContext._jvm
        jdbc_properties = jvm.java.util.Properties()
        jdbc_properties.putAll(dict(self.properties))
        column = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier("run_id")
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, jdbc_properties)
        ) as connection:
            connection.createStatement().executeUpdate(
                f"DELETE FROM {self.name} WHERE {column} = {run_id:d}"
            )


@dataclass(frozen=True)
class CatalogTable(DatabaseTable):
    """An external Parquet table in the Spark catalog. Its data at ``location`` survives loss of catalog metadata."""

    location: str

    def append(self, df: DataFrame) -> None:
        catalog = df.sparkSession.catalog
        if not catalog.tableExists(self.name):
            catalog.createTable(
                self.name, path=self.location, source="parquet", schema=df.schema
            )
        df.write.format("parquet").mode("append").saveAsTable(self.name)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.name)


def create_embedded_table(spark: SparkSession, name: str) -> JdbcTable:
    """Return a table backed by an in-memory Derby database in the driver JVM. Works in local mode only."""
    # Derby would otherwise leave a log file in the working directory.
    spark.sparkContext.setSystemProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return JdbcTable(name, "jdbc:derby:memory:sievehouse;create=true")
