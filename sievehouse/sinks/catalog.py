"""Catalog table sinks. Each writer overwrites the table and returns the rows read back from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from sievehouse.operators.migration import conform_to_schema
from sievehouse.runtime.filesystem import exists, write_small_file
from sievehouse.sinks.files import lossless_csv_options


def write_managed_table(df: DataFrame, table: str) -> DataFrame:
    """Overwrite the data and schema of a Parquet table stored under its database's directory."""
    writer = df.write.format("parquet").mode("overwrite")
    writer.saveAsTable(table, **_prepare_table_location(df.sparkSession, table))
    return df.sparkSession.table(table)


def create_table_if_absent(spark: SparkSession, table: str, schema: StructType) -> None:
    """Create a Parquet table in the catalog if it does not already exist."""
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(
            table,
            source="parquet",
            schema=schema,
            **_prepare_table_location(spark, table),
        )


def _prepare_table_location(spark: SparkSession, table: str) -> dict[str, str]:
    """Return the options needed to create a table at its default location.

    Spark's in-memory catalog loses table metadata when the session ends, and then refuses to create a table over the
    leftover files. A marker file next to the directory records that this library owns it, and only marked
    directories are reused.
    """
    database, _, name = table.replace("`", "").lower().rpartition(".")
    database_path = spark.catalog.getDatabase(
        database or spark.catalog.currentDatabase()
    ).locationUri
    table_path = f"{database_path}/{name}"
    marker_path = f"{database_path}/_{name}.sievehouse"
    is_managed = (
        spark.catalog.tableExists(table)
        and spark.catalog.getTable(table).tableType == "MANAGED"
    )
    if is_managed or not exists(spark, table_path):
        write_small_file(spark, marker_path, "")
        return {}
    return {"path": table_path} if exists(spark, marker_path) else {}


def write_external_table(
    df: DataFrame, table: str, location: str, *, delimiter: str = ","
) -> DataFrame:
    """Overwrite an external CSV table, creating it at ``location`` if it does not exist."""
    catalog = df.sparkSession.catalog
    if not catalog.tableExists(table):
        options = lossless_csv_options(delimiter, header=False)
        # Readers strip a byte order mark at the start of a file, so a leading string column must be quoted.
        options["quoteAll"] = str(isinstance(df.schema[0].dataType, StringType)).lower()
        catalog.createTable(
            table, path=location, source="csv", schema=df.schema, **options
        )
    return overwrite_table(df, table)


def overwrite_table(df: DataFrame, table: str) -> DataFrame:
    """Overwrite the rows of an existing table. Columns are matched by name, never by position."""
    spark = df.sparkSession
    conform_to_schema(df, spark.table(table).schema).write.insertInto(
        table, overwrite=True
    )
    return spark.table(table)
