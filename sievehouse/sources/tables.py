"""Readers for the input tables in a data directory, each a Parquet file or directory named ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from sievehouse import schemas
from sievehouse.sources.streams import stream_parquet

TABLE_SCHEMAS = {
    "insurance_lines": schemas.LINES,
    "insurance_files": schemas.FILE_LISTING,
    "insurance_archive": schemas.INSURANCE_RECORD,
    "cust_state_lines": schemas.LINES,
    "chat_records": schemas.CHAT_RECORD,
    "chat_word_history": schemas.CHAT_WORD,
    "stopwords": schemas.STOPWORD,
}


def get_table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its schema from ``TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream, including files added later."""
    return stream_parquet(spark, get_table_path(data_dir, name), TABLE_SCHEMAS[name])
