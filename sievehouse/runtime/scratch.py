"""Scratch storage for intermediate results that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from sievehouse.runtime.filesystem import get_filesystem_and_path
from sievehouse.runtime.session import runs_on_one_machine

_scoped_table_paths: ContextVar[list[str] | None] = ContextVar(
    "tables_of_block", default=None
)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors and sessions.

    Only local mode falls back to a temporary directory if none is configured.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not runs_on_one_machine(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sievehouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """The path of a folder under ``spark.checkpoint.dir`` that nothing has used yet."""
    return f"{shared_folder(spark)}/sievehouse-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def create_scratch_database(spark: SparkSession) -> str:
    """Create a catalog database that stores its managed tables in scratch space, and return its name."""
    name = f"sievehouse_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION {{location}}",
        location=new_scratch_path(spark, "database"),
    )
    return name


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch space once and return a DataFrame backed by the written files.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate size statistics.
    The table gets a new directory, which is deleted when the application or a :func:`short_lived_tables` block ends.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.mode("errorifexists").parquet(path)
    if (scoped_paths := _scoped_table_paths.get()) is not None:
        scoped_paths.append(path)
    else:
        filesystem, hadoop_path = get_filesystem_and_path(spark, path)
        filesystem.deleteOnExit(hadoop_path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`materialize`. They must not be read afterwards."""
    for df in dfs:
        filesystem, hadoop_path = get_filesystem_and_path(
            df.sparkSession, _materialized_paths.pop(df)
        )
        filesystem.delete(hadoop_path, True)


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized in a ``with`` block on exit, so long-running streams don't leak scratch space."""
    scoped_paths = []
    token = _scoped_table_paths.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_table_paths.reset(token)
        for path in scoped_paths:
            filesystem, hadoop_path = get_filesystem_and_path(spark, path)
            filesystem.delete(hadoop_path, True)
