"""Helpers for building small test inputs and inspecting Spark outputs and query plans."""

import io
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager, redirect_stdout
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sievehouse import schemas
from sievehouse.operators.profiling import get_partition_sizes


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def create_lines_df(
    spark: SparkSession, files: Mapping[str, Sequence[str]]
) -> DataFrame:
    rows = [
        (path, line_no, line)
        for path, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return create_df(spark, reversed(rows), schemas.LINES)


def evaluate(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Iterable,
    data_type: str = "string",
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = create_df(spark, enumerate(values), f"place int, value {data_type}").select(
        "place", function(F.col("value"))
    )
    return [result for _, result in sorted(df.collect())]


def write_file(path: Path, lines: Iterable[str], line_end: str = "\n") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in lines).encode())
    return str(path)


def read_output_lines(folder: Path) -> list[str]:
    """Read the lines of all text part files in a folder, ordered by file name."""
    return [
        line
        for part in sorted(folder.glob("part-*"))
        for line in part.read_text().splitlines()
    ]


def list_subfolders(folder: Path) -> list[str]:
    return sorted(child.name for child in folder.iterdir() if child.is_dir())


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


@contextmanager
def recorded_shuffles() -> Iterator[list[set[str]]]:
    """Record the input columns of each join or aggregation shuffle planned for Parquet writes in the ``with`` block."""
    shuffles = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plan = get_physical_plan(writer._df, "formatted")
        exchange_inputs = re.findall(
            r"\) Exchange\nInput .*?: (.*)\n.*ENSURE_REQUIREMENTS", plan
        )
        shuffles.extend(
            set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs
        )
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        yield shuffles


@contextmanager
def recorded_reads(spark: SparkSession) -> Iterator[list[str]]:
    """Record the name of each input folder read in the ``with`` block, once per action that reads it."""
    folders, df_class = [], type(spark.range(0))

    def wrap_action(action: Callable) -> Callable:
        def record_and_run(target: DataFrame | DataFrameWriter, *args, **kwargs):
            df = target._df if isinstance(target, DataFrameWriter) else target
            folders.extend({Path(file).parent.name for file in df.inputFiles()})
            return action(target, *args, **kwargs)

        return record_and_run

    with ExitStack() as patches:
        for cls, method_names in (
            (df_class, ("collect", "count", "isEmpty")),
            (DataFrameWriter, ("parquet", "text")),
        ):
            for name in method_names:
                patches.enter_context(
                    patch.object(cls, name, wrap_action(getattr(cls, name)))
                )
        yield folders


def largest_partition_share(df: DataFrame) -> float:
    return get_partition_sizes(df).select(F.max("n_rows") / F.sum("n_rows")).first()[0]
