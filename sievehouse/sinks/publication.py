"""Publish a DataFrame to two output directories and two catalog tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from sievehouse.runtime.actions import run_concurrently
from sievehouse.sinks.catalog import write_external_table, write_managed_table
from sievehouse.sinks.files import write_csv, write_json


@dataclass(frozen=True)
class Publication:
    """Writes a managed table, plus ``json``, ``csv`` ('~'-delimited, with headers) and ``external`` in ``folder``."""

    folder: str
    managed_table: str
    external_table: str

    def replace_with(self, df: DataFrame) -> dict[str, DataFrame]:
        """Overwrite all four targets and return a DataFrame read back from each.

        ``df`` is computed once and written to the managed table; the other three targets are copied from it.
        """
        return self.copy_out(write_managed_table(df, self.managed_table))

    def copy_out(self, managed_df: DataFrame) -> dict[str, DataFrame]:
        """Overwrite the other three targets with the rows of the managed table, and return all four."""
        json_df, csv_df, external_df = run_concurrently(
            managed_df.sparkSession,
            lambda: write_json(managed_df, f"{self.folder}/json"),
            lambda: write_csv(managed_df, f"{self.folder}/csv", delimiter="~"),
            lambda: write_external_table(
                managed_df, self.external_table, f"{self.folder}/external"
            ),
        )
        return {
            "json": json_df,
            "csv": csv_df,
            "external": external_df,
            "managed": managed_df,
        }
