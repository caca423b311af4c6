"""Checkpointing for long-running pipelines, so they can resume in a new Spark session."""

import json
import logging
import uuid
from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from sievehouse.llm.common.tables import write_table
from sievehouse.runtime.filesystem import exists, read_small_file, write_small_file
from sievehouse.runtime.scratch import short_lived_tables

_log = logging.getLogger(__name__)


class CheckpointJournal:
    """Checkpoints each step of a pipeline over ``source`` to ``checkpoint_dir``, with a ``STEP.json`` manifest.

    The manifest records the step's output ``table``, ``n_rows`` and ``source``, and is written last. Every attempt
    writes a new table, so no table is overwritten and partial output is never read. Sources are identified by name
    only: use a new directory if the source data or a step's configuration has changed.
    """

    def __init__(self, spark: SparkSession, checkpoint_dir: str, source: str):
        self._spark = spark
        self._folder = checkpoint_dir
        self._source = source

    def step(self, step_name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return the next step's output, skipping ``compute`` if a checkpoint exists for the same input."""
        manifest = self._valid_receipt(step_name) or self._run(step_name, compute)
        _log.info(
            "%s has left %d rows in %s.",
            step_name,
            manifest["n_rows"],
            manifest["table"],
        )
        self._source = manifest["table"]
        return self._read(manifest["table"])

    def _valid_receipt(self, step_name: str) -> dict | None:
        with suppress(json.JSONDecodeError):
            manifest = json.loads(
                read_small_file(self._spark, f"{self._folder}/{step_name}.json") or ""
            )
            if manifest["source"] == self._source and exists(
                self._spark, f"{self._folder}/{manifest['table']}"
            ):
                return manifest
        return None

    def _run(self, step_name: str, compute: Callable[[], DataFrame]) -> dict:
        table_name = f"{step_name}-{uuid.uuid4().hex}"
        with short_lived_tables(self._spark):
            write_table(compute(), f"{self._folder}/{table_name}")
        manifest = {
            "source": self._source,
            "table": table_name,
            "n_rows": self._read(table_name).count(),
        }
        write_small_file(
            self._spark, f"{self._folder}/{step_name}.json", json.dumps(manifest)
        )
        return manifest

    def _read(self, table_name: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._folder}/{table_name}")
