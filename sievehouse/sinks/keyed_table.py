"""A Parquet table with one row per key that supports upserts and deletes."""

import json
import math
import uuid
from collections.abc import Sequence
from contextlib import suppress
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sievehouse.errors import StaleVersionError
from sievehouse.operators.migration import conform_to_schema
from sievehouse.operators.ranking import top_n_per_group
from sievehouse.runtime.filesystem import (
    get_filesystem_and_path,
    read_small_file,
    get_directory_size,
    write_small_file,
)

DELETED = "deleted"
NO_BATCH = -1
BUCKET_BYTES = 128 * 1024 * 1024


class _ManifestEntry(NamedTuple):
    name: str
    n_bytes: int
    n_buckets: int


class _Manifest(NamedTuple):
    """The table's data directories, oldest first, both after and before the latest batch."""

    version: int
    batch_id: int
    folders: list[_ManifestEntry]
    folders_before: list[_ManifestEntry]


class KeyedTable:
    """A merge-on-read table: upserts write only changed rows to a new directory, and reads keep the latest per key.

    A small manifest tracks the active directories, so batches never need to list them. When their count exceeds
    ``max_folders``, the newest are compacted; an older one is included only once their combined size is comparable
    to its own. If ``bucket_bytes`` is set, larger directories are hash-bucketed on the first key column, so key
    lookups scan only the matching buckets.

    Directories written by this instance are deleted once no manifest references them; those from earlier runs need
    separate cleanup. Null is a valid key value. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        max_folders: int = 16,
        bucket_bytes: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.max_folders = max_folders
        self.bucket_bytes = bucket_bytes
        self._change_schema = (
            StructType(list(self.schema)).add(DELETED, "boolean").add("version", "long")
        )
        self._written: set[str] = set()

    def last_batch_id(self) -> int:
        """Return the ID of the latest committed batch, or ``NO_BATCH``."""
        return self._manifest().batch_id

    def read(
        self,
        before: int | None = None,
        *,
        matching: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the one preceding batch ``before``, which must be the latest batch or later.

        Two arguments filter the scan before any shuffle. ``matching`` holds values of the first key column and
        optionally other key columns. ``where`` must be a monotonic predicate: once true for a key, it stays true.
        """
        manifest = self._manifest()
        entries = (
            manifest.folders
            if before is None
            else self._folders_before(manifest, before)
        )
        changes_df = self._scan(entries, matching)
        if where is not None:
            changes_df = changes_df.filter(where)
        if matching is not None:
            keys_df = matching.select(F.struct(*matching.columns).alias("wanted_key"))
            changes_df = changes_df.join(
                keys_df, F.struct(*matching.columns) == F.col("wanted_key"), "left_semi"
            )
        if len(entries) > 1:
            changes_df = self._newest_per_key(changes_df)
        return changes_df.filter(~F.col(DELETED)).select(*self.schema.names)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df``, which must have at most one row per key. Rows where ``deleted`` is true delete their key.

        Replaying the latest batch is idempotent.
        """
        manifest = self._manifest()
        base_entries = self._folders_before(manifest, batch_id)
        self._commit(
            manifest,
            batch_id,
            self._with_changes(base_entries, df, manifest.version + 1),
            base_entries,
        )

    def add(self, increments_df: DataFrame, batch_id: int) -> None:
        """Sum ``increments_df`` by key and add the result to the stored totals."""
        value_cols = [name for name in self.schema.names if name not in self.keys]
        existing_df = self.read(batch_id).withColumn("changed", F.lit(False))
        totals_df = (
            increments_df.select(*self.schema.names, F.lit(True).alias("changed"))
            .unionByName(existing_df)
            .groupBy(*self.keys)
            .agg(
                F.bool_or("changed").alias("changed"),
                *(F.sum(name).alias(name) for name in value_cols),
            )
        )
        self.upsert(totals_df.filter("changed"), batch_id)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``. Readers see the old snapshot until the new one is committed."""
        manifest = self._manifest()
        entries = self._with_changes([], df, manifest.version + 1)
        self._commit(manifest, manifest.batch_id, entries, manifest.folders_before)

    def _manifest(self) -> _Manifest:
        """Load the latest valid manifest. Commits alternate between two files, so one survives a crash mid-write."""
        manifests = [_Manifest(0, NO_BATCH, [], [])]
        for slot in (0, 1):
            with suppress(json.JSONDecodeError):
                version, batch_id, *snapshots = json.loads(
                    read_small_file(self.spark, self._manifest_path(slot)) or ""
                )
                manifests.append(
                    _Manifest(
                        version,
                        batch_id,
                        *(
                            [_ManifestEntry(*entry) for entry in snapshot]
                            for snapshot in snapshots
                        ),
                    )
                )
        return max(manifests)

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_manifest_{version % 2}.json"

    def _commit(
        self,
        old_manifest: _Manifest,
        batch_id: int,
        entries: list[_ManifestEntry],
        base_entries: list[_ManifestEntry],
    ) -> None:
        new_manifest = _Manifest(
            old_manifest.version + 1, batch_id, entries, base_entries
        )
        write_small_file(
            self.spark,
            self._manifest_path(new_manifest.version),
            json.dumps(new_manifest),
        )
        referenced_dirs = {
            entry.name
            for entry in (*entries, *old_manifest.folders, *old_manifest.folders_before)
        }
        for name in self._written - referenced_dirs:
            filesystem, hadoop_path = get_filesystem_and_path(
                self.spark, f"{self.path}/{name}"
            )
            filesystem.delete(hadoop_path, True)
        self._written &= referenced_dirs

    def _folders_before(
        self, manifest: _Manifest, batch_id: int
    ) -> list[_ManifestEntry]:
        if batch_id < manifest.batch_id:
            raise StaleVersionError(
                f"{self.path} already holds batches after {batch_id}."
            )
        return (
            manifest.folders_before
            if batch_id == manifest.batch_id
            else manifest.folders
        )

    def _with_changes(
        self, entries: list[_ManifestEntry], df: DataFrame, version: int
    ) -> list[_ManifestEntry]:
        if DELETED not in df.columns:
            df = df.withColumn(DELETED, F.lit(False))
        retained = list(entries)
        to_compact = [
            self._write(df.withColumn("version", F.lit(version)), n_buckets=1)
        ]
        if len(retained) >= self.max_folders:
            to_compact.append(retained.pop())
            while retained and retained[-1].n_bytes <= 2 * sum(
                entry.n_bytes for entry in to_compact
            ):
                to_compact.append(retained.pop())

        min_buckets = sum(entry.n_bytes for entry in to_compact) / (
            self.bucket_bytes or math.inf
        )
        n_buckets = 2 ** math.ceil(math.log2(max(min_buckets, 1)))
        if len(to_compact) == n_buckets == 1:
            return [*retained, *to_compact]
        latest_df = self._newest_per_key(self._scan(to_compact))
        return [
            *retained,
            self._write(
                latest_df if retained else latest_df.filter(~F.col(DELETED)), n_buckets
            ),
        ]

    def _write(self, changes_df: DataFrame, n_buckets: int) -> _ManifestEntry:
        name = f"changes-{uuid.uuid4().hex}"
        changes_df = conform_to_schema(changes_df, self._change_schema)
        if n_buckets > 1:
            changes_df = changes_df.withColumn("bucket", self._bucket(n_buckets)).hint(
                "rebalance", "bucket"
            )
        changes_df.write.parquet(
            f"{self.path}/{name}",
            "errorifexists",
            ["bucket"] if n_buckets > 1 else None,
        )
        self._written.add(name)
        return _ManifestEntry(
            name, get_directory_size(self.spark, f"{self.path}/{name}"), n_buckets
        )

    def _scan(
        self, entries: list[_ManifestEntry], matching: DataFrame | None = None
    ) -> DataFrame:
        unbucketed_paths = [
            f"{self.path}/{entry.name}" for entry in entries if entry.n_buckets == 1
        ]
        dfs = [self.spark.read.schema(self._change_schema).parquet(*unbucketed_paths)]
        for name, _, n_buckets in (entry for entry in entries if entry.n_buckets > 1):
            reader = self.spark.read.schema(
                StructType(list(self._change_schema)).add("bucket", "long")
            )
            bucketed_df = reader.parquet(f"{self.path}/{name}")
            if matching is not None:
                bucket_ids = matching.select(
                    F.collect_set(self._bucket(n_buckets))
                ).first()[0]
                bucketed_df = bucketed_df.filter(F.col("bucket").isin(bucket_ids))
            dfs.append(bucketed_df.drop("bucket"))
        return reduce(DataFrame.unionByName, dfs)

    def _bucket(self, n_buckets: int) -> Column:
        bucket_key = self.schema[self.keys[0]]
        return F.pmod(
            F.xxhash64(F.col(bucket_key.name).cast(bucket_key.dataType)),
            F.lit(n_buckets),
        )

    def _newest_per_key(self, changes_df: DataFrame) -> DataFrame:
        return top_n_per_group(changes_df, self.keys, [F.desc("version")], 1)
