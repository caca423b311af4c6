"""Batched shuffle that packs billions of small records into a few large rows.

One Spark row per text window would take several times the size of the window itself. Instead, each task packs
its records for a group into a single row, a *packed batch*, holding a compressed Arrow table. Spark then shuffles
and groups these rows as usual.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

PACKED_BATCH_SCHEMA = "route int, parcel binary"
MAX_ROUTES = 2048

_PACKED_BATCH_BYTES = 128 * 1024
_MAX_BUFFERED_BYTES = 32 * 1024 * 1024


class BatchShuffler:
    """Hash-partitions records by key into at least ``n_groups`` groups, spread evenly over ``n_tasks`` tasks.

    With more than ``max_routes`` groups, packed batches would be nearly empty, so records are first routed to
    ranges of groups and repacked there. Each additional factor of ``max_routes`` costs one more shuffle.
    """

    def __init__(self, n_groups: float, n_tasks: int, max_routes: int = MAX_ROUTES):
        self.n_tasks = n_tasks
        self.n_groups = n_tasks * max(1, math.ceil(n_groups / n_tasks))
        self._groups_per_route = [1]
        while self.n_groups > self._groups_per_route[0] * max_routes:
            self._groups_per_route.insert(0, self._groups_per_route[0] * max_routes)

    def pack(self, records: pa.Table, keys: np.ndarray) -> pa.RecordBatch:
        """Pack ``records`` into ``PACKED_BATCH_SCHEMA`` rows, routing equal 64-bit ``keys`` to the same group."""
        hashes = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
        group_ids = (hashes * np.uint64(self.n_groups) >> np.uint64(32)).astype(
            np.int32
        )
        return _pack_records(records, group_ids, self._groups_per_route[0])

    def pack_all(
        self, keyed_records: Iterable[tuple[pa.Table, np.ndarray]]
    ) -> Iterator[pa.RecordBatch]:
        """Buffer a task's records and keys, up to 32 MB, and :meth:`pack` them once there are enough for full batches.

        Packing each chunk separately would shrink batches as the group count grows, and small ones compress poorly.
        """
        flush_bytes = min(
            _PACKED_BATCH_BYTES * math.ceil(self.n_groups / self._groups_per_route[0]),
            _MAX_BUFFERED_BYTES,
        )
        record_buffer, key_buffer, n_bytes = [], [], 0
        for records, keys in keyed_records:
            record_buffer.append(records)
            key_buffer.append(keys)
            n_bytes += records.nbytes
            if n_bytes >= flush_bytes:
                yield self.pack(
                    _drain_buffer(record_buffer), np.concatenate(key_buffer)
                )
                key_buffer, n_bytes = [], 0
        if record_buffer:
            yield self.pack(_drain_buffer(record_buffer), np.concatenate(key_buffer))

    def forward(self, packed_df: DataFrame) -> DataFrame:
        """Shuffle and repack the batches until each ``route`` maps to a single group."""
        for route_width, next_width in pairwise(self._groups_per_route):
            with_senders_df = packed_df.withColumn(
                "senders", F.spark_partition_id() % route_width
            )
            packed_df = with_senders_df.groupBy("route", "senders").applyInArrow(
                _make_repacker(next_width), PACKED_BATCH_SCHEMA
            )
        return packed_df

    def deliver(self, packed_df: DataFrame) -> GroupedData:
        """Group the packed batches by destination, for use with ``applyInArrow`` and :func:`unpack_batches`."""
        return (
            self.forward(packed_df)
            .repartitionById(self.n_tasks, "route")
            .groupBy("route")
        )


def unpack_batches(
    packed_batches: Iterable[pa.RecordBatch], target_rows: int = 1_000_000
) -> Iterator[pa.Table]:
    """Deserialize ``packed_batches`` into tables of about ``target_rows`` rows, or fewer if they reach 32 MB."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    record_buffer, n_rows, n_bytes = [], 0, 0
    for batch in packed_batches:
        for payload in batch["parcel"]:
            record_buffer.append(
                pa.ipc.open_stream(payload.as_buffer(), options=options).read_all()
            )
            n_rows += record_buffer[-1].num_rows
            n_bytes += record_buffer[-1].get_total_buffer_size()
            if n_rows >= target_rows or n_bytes >= _MAX_BUFFERED_BYTES:
                yield _drain_buffer(record_buffer)
                n_rows, n_bytes = 0, 0
    if record_buffer:
        yield _drain_buffer(record_buffer)


def _drain_buffer(tables: list[pa.Table]) -> pa.Table:
    combined = pa.concat_tables(tables).combine_chunks()
    tables.clear()
    return combined


def _pack_records(
    records: pa.Table, group_ids: np.ndarray, groups_per_route: int
) -> pa.RecordBatch:
    if groups_per_route > 1:
        records = records.append_column("group", pa.array(group_ids))
    sort_indices = np.argsort(group_ids // groups_per_route, kind="stable")
    routes = group_ids[sort_indices] // groups_per_route
    route_starts = np.flatnonzero(np.diff(routes, prepend=-1))
    sorted_records = records.take(sort_indices)
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    payloads = []
    for start, end in pairwise([*route_starts.tolist(), len(routes)]):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, sorted_records.schema, options=options) as writer:
            writer.write_table(sorted_records.slice(start, end - start))
        payloads.append(sink.getvalue().to_pybytes())
    return pa.record_batch(
        {
            "route": pa.array(routes[route_starts], pa.int32()),
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def _make_repacker(groups_per_route: int):
    def repack(packed_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in unpack_batches(packed_batches, 250_000):
            yield _pack_records(
                records.drop_columns("group"),
                records["group"].to_numpy(),
                groups_per_route,
            )

    return repack
