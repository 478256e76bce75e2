"""Shuffle large numbers of small int64 records as packed, compressed batches instead of individual rows."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgersift.llm.ragged import change_mask, mix64

PACKED_RECORDS_SCHEMA = "bucket long, records long, payload binary"
# With more destinations than this, a bucket's records would split into payloads too small to be worth packing.
MAX_FAN_OUT = 2**14


@dataclass(frozen=True)
class BucketRouter:
    """Hash-partitions records into buckets by ``hashes_of``. Records are the columns of a matrix with ``fields`` rows.

    Large bucket counts use a multi-hop shuffle. Each hop narrows the bucket range, and the sender picks an arbitrary
    bucket in that range as the relay, which keeps payloads large and balances the load across relays.
    """

    fields: int
    hashes_of: Callable[[np.ndarray], np.ndarray]
    buckets: int
    tasks: int

    def pack(self, records: np.ndarray, hop: int = 0) -> pa.RecordBatch:
        """Pack records into one compressed payload per destination bucket range for this hop."""
        range_size = self._spans()[hop]
        range_ids = self.hashes_of(records) % self.buckets // range_size
        order = np.argsort(
            range_ids.astype(np.min_scalar_type(self.buckets // range_size)),
            kind="stable",
        )
        starts = np.flatnonzero(change_mask(range_ids[order]))
        offsets = np.append(starts, len(order))
        codec = pa.Codec("zstd", 1)
        buffers = (
            records.take(order[start:end], 1).ravel()
            for start, end in zip(offsets, offsets[1:])
        )
        payloads = pa.array(
            [codec.compress(buffer, asbytes=True) for buffer in buffers], pa.binary()
        )
        relay_offsets = (
            mix64(records[:, order[starts]].sum(0).view(np.uint64) + hop) % range_size
        )
        buckets = (range_ids[order[starts]] * range_size + relay_offsets).astype(
            np.int64
        )
        return pa.record_batch(
            [buckets, np.diff(offsets), payloads], ["bucket", "records", "payload"]
        )

    def deliver(
        self,
        packed: DataFrame,
        func: Callable[[np.ndarray], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Shuffle packed records to their final buckets and apply ``func`` to each bucket's records."""
        for hop in range(1, len(self._spans())):
            packed = self._per_bucket(
                packed,
                lambda records, hop=hop: self.pack(records, hop),
                PACKED_RECORDS_SCHEMA,
            )
        return self._per_bucket(packed, func, schema)

    def _spans(self) -> list[int]:
        """Return the number of buckets per destination range at each hop."""
        num_hops = max(math.ceil(math.log(self.buckets, MAX_FAN_OUT)), 1)
        return [
            math.ceil(self.buckets ** (1 / num_hops)) ** hops_left
            for hops_left in reversed(range(num_hops))
        ]

    def _per_bucket(
        self,
        packed: DataFrame,
        func: Callable[[np.ndarray], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        def unpack_and_apply(bucket: pa.Table) -> pa.Table:
            codec = pa.Codec("zstd")
            sizes = 8 * self.fields * bucket["records"].to_numpy()
            buffers = (
                codec.decompress(payload.as_buffer(), size)
                for payload, size in zip(bucket["payload"], sizes)
            )
            records = np.hstack(
                [
                    np.frombuffer(buffer, np.int64).reshape(self.fields, -1)
                    for buffer in buffers
                ]
            )
            return pa.table(func(records))

        return (
            packed.repartition(self.tasks, "bucket")
            .groupBy("bucket")
            .applyInArrow(unpack_and_apply, schema)
        )
