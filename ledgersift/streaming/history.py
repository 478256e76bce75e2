"""Permanent stream history, persisted in a table instead of the state store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.runtime import collect_bounded
from ledgersift.sources.store import StoredTable
from ledgersift.streaming.jobs import append_once

BUCKETS = 4096
# IDs are assigned in arrival order, so bucketing by ranges of this size keeps each batch in few buckets.
IDS_PER_RANGE = 2**22


class BucketedHistory:
    """A history table bucketed by ``txn_id``, so that each batch reads only the buckets it needs."""

    def __init__(self, spark: SparkSession, folder: str, schema: str) -> None:
        self._table = StoredTable(
            spark,
            folder,
            f"{schema}, batch_id bigint, bucket bigint",
            split_by=["bucket"],
        )
        self._bucket = F.expr(f"pmod(xxhash64(txn_id DIV {IDS_PER_RANGE}), {BUCKETS})")

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append the latest batch idempotently and return its stored rows."""
        metadata_cols = {
            "batch_id": F.lit(batch_id).cast("long"),
            "bucket": self._bucket,
        }
        append_once(self._table, df.withColumns(metadata_cols), batch_id)
        return self._table.read_parts(self._table.parts()[()][-1:]).drop(*metadata_cols)

    def add_new(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Like ``add``, but first deduplicate within the batch and against earlier batches."""
        return self.add(
            df.distinct().join(self.near(df, batch_id), df.columns, "left_anti"),
            batch_id,
        )

    def near(self, df: DataFrame, before_batch_id: int) -> DataFrame:
        """Return rows from batches before ``before_batch_id`` that share a bucket with a row in ``df``."""
        buckets = [
            bucket
            for (bucket,) in collect_bounded(
                df.select(self._bucket).distinct(), BUCKETS, "buckets"
            )
        ]
        candidates = self._table.read().filter(
            F.col("bucket").isin(buckets) & (F.col("batch_id") < before_batch_id)
        )
        return candidates.drop("batch_id", "bucket")
