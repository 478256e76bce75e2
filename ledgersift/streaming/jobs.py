"""Restartable streaming jobs that maintain a table by append, overwrite or upsert.

Each job stores its checkpoint and output table under one directory and resumes from that checkpoint on
restart. Writes are idempotent, so replaying a batch after a failure has the same effect as running it once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgersift.runtime import default_settings, working_tables
from ledgersift.sources.store import StoredTable

BATCHES_PER_COMPACTION = 32

# Per-account state is large, so keep it on disk in RocksDB and use changelog checkpointing.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming write that is ready to start. ``result`` reads its output table.

    ``when_caught_up`` is a callback for work that is deferred until the input backlog has been processed.
    """

    spark: SparkSession
    writer: Callable[[], DataStreamWriter]
    folder: str
    result: Callable[[], DataFrame]
    large_state: bool = False
    when_caught_up: Callable[[], None] = lambda: None

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job. Takes the arguments of ``DataStreamWriter.trigger``."""
        writer = self.writer().option("checkpointLocation", f"{self.folder}/progress")
        with default_settings(
            self.spark, LARGE_STATE_SETTINGS if self.large_state else {}
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self.start(availableNow=True).awaitTermination()
        self.when_caught_up()


def append_job(stream_df: DataFrame, job_dir: str) -> StreamJob:
    """Append each row exactly once. Spark's file sink logs the files committed by each batch."""
    spark = stream_df.sparkSession
    table_path = f"{job_dir}/table"
    return StreamJob(
        spark,
        lambda: stream_df.writeStream.format("parquet").option("path", table_path),
        job_dir,
        lambda: spark.read.schema(stream_df.schema).parquet(table_path),
    )


def overwrite_job(agg_df: DataFrame, job_dir: str) -> StreamJob:
    """Overwrite the table with the complete result of a small aggregation after each batch."""
    table = StoredTable(agg_df.sparkSession, f"{job_dir}/table", agg_df.schema.toDDL())
    return StreamJob(
        agg_df.sparkSession,
        lambda: agg_df.writeStream.outputMode("complete").foreachBatch(
            lambda batch_df, _: table.replace(batch_df)
        ),
        job_dir,
        table.read,
    )


def upsert_job(
    agg_df: DataFrame, key_cols: Sequence[str], job_dir: str, large_state: bool = False
) -> StreamJob:
    """Upsert the aggregate groups that each batch changed; reads return the latest row per key.

    Rows hold running totals rather than deltas, so writes are idempotent. The accumulated changes are
    compacted periodically to keep reads cheap.
    """
    table = StoredTable(
        agg_df.sparkSession,
        f"{job_dir}/table",
        f"{agg_df.schema.toDDL()}, batch_id bigint",
    )

    def read_latest_records() -> DataFrame:
        recency_rank = F.row_number().over(
            Window.partitionBy(*key_cols).orderBy(F.desc("batch_id"))
        )
        return (
            table.read().withColumn("age", recency_rank).filter("age = 1").drop("age")
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(batch_df.withColumn("batch_id", F.lit(batch_id).cast("long")))
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            table.replace(read_latest_records())

    return StreamJob(
        agg_df.sparkSession,
        lambda: agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        job_dir,
        lambda: read_latest_records().drop("batch_id"),
        large_state,
    )


def foreach_batch_job(
    stream_df: DataFrame,
    job_dir: str,
    batch_fn: Callable[[DataFrame, int], None],
    read_result: Callable[[], DataFrame],
) -> StreamJob:
    """Run ``batch_fn`` on every micro-batch. The function must be idempotent."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with working_tables():
            batch_fn(batch_df, batch_id)

    return StreamJob(
        stream_df.sparkSession,
        lambda: stream_df.writeStream.foreachBatch(process_batch),
        job_dir,
        read_result,
    )


def has_batch(table: StoredTable, batch_id: int) -> bool:
    """Return whether this batch is already committed to a table that uses batch IDs as stamps."""
    return any(
        int(part.stamp) >= batch_id
        for parts in table.parts().values()
        for part in parts
    )


def append_once(table: StoredTable, batch_df: DataFrame, batch_id: int) -> None:
    """Append a micro-batch unless a previous attempt already committed it."""
    if not has_batch(table, batch_id):
        table.compact()
        table.append(batch_df, str(batch_id))
