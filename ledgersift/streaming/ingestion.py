"""Continuous ingestion of CSV exports into the payment log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.plans.ingestion import PaymentLog
from ledgersift.sources.payment_csv import number_lines, read_text_splits
from ledgersift.streaming.jobs import StreamJob, foreach_batch_job


def ingest_lines(lines: DataFrame, payment_log: PaymentLog, job_dir: str) -> StreamJob:
    """Ingest a stream of numbered lines, which may arrive out of order.

    The payment log skips lines it has already validated, so replaying batches or redelivering files is safe.
    """
    return foreach_batch_job(
        lines,
        job_dir,
        lambda batch_df, _: payment_log.ingest(batch_df),
        payment_log.file_summary,
    )


def ingest_files(
    spark: SparkSession, input_dir: str, payment_log: PaymentLog, job_dir: str
) -> StreamJob:
    """Ingest CSV files as they arrive in ``input_dir``. Each file must be complete when it appears."""
    splits = read_text_splits(spark.readStream, input_dir)
    return foreach_batch_job(
        splits,
        job_dir,
        lambda batch_df, _: payment_log.add(number_lines(batch_df)),
        payment_log.file_summary,
    )
