"""Queries that ingest and validate raw CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.queries import inputs
from ledgersift.sources.payment_csv import validation_report
from ledgersift.sources.tables import read_table


def ingest_payment_csv(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Parse CSV lines using each file's header, quarantine invalid lines and return the stored payments."""
    payment_log = inputs.workspace(spark, output).log
    payment_log.ingest(read_table(spark, sf_dir, "csv_lines"))
    return payment_log.payments()


def csv_validation_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many lines in each file ingestion would accept, skip or reject, and why."""
    return validation_report(read_table(spark, sf_dir, "csv_lines"))
