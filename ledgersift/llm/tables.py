"""Schemas and a Parquet reader for the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # The corpus. doc_id is unique, and all other columns are nullable.
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    # Labels for a subset of the documents, each 0, 1 or null.
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    # Evaluation items that must be excluded from training data.
    "benchmark": "item_id bigint, text string",
    # Dense vectors. vec_id is unique.
    "embeddings": "vec_id bigint, embedding array<double>",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema. Narrower numeric types are widened."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
