"""Schemas and a Parquet reader for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # The transaction log. txn_id is unique, step is in hours, and any other column can be null or dirty.
    "payments": """
        txn_id bigint, step int, txn_type string, amount double,
        nameorig string, oldbalanceorg double, newbalanceorig double,
        namedest string, oldbalancedest double, newbalancedest double, isfraud int""",
    # Raw CSV exports, one row per line. Line 1 is the file's header, and a line can be delivered more than once.
    "csv_lines": "file_name string, line_no bigint, line_text string",
    # Scaled train and test sets per resampling strategy. row_id is unique and features are finite.
    "prepared_rows": "row_id bigint, resampling string, split string, label int, features array<double>",
    # Scores from previous models for held-out payments. May contain duplicate rows and missing scores.
    "stored_predictions": """
        txn_id bigint, resampling string, kernel string,
        label int, margin double, prediction int, probability double""",
    # Published models, each with its calibration, preprocessing and metadata.
    "model_bundles": """
        model_name string, resampling string, kernel string, gamma double, intercept double,
        prob_slope double, prob_intercept double, type_names array<string>, large_amount double,
        feature_columns array<string>, scaler_mean array<double>, scaler_scale array<double>,
        metadata_json string""",
    # Scaled support vectors of the published models, each with its signed coefficient.
    "support_vectors": "sv_id bigint, model_name string, coef double, features array<double>",
    # One row per completed configuration per run. training_time is 0 for a reused model.
    "fit_log": """
        fit_id bigint, resampling string, kernel string,
        finished_at timestamp_ntz, training_time double, training_samples bigint""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a directory, with the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
