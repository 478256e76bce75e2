"""Streaming statistics on payments and predictions that always match their batch equivalents.

No job sets a watermark: late rows are never dropped, and deduplication has no time limit.
The history this requires is persisted in tables, so streaming state does not grow with the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.features import day_index, feature_name, finite_or_null
from ledgersift.functions.grid import CONFIG_COLUMNS
from ledgersift.functions.metrics import (
    CONFUSION_CELLS,
    metric_columns,
    class_balance,
    in_confusion_cell,
)
from ledgersift.operators.evaluation import confusion_metrics
from ledgersift.operators.features import FeatureState
from ledgersift.operators.scaling import feature_statistics
from ledgersift.sources.store import StoredTable
from ledgersift.streaming.history import BucketedHistory
from ledgersift.streaming.jobs import (
    StreamJob,
    append_once,
    has_batch,
    foreach_batch_job,
    overwrite_job,
    upsert_job,
)


def daily_class_balance(payments: DataFrame, job_dir: str) -> StreamJob:
    """Maintain daily class counts, updating past days when late payments arrive."""
    daily_counts = (
        payments.dropna(subset="step")
        .groupBy(day_index())
        .agg(*class_balance("isfraud"))
    )
    return upsert_job(daily_counts, ["day_no"], job_dir)


def scaler_statistics(
    payments: DataFrame, feature_state: FeatureState, job_dir: str
) -> StreamJob:
    """Maintain each feature's mean and scale. Streaming state holds only a few moments per feature."""
    statistics = feature_statistics(feature_state.vectors(payments))
    return overwrite_job(
        statistics.select("position", feature_name(), "row_count", "mean", "scale"),
        job_dir,
    )


def model_metrics(predictions: DataFrame, job_dir: str) -> StreamJob:
    """Maintain each model's confusion matrix and metrics, deduplicating redelivered predictions."""
    spark = predictions.sparkSession
    stream_df = predictions.select(*CONFIG_COLUMNS, "txn_id", "label", "prediction")
    history = BucketedHistory(spark, f"{job_dir}/seen", stream_df.schema.toDDL())
    table = StoredTable(
        spark, f"{job_dir}/table", confusion_metrics(stream_df).schema.toDDL()
    )

    def update_metrics(batch_df: DataFrame, batch_id: int) -> None:
        if not has_batch(table, batch_id):
            combined_metrics = table.read().union(
                confusion_metrics(history.add_new(batch_df, batch_id))
            )
            totals = combined_metrics.groupBy(*CONFIG_COLUMNS).agg(
                *(F.sum(cell).alias(cell) for cell in CONFUSION_CELLS)
            )
            table.replace(totals.withColumns(metric_columns()), str(batch_id))

    return foreach_batch_job(stream_df, job_dir, update_metrics, table.read)


def missed_frauds(
    predictions: DataFrame, payments: DataFrame, job_dir: str
) -> StreamJob:
    """Append each false negative joined to its payment, regardless of which arrives first."""
    spark = predictions.sparkSession
    false_negatives = predictions.filter(in_confusion_cell("fn")).select(
        *CONFIG_COLUMNS, "txn_id"
    )
    payment_details = payments.select(
        "txn_id",
        "step",
        "txn_type",
        finite_or_null("amount").alias("amount"),
        "nameorig",
        "namedest",
    )
    events = false_negatives.withColumn("is_miss", F.lit(True)).unionByName(
        payment_details, allowMissingColumns=True
    )
    false_negative_history = BucketedHistory(
        spark, f"{job_dir}/misses", false_negatives.schema.toDDL()
    )
    payment_history = BucketedHistory(
        spark, f"{job_dir}/payments", payment_details.schema.toDDL()
    )
    table = StoredTable(
        spark, f"{job_dir}/table", events.drop("is_miss").schema.toDDL()
    )

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_false_negatives = false_negative_history.add_new(
            batch_df.filter("is_miss").select(false_negatives.columns), batch_id
        )
        new_payments = payment_history.add(
            batch_df.filter("is_miss IS NULL").select(payment_details.columns), batch_id
        )
        immediate_matches = new_false_negatives.join(
            payment_history.near(new_false_negatives, batch_id + 1), "txn_id"
        )
        late_payment_matches = false_negative_history.near(new_payments, batch_id).join(
            new_payments, "txn_id"
        )
        append_once(table, immediate_matches.union(late_payment_matches), batch_id)

    return foreach_batch_job(events, job_dir, join_batch, table.read)
