"""Join predictions to payments and compute model metrics by payment type and by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.functions.features import day_index, finite_or_null
from ledgersift.functions.grid import CONFIG_COLUMNS
from ledgersift.functions.metrics import (
    CONFUSION_CELLS,
    confusion_count_aggs,
    metric_columns,
    in_confusion_cell,
    safe_divide,
)

WEEK_DAYS = 7


def metrics_by_payment_type(predictions: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute each model's metrics per payment type, including detected and missed fraud amounts."""
    details = payments.select(
        "txn_id",
        "txn_type",
        F.coalesce(finite_or_null("amount"), F.lit(0.0)).alias("amount"),
    )
    amount_cells = {"caught_amount": "tp", "missed_amount": "fn"}
    return (
        predictions.join(details, "txn_id")
        .groupBy(*CONFIG_COLUMNS, "txn_type")
        .agg(
            *confusion_count_aggs(),
            *(
                F.sum(
                    F.when(in_confusion_cell(cell), details.amount).otherwise(0)
                ).alias(name)
                for name, cell in amount_cells.items()
            ),
        )
        .withColumns(metric_columns("precision", "recall", "f1"))
        .select(
            *CONFIG_COLUMNS,
            "txn_type",
            *CONFUSION_CELLS,
            "precision",
            "recall",
            "f1",
            *amount_cells,
        )
    )


def daily_metrics(predictions: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute each model's daily confusion matrix, with precision and recall over a trailing 7-day window."""
    payment_days = payments.dropna(subset="step").select("txn_id", day_index())
    week_window = (
        Window.partitionBy(*CONFIG_COLUMNS)
        .orderBy("day_no")
        .rangeBetween(1 - WEEK_DAYS, 0)
    )
    return (
        predictions.join(payment_days, "txn_id")
        .groupBy(*CONFIG_COLUMNS, "day_no")
        .agg(*confusion_count_aggs())
        .withColumns(
            {
                f"week_{cell}": F.sum(cell).over(week_window)
                for cell in ("tp", "fp", "fn")
            }
        )
        .select(
            *CONFIG_COLUMNS,
            "day_no",
            *CONFUSION_CELLS,
            safe_divide("week_tp", "week_tp + week_fp").alias("week_precision"),
            safe_divide("week_tp", "week_tp + week_fn").alias("week_recall"),
        )
    )
