"""Confusion matrix counts, classification metrics and class balance. Fraud (label 1) is the positive class."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Confusion matrix cell -> (label, prediction).
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}

# Metric name -> (numerator, denominator).
METRICS = {
    "accuracy": ("tp + tn", "tp + fp + tn + fn"),
    "precision": ("tp", "tp + fp"),
    "recall": ("tp", "tp + fn"),
    "f1": ("2 * tp", "2 * tp + fp + fn"),
}


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions, returning 0 when the denominator is 0."""
    return F.expr(f"coalesce(try_divide({numerator}, {denominator}), 0D)")


def in_confusion_cell(cell: str) -> Column:
    """Return whether a row's ``label`` and ``prediction`` match the given confusion matrix cell."""
    label, prediction = CONFUSION_CELLS[cell]
    return F.expr(f"label = {label} AND prediction = {prediction}")


def confusion_count_aggs() -> list[Column]:
    """Return aggregate expressions for the four confusion matrix counts."""
    return [F.count_if(in_confusion_cell(cell)).alias(cell) for cell in CONFUSION_CELLS]


def metric_columns(*names: str) -> dict[str, Column]:
    """Return the named metrics (all four by default) as expressions over the confusion matrix counts."""
    return {name: safe_divide(*METRICS[name]) for name in names or METRICS}


def class_balance(label_column: str) -> list[Column]:
    """Return aggregate expressions for class counts, class percentages and the non-fraud to fraud ratio.

    Rows with any other label count towards the total only. The ratio is infinite if there are no fraud rows.
    """
    non_fraud_count = f"count_if({label_column} = 0)"
    fraud_count = f"count_if({label_column} = 1)"
    return [
        F.expr("count(*) AS total"),
        F.expr(f"{non_fraud_count} AS non_fraud"),
        F.expr(f"{fraud_count} AS fraud"),
        F.expr(f"try_divide(100 * {non_fraud_count}, count(*)) AS non_fraud_pct"),
        F.expr(f"try_divide(100 * {fraud_count}, count(*)) AS fraud_pct"),
        F.expr(
            f"coalesce(try_divide({non_fraud_count}, {fraud_count}), double('inf')) AS imbalance_ratio"
        ),
    ]


def rounded_sort_key(score: Column) -> Column:
    """Return a sort key that compares scores to six decimals, so floating-point noise cannot reorder ties."""
    return F.rint(score * 1e6) + 0.0
