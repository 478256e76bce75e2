"""Queries that evaluate and compare models using their stored predictions. Duplicate rows are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.operators import comparison, evaluation, segments
from ledgersift.plans.reports import RESULT_COLUMNS, export_results
from ledgersift.queries import inputs
from ledgersift.runtime import materialize
from ledgersift.sources.tables import read_table


def evaluate_stored_predictions(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the results table without retraining, export it as CSV, and return it."""
    results = materialize(
        inputs.load_results(spark, sf_dir).select(*RESULT_COLUMNS, "config")
    )
    export_results(results, inputs.workspace(spark, output).reports)
    return results


def confusion_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, accuracy, precision, recall and F1."""
    return evaluation.confusion_metrics(inputs.predictions(spark, sf_dir, "prediction"))


def roc_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    metrics = evaluation.ranking_metrics(
        inputs.predictions(spark, sf_dir, "probability")
    )
    return metrics.drop("threshold_count", "pr_auc")


def average_precision(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's exact average precision."""
    metrics = evaluation.ranking_metrics(
        inputs.predictions(spark, sf_dir, "probability")
    )
    return metrics.drop("legit_count", "unscored_count", "roc_auc")


def ranking_metrics_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate each model's ROC-AUC and average precision without sorting."""
    return evaluation.approximate_ranking_metrics(
        inputs.predictions(spark, sf_dir, "probability")
    )


def threshold_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every point on each model's ROC and precision-recall curves."""
    return evaluation.threshold_curve(inputs.predictions(spark, sf_dir, "probability"))


def best_f1_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the probability threshold that maximises each model's F1."""
    return evaluation.best_f1_threshold(
        inputs.predictions(spark, sf_dir, "prediction", "probability")
    )


def calibration_bins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with the observed fraud rate per bin."""
    return evaluation.calibration_bins(
        inputs.predictions(spark, sf_dir, "prediction", "probability")
    )


def f1_confidence_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each model's F1."""
    return evaluation.f1_intervals(inputs.predictions(spark, sf_dir, "prediction"))


def metric_pivot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pivot F1, ROC-AUC and training time by resampling strategy and kernel."""
    return comparison.metric_pivot(inputs.load_results(spark, sf_dir))


def precision_recall_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one precision-recall point per model, with one series per resampling strategy."""
    return comparison.precision_recall_points(confusion_metrics(spark, sf_dir))


def top_configurations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten configurations with the highest F1."""
    return comparison.top_configurations(confusion_metrics(spark, sf_dir))


def best_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five summary metrics for the configuration with the highest F1."""
    return comparison.best_model(
        evaluation.evaluate(
            inputs.predictions(spark, sf_dir, "prediction", "probability")
        )
    )


def model_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise model agreement, and how often each model is correct when the pair disagrees."""
    return comparison.model_agreement(read_table(spark, sf_dir, "stored_predictions"))


def ensemble_votes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the majority vote of all models for each held-out payment."""
    return comparison.ensemble_votes(
        inputs.predictions(spark, sf_dir, "prediction", "probability")
    )


def metrics_by_payment_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's metrics per payment type, including detected and missed fraud amounts."""
    payments = read_table(spark, sf_dir, "payments")
    return segments.metrics_by_payment_type(
        inputs.predictions(spark, sf_dir, "prediction"), payments
    )


def daily_model_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's daily confusion matrix, with precision and recall over a trailing 7-day window."""
    payments = read_table(spark, sf_dir, "payments")
    return segments.daily_metrics(
        inputs.predictions(spark, sf_dir, "prediction"), payments
    )
