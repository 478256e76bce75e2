"""Queries that store, load and score with published models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.functions.metrics import CONFUSION_CELLS, rounded_sort_key
from ledgersift.operators import alerts, importance, scoring
from ledgersift.operators.comparison import HEADLINE_METRICS
from ledgersift.operators.evaluation import evaluate
from ledgersift.operators.features import filter_labelled
from ledgersift.plans.publishing import republish
from ledgersift.plans.scoring import PredictionArchive, store_scores
from ledgersift.plans.training import predict_with_bundles
from ledgersift.queries import inputs
from ledgersift.runtime import concurrently, materialize, new_scratch_path
from ledgersift.sources.bundles import BundleTables
from ledgersift.sources.tables import read_table


def publish_model_bundles(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Publish all bundles, refresh the metadata of those with stored predictions, and list the stored bundles."""
    store = inputs.workspace(spark, output).bundles
    results, _ = concurrently(
        spark,
        [
            lambda: materialize(inputs.load_results(spark, sf_dir)),
            lambda: store.publish(BundleTables.read(spark, sf_dir)),
        ],
    )
    republish(store, results)
    evaluated_configs = results.selectExpr(
        "resampling", "kernel", "true AS republished"
    )
    return (
        store.tables()
        .describe()
        .join(evaluated_configs, ["resampling", "kernel"], "left")
        .withColumn("metadata", F.when(F.col("republished"), F.col("metadata")))
        .fillna({"republished": False})
        .select("model_name", "republished", "support_count", "metadata.*")
    )


def load_model_bundles(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Save every bundle, load each by name, and summarise its model, scaler and metadata."""
    store = inputs.workspace(spark, output).bundles
    store.publish(BundleTables.read(spark, sf_dir))
    metadata_fields = (
        "training_date",
        "training_samples",
        "test_samples",
        "f1_score",
        "pr_auc",
    )
    return (
        store.tables(store.names())
        .describe()
        .selectExpr(
            "model_name",
            "kernel",
            "gamma",
            "intercept",
            "support_count",
            "coef_abs_sum",
            "size(feature_columns) AS feature_count",
            "aggregate(scaler_scale, 0D, (total, scale) -> total + scale) AS scale_sum",
            "metadata_ok",
            *(
                f"metadata.{name}"
                for name in (*metadata_fields, "true_positives", "false_negatives")
            ),
        )
    )


def score_payments(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Score every payment with the live model, and store the scores."""
    payments = read_table(spark, sf_dir, "payments")
    scores_dir = inputs.workspace(spark, output).scores
    return store_scores(
        payments, inputs.load_live_bundle(spark, sf_dir), ["txn_id"], scores_dir
    ).drop("model_name")


def score_csv_with_best_model(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the CSV lines, and score the accepted ones with the bundle that has the highest recorded F1."""
    workspace = inputs.workspace(spark, output)
    bundle_tables = BundleTables.read(spark, sf_dir)
    best_bundle, _ = concurrently(
        spark,
        [
            lambda: bundle_tables.load(bundle_tables.best_name()),
            lambda: workspace.log.ingest(read_table(spark, sf_dir, "csv_lines")),
        ],
    )
    return store_scores(
        workspace.log.payments(),
        best_bundle,
        ["file_name", "line_no"],
        workspace.scores,
    )


def store_test_predictions(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Score each strategy's prepared test set with its published models, and store predictions per configuration."""
    workspace = inputs.workspace(spark, output)
    predict_with_bundles(
        read_table(spark, sf_dir, "prepared_rows"),
        BundleTables.read(spark, sf_dir),
        workspace,
    )
    return workspace.predictions.read()


def backfill_predictions(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill missing predictions so that every published model has scored every held-out payment."""
    archive = PredictionArchive(spark, output or new_scratch_path(spark, "predictions"))
    archive.adopt(read_table(spark, sf_dir, "stored_predictions"))
    archive.backfill(
        read_table(spark, sf_dir, "payments"),
        BundleTables.read(spark, sf_dir).load_all(),
    )
    return archive.read()


def backtest_stored_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate every published model on all labelled payments.

    Payments are ranked by margin because probabilities saturate at extreme margins, which would cause ties.
    """
    payments = filter_labelled(read_table(spark, sf_dir, "payments"))
    scores = scoring.score_payments(
        payments, BundleTables.read(spark, sf_dir).load_all(), ["label"]
    )
    metrics = evaluate(scores, ["model_name"], rounded_sort_key(F.col("margin")))
    return metrics.select("model_name", *CONFUSION_CELLS, "accuracy", *HEADLINE_METRICS)


def daily_top_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the live model's 20 highest-risk payments per day for analyst review."""
    return alerts.daily_top_alerts(
        read_table(spark, sf_dir, "payments"), inputs.load_live_bundle(spark, sf_dir)
    )


def receiver_risk_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise the accounts that receive payments flagged by the live model."""
    return alerts.receiver_risk(
        read_table(spark, sf_dir, "payments"), inputs.load_live_bundle(spark, sf_dir)
    )


def explain_linear_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three features that contribute most to the fraud score of each linear model alert."""
    bundle = BundleTables.read(spark, sf_dir).load(inputs.EXPLANATION_MODEL)
    return alerts.explain_alerts(read_table(spark, sf_dir, "payments"), bundle)


def permutation_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the drop in the live model's F1 when each feature is permuted across the labelled payments."""
    return importance.permutation_importance(
        read_table(spark, sf_dir, "payments"), inputs.load_live_bundle(spark, sf_dir)
    )
