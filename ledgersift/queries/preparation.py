"""Queries that sample, split, scale and store training data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.operators import sampling
from ledgersift.operators.diagnostics import with_all_features
from ledgersift.operators.features import fit_feature_state, filter_labelled
from ledgersift.operators.scaling import feature_statistics
from ledgersift.plans import reports
from ledgersift.plans.preparation import prepare_sets, standardise
from ledgersift.queries import inputs
from ledgersift.runtime import concurrently, materialize, union_all
from ledgersift.sources.tables import read_table

SAMPLE_SIZES = (100_000, 10_000)


def sample_exact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw two seeded uniform samples of exactly 100,000 and 10,000 payments."""
    sampler = sampling.ExactSampler(
        read_table(spark, sf_dir, "payments"), "txn_id", "sample"
    )
    samples = concurrently(
        spark, [partial(sampler.sample, size) for size in SAMPLE_SIZES]
    )
    return union_all(
        sample.selectExpr(
            f"{size}L AS sample_size", "txn_id", "step", "txn_type", "isfraud"
        )
        for size, sample in zip(SAMPLE_SIZES, samples)
    )


def split_stratified(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the labelled payments 80/20 into train and test sets, stratified by label."""
    split = sampling.split_stratified(
        filter_labelled(read_table(spark, sf_dir, "payments"))
    )
    return split.select("txn_id", "label", "split")


def scaler_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each feature's mean and scale, excluding payments held out by earlier runs."""
    feature_state = fit_feature_state(read_table(spark, sf_dir, "payments"))
    train_stats = feature_statistics(
        feature_state.vectors(
            _assign_holdout_split(spark, sf_dir).filter("split = 'train'")
        )
    )
    filled_stats = with_all_features(train_stats).fillna(
        {"row_count": 0, "mean": 0.0, "scale": 1.0}
    )
    return filled_stats.withColumnRenamed("row_count", "train_count")


def scaler_transform(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Standardise every payment's features using statistics from the training split."""
    feature_state = fit_feature_state(read_table(spark, sf_dir, "payments"))
    scaled, _ = standardise(_assign_holdout_split(spark, sf_dir), feature_state)
    return scaled.withColumnRenamed("row_id", "txn_id")


def prepare_training_sets(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write scaled train and test sets for all four resampling strategies and return their row counts."""
    workspace = inputs.workspace(spark, output)
    prepare_sets(read_table(spark, sf_dir, "payments"), workspace)
    return reports.rebalancing_summary(workspace.sets.read())


def store_prepared_sets(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Import the prepared sets into a workspace, overwrite the unbalanced set, and report their shapes."""
    dataset_store = inputs.workspace(spark, output).sets
    prepared = read_table(spark, sf_dir, "prepared_rows").withColumn(
        "synthetic", F.lit(False)
    )
    dataset_store.replace(prepared)
    if dataset_store.is_stored("none"):
        dataset_store.replace(prepared.filter("resampling = 'none'"))
    return reports.set_shapes(dataset_store.read())


def class_distribution_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the class distribution of each strategy's stored training set, warning about each missing set."""
    return reports.class_distribution_report(read_table(spark, sf_dir, "prepared_rows"))


def imbalance_comparison(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Return class counts before and after each resampling strategy, and export the latter to CSV."""
    comparison = materialize(
        reports.imbalance_comparison(read_table(spark, sf_dir, "prepared_rows"))
    )
    rebalanced_counts = comparison.filter(F.col("stage") == reports.AFTER_REBALANCING)
    reports.export_class_balance(
        rebalanced_counts, inputs.workspace(spark, output).reports
    )
    return comparison


def _assign_holdout_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add ``label`` and ``split`` to all payments: test if a stored prediction exists, otherwise train."""
    holdout_ids = materialize(
        read_table(spark, sf_dir, "stored_predictions").select("txn_id").distinct()
    )
    return (
        read_table(spark, sf_dir, "payments")
        .join(holdout_ids.withColumn("split", F.lit("test")), "txn_id", "left")
        .fillna({"split": "train"})
        .withColumn("label", F.col("isfraud"))
    )
