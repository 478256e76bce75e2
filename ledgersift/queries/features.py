"""Feature engineering and feature diagnostics queries on the payment log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgersift.functions.features import (
    BALANCE_FEATURES,
    INDICATOR_FEATURES,
    PARTY_FEATURES,
    TIME_FEATURES,
    TYPE_FEATURES,
    feature,
)
from ledgersift.functions.metrics import class_balance
from ledgersift.operators import diagnostics
from ledgersift.operators.features import (
    LARGE_AMOUNT_QUANTILE,
    build_feature_table,
    fit_feature_state,
    fit_large_amount_threshold,
    fit_type_dictionary,
    with_large_amount_threshold,
)
from ledgersift.queries.inputs import LIVE_MODEL, workspace
from ledgersift.runtime import summary_task_count
from ledgersift.sources.bundles import BundleTables
from ledgersift.sources.tables import read_table

# The approximate threshold has a relative rank error of at most 1 / APPROX_QUANTILE_ACCURACY.
APPROX_QUANTILE_ACCURACY = 5000


def feature_matrix(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Return the 27 features, in model order, and the label for each payment.

    The large-amount threshold and the stored type dictionary's path are attached as metadata to the
    columns derived from them.
    """
    payments = read_table(spark, sf_dir, "payments")
    return build_feature_table(
        payments, fit_feature_state(payments), workspace(spark, output).dictionaries
    )


def type_party_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each payment's encoded type, high-risk type flags and merchant flags."""
    payments = read_table(spark, sf_dir, "payments")
    encoded = fit_type_dictionary(payments).encode(payments)
    return encoded.select(
        "txn_id", *(feature(name, "int") for name in TYPE_FEATURES + PARTY_FEATURES)
    )


def time_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each payment's hour and day, with night and weekend flags."""
    payments = read_table(spark, sf_dir, "payments")
    return payments.select("txn_id", *(feature(name, "int") for name in TIME_FEATURES))


def balance_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each payment's sender and receiver balance changes and amount-to-balance ratios."""
    return read_table(spark, sf_dir, "payments").select(
        "txn_id", *map(feature, BALANCE_FEATURES)
    )


def fraud_indicator_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return flags for drained accounts, large amounts, balance mismatches and their interactions."""
    payments = read_table(spark, sf_dir, "payments")
    with_threshold = with_large_amount_threshold(
        payments, fit_large_amount_threshold(payments)
    )
    return with_threshold.select(
        "txn_id", *(feature(name, "int") for name in INDICATOR_FEATURES)
    )


def feature_repair_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the missing and infinite values imputed with zero in each feature."""
    payments = read_table(spark, sf_dir, "payments")
    return diagnostics.feature_repair_counts(payments, fit_feature_state(payments))


def type_dictionary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the code and row count for each payment type. A null type gets the highest code."""
    payments = read_table(spark, sf_dir, "payments")
    counts = payments.groupBy("txn_type").agg(F.count("*").alias("row_count"))
    return (
        fit_type_dictionary(payments)
        .encode(counts)
        .select("type_code", "txn_type", "row_count")
    )


def amount_quantile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact large-amount threshold and count the payments above it."""
    payments = read_table(spark, sf_dir, "payments").dropna(subset="amount")
    threshold = F.lit(fit_large_amount_threshold(payments)).cast("double")
    return payments.agg(
        F.count("*").alias("amount_count"),
        threshold.alias("threshold"),
        F.count_if(F.col("amount") > threshold).alias("large_count"),
    )


def amount_quantile_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the large-amount threshold in a single scan, overall and per payment type."""
    return _aggregate_overall_and_by_type(
        read_table(spark, sf_dir, "payments")
        .dropna(subset="amount")
        .coalesce(summary_task_count(spark)),
        F.count("*").alias("amount_count"),
        F.percentile_approx(
            "amount", LARGE_AMOUNT_QUANTILE, APPROX_QUANTILE_ACCURACY
        ).alias("threshold"),
    )


def class_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the class distribution of the raw payment log, overall and per payment type."""
    return _aggregate_overall_and_by_type(
        read_table(spark, sf_dir, "payments"), *class_balance("isfraud")
    )


def indicator_rule_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate each fraud indicator as a standalone rule, per payment type."""
    payments = read_table(spark, sf_dir, "payments")
    return diagnostics.indicator_quality(payments, fit_large_amount_threshold(payments))


def feature_separation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how well each feature alone separates fraudulent from legitimate payments."""
    payments = read_table(spark, sf_dir, "payments")
    return diagnostics.feature_separation(payments, fit_feature_state(payments))


def feature_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure daily feature drift against the live model's scaler statistics."""
    preprocessing = BundleTables.read(spark, sf_dir).load_preprocessing(LIVE_MODEL)
    return diagnostics.feature_drift(
        read_table(spark, sf_dir, "payments"), preprocessing
    )


def _aggregate_overall_and_by_type(payments: DataFrame, *aggs: Column) -> DataFrame:
    totals = payments.rollup("txn_type").agg(
        F.expr("IF(grouping(txn_type) = 1, 'all', 'type') AS scope"), *aggs
    )
    # A rollup returns no rows for empty input, so fall back to a global aggregate if the overall row is missing.
    fallback = payments.limit(0).agg(
        F.lit("all").alias("scope"), F.lit(True).alias("stand_in"), *aggs
    )
    row_num = F.row_number().over(
        Window.partitionBy("scope", "txn_type").orderBy(F.asc_nulls_first("stand_in"))
    )
    result = (
        totals.unionByName(fallback, allowMissingColumns=True)
        .withColumn("place", row_num)
        .filter("place = 1")
    )
    return result.select("scope", *totals.drop("scope").columns)
