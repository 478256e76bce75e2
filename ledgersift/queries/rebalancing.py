"""Resampling and nearest-neighbour queries on the stored unbalanced training set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.operators import rebalancing
from ledgersift.queries import inputs
from ledgersift.runtime import materialize

# Relative error bound: an approximate neighbour is at most (1 + slack) times as far away as the true one.
APPROX_SEARCH_SLACK = 1.0


def undersample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all minority rows and an equally sized random sample of majority rows."""
    return rebalancing.undersample(inputs.read_unbalanced_train(spark, sf_dir))


def minority_knn(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest minority neighbours of each minority row by exact search."""
    return rebalancing.minority_neighbors(inputs.read_unbalanced_train(spark, sf_dir))


def minority_knn_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find five approximate nearest minority neighbours of each minority row, probing fewer cells."""
    return rebalancing.minority_neighbors(
        inputs.read_unbalanced_train(spark, sf_dir), slack=APPROX_SEARCH_SLACK
    )


def smote(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Balance the training set by adding synthetic minority rows interpolated between neighbours."""
    return rebalancing.smote(inputs.read_unbalanced_train(spark, sf_dir))


def tomek_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find all pairs of fraudulent and legitimate rows that are mutual nearest neighbours."""
    return rebalancing.tomek_links(inputs.read_unbalanced_train(spark, sf_dir))


def tomek_links_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find Tomek links with an approximate search that probes fewer cells and may miss a few links."""
    return rebalancing.tomek_links(
        inputs.read_unbalanced_train(spark, sf_dir), APPROX_SEARCH_SLACK
    )


def smote_tomek(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Apply SMOTE, store the rows left after Tomek link removal, and return all rows with a ``kept`` flag."""
    oversampled = materialize(
        rebalancing.smote(inputs.read_unbalanced_train(spark, sf_dir))
    )
    flagged = rebalancing.mark_tomek_links(oversampled)
    cleaned = flagged.filter("kept").selectExpr(
        "*", "'smotetomek' AS resampling", "'train' AS split"
    )
    inputs.workspace(spark, output).sets.replace(cleaned)
    return flagged
