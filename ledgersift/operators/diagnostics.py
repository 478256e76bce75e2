"""Feature diagnostics: imputation counts, predictive power and drift."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.arrays import Batches, to_matrix
from ledgersift.functions.features import (
    FEATURE_NAMES,
    INDICATOR_FEATURES,
    day_index,
    feature,
    feature_name,
    explode_features,
)
from ledgersift.functions.literals import collection_literal
from ledgersift.functions.metrics import (
    CONFUSION_CELLS,
    metric_columns,
    in_confusion_cell,
)
from ledgersift.models import Preprocessing
from ledgersift.operators.evaluation import curve_areas, score_curve
from ledgersift.operators.features import (
    FeatureState,
    assemble_features,
    filter_labelled,
    with_large_amount_threshold,
)
from ledgersift.runtime import keeps_only_result

# A value is an outlier if it lies more than this many standard deviations from the training mean.
OUTLIER_STDDEVS = 3


def with_all_features(statistics: DataFrame) -> DataFrame:
    """Join per-feature statistics to feature names on ``position``, keeping features that have no data."""
    positions = statistics.sparkSession.range(len(FEATURE_NAMES), numPartitions=1)
    all_features = positions.selectExpr("int(id) AS position").select(
        "position", feature_name()
    )
    return all_features.join(F.broadcast(statistics), "position", "left")


def feature_repair_counts(payments: DataFrame, state: FeatureState) -> DataFrame:
    """Count each feature's missing and infinite values, which are imputed as 0, and its true zeros."""
    counts = (
        assemble_features(state.derive(payments, repaired=False))
        .select(explode_features())
        .groupBy("position")
        .agg(
            F.expr("count_if(value IS NULL OR isnan(value)) AS missing_count"),
            F.expr("count_if(abs(value) = double('inf')) AS infinite_count"),
            F.expr("count_if(value = 0) AS zero_count"),
        )
    )
    return with_all_features(counts).fillna(0)


def indicator_quality(
    payments: DataFrame, large_amount_threshold: float | None
) -> DataFrame:
    """Evaluate each rule-based indicator as a standalone classifier, per payment type."""
    flags = (feature(name, "int") for name in INDICATOR_FEATURES)
    flag_counts = (
        with_large_amount_threshold(filter_labelled(payments), large_amount_threshold)
        .groupBy("txn_type", "label", *flags)
        .count()
    )
    return (
        flag_counts.unpivot(
            ["txn_type", "label", "count"],
            list(INDICATOR_FEATURES),
            "indicator",
            "prediction",
        )
        .groupBy("indicator", "txn_type")
        .agg(
            *(
                F.sum(
                    F.when(in_confusion_cell(cell), F.col("count")).otherwise(0)
                ).alias(cell)
                for cell in CONFUSION_CELLS
            )
        )
        .withColumns(metric_columns("precision", "recall", "f1"))
    )


@keeps_only_result
def feature_separation(payments: DataFrame, state: FeatureState) -> DataFrame:
    """Compute each feature's per-class means and its exact ROC-AUC when used as a score."""
    vectors = state.vectors(filter_labelled(payments), "label")
    value_counts = vectors.mapInArrow(
        _count_values, "label int, position int, value double, copies bigint"
    )
    separation = (
        score_curve(value_counts, ["position"], "value")
        .groupBy("position")
        .agg(
            F.expr("try_divide(sum(threshold * frauds), sum(frauds)) AS fraud_mean"),
            F.expr("try_divide(sum(threshold * legits), sum(legits)) AS legit_mean"),
            *curve_areas(),
        )
    )
    return with_all_features(separation.drop("pr_auc"))


def feature_drift(payments: DataFrame, preprocessing: Preprocessing) -> DataFrame:
    """Compute the mean shift, in training standard deviations, and the outlier count per day and feature."""
    train_mean = F.get(
        collection_literal(preprocessing.scaler.mean, "array<double>"), "position"
    )
    train_scale = F.get(
        collection_literal(preprocessing.scaler.scale, "array<double>"), "position"
    )
    is_outlier = F.abs((F.col("value") - train_mean) / train_scale) > OUTLIER_STDDEVS
    return (
        preprocessing.feature_state.vectors(payments.dropna(subset="step"), day_index())
        .select("day_no", explode_features())
        .groupBy("day_no", "position")
        .agg(
            F.count("*").alias("row_count"),
            F.avg("value").alias("mean"),
            F.count_if(is_outlier).alias("outliers"),
        )
        .select(
            "day_no",
            "position",
            feature_name(),
            "row_count",
            "mean",
            ((F.col("mean") - train_mean) / train_scale).alias("shift"),
            F.col("outliers").alias("outlier_count"),
        )
    )


def _count_values(batches: Batches) -> Batches:
    """Pre-aggregate value counts by label and feature within each batch."""
    for batch in batches:
        vectors, labels = to_matrix(batch["features"]), batch["label"].to_numpy()
        for label in np.unique(labels):
            values, counts = zip(
                *(
                    np.unique(column, return_counts=True)
                    for column in vectors[labels == label].T
                )
            )
            positions = np.repeat(
                np.arange(len(values), dtype=np.int32), [*map(len, values)]
            )
            key_columns = {
                "label": np.full_like(positions, label),
                "position": positions,
            }
            yield pa.record_batch(
                key_columns
                | {"value": np.concatenate(values), "copies": np.concatenate(counts)}
            )
