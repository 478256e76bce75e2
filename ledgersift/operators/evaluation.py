"""Model evaluation: confusion metrics, ranking metrics, curves and confidence intervals.

Predictions have a binary ``label``, a binary ``prediction`` and a score. ``keys`` identify a model, and each
function evaluates all models in one query.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.functions.arrays import to_arrays, to_matrix
from ledgersift.functions.draws import SEED
from ledgersift.functions.grid import CONFIG_COLUMNS
from ledgersift.functions.literals import collection_literal
from ledgersift.functions.metrics import (
    CONFUSION_CELLS,
    confusion_count_aggs,
    metric_columns,
    in_confusion_cell,
    safe_divide,
)
from ledgersift.operators.ordering import running_totals, group_with_partial_counts
from ledgersift.runtime import keeps_only_result, lookup_join, materialize

FRAUD_QUANTILES = 1000
BOOTSTRAP_RESAMPLES = 20_000
PROBABILITY_BINS = 10


def deduplicate_predictions(predictions: DataFrame, *columns: str) -> DataFrame:
    """Select the prediction keys and ``columns``, deduplicating rows that were written more than once."""
    return predictions.select(*CONFIG_COLUMNS, "txn_id", *columns).distinct()


def ranking_score() -> Column:
    """Return the score used to rank predictions: the probability, falling back to the margin."""
    return F.coalesce("probability", "margin")


def confusion_metrics(
    predictions: DataFrame, keys: Sequence[str] = CONFIG_COLUMNS
) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and F1 for a batch or streaming DataFrame."""
    return (
        predictions.groupBy(*keys)
        .agg(*confusion_count_aggs())
        .withColumns(metric_columns())
    )


def score_curve(
    df: DataFrame,
    keys: Sequence[str],
    score: Column | str,
    extra_columns: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Aggregate ``frauds``, ``legits`` and sums of ``extra_columns`` for each distinct score (``threshold``).

    Adds overall totals and running totals in descending score order. Rows with a null or NaN score are grouped
    under a null threshold, counted as ``unscored`` and excluded from those totals. An optional ``copies``
    column is used as a frequency weight.
    """
    extra_columns, weight_columns = extra_columns or {}, {"copies"} & set(df.columns)
    scored = df.withColumns(
        {"threshold": F.nanvl(score, F.lit(None).cast("double")), **extra_columns}
    )
    counts = group_with_partial_counts(
        scored.select(*keys, "threshold", "label", *extra_columns, *weight_columns),
        [*keys, "threshold"],
    ).agg(
        F.expr("IF(threshold IS NULL, 0, sum(IF(label = 1, copies, 0))) AS frauds"),
        F.expr("IF(threshold IS NULL, 0, sum(IF(label = 0, copies, 0))) AS legits"),
        F.expr("IF(threshold IS NULL, sum(copies), 0) AS unscored"),
        F.expr("IF(threshold IS NULL, 0, 1) AS points"),
        *(F.sum(F.col(name) * F.col("copies")).alias(name) for name in extra_columns),
    )
    return running_totals(
        counts, keys, "threshold", ["frauds", "legits", "points"], descending=True
    )


def curve_areas() -> list[Column]:
    """Return score curve aggregates for ``roc_auc`` (ties count as half) and ``pr_auc`` (average precision)."""
    pair_count = "double(sum(frauds)) * sum(legits)"
    precision = "try_divide(running_frauds, running_frauds + running_legits)"
    return [
        F.expr(
            f"try_divide(sum(legits * (running_frauds - frauds / 2)), {pair_count}) AS roc_auc"
        ),
        F.expr(f"try_divide(sum(frauds * {precision}), sum(frauds)) AS pr_auc"),
    ]


@keeps_only_result
def ranking_metrics(
    predictions: DataFrame,
    keys: Sequence[str] = CONFIG_COLUMNS,
    score: Column | str = "probability",
) -> DataFrame:
    """Compute exact ROC-AUC and average precision, with the underlying counts."""
    return (
        score_curve(predictions, keys, score)
        .groupBy(*keys)
        .agg(
            F.sum("frauds").alias("fraud_count"),
            F.sum("legits").alias("legit_count"),
            F.sum("unscored").alias("unscored_count"),
            F.sum("points").alias("threshold_count"),
            *curve_areas(),
        )
    )


@keeps_only_result
def evaluate(
    predictions: DataFrame,
    keys: Sequence[str] = CONFIG_COLUMNS,
    score: Column | str = "probability",
) -> DataFrame:
    """Compute all six metrics and the confusion matrix in one pass over the predictions."""
    return (
        score_curve(
            predictions,
            keys,
            score,
            {cell: in_confusion_cell(cell).cast("int") for cell in CONFUSION_CELLS},
        )
        .groupBy(*keys)
        .agg(
            *curve_areas(),
            *(
                F.expr(f"coalesce(sum({cell}), 0) AS {cell}")
                for cell in CONFUSION_CELLS
            ),
        )
        .withColumns(metric_columns())
        .select(
            *keys,
            "accuracy",
            "precision",
            "recall",
            "f1",
            "roc_auc",
            "pr_auc",
            *CONFUSION_CELLS,
        )
    )


def threshold_curve(
    predictions: DataFrame, keys: Sequence[str] = CONFIG_COLUMNS
) -> DataFrame:
    """Compute the ROC and precision-recall curves, with one point per distinct probability."""
    return score_curve(
        predictions.dropna(subset="probability"), keys, "probability"
    ).select(
        *keys,
        F.col("running_points").alias("point_no"),
        "threshold",
        F.col("running_frauds").alias("tp"),
        F.col("running_legits").alias("fp"),
        safe_divide("running_frauds", "running_frauds + running_legits").alias(
            "precision"
        ),
        safe_divide("running_frauds", "total_frauds").alias("recall"),
        safe_divide("running_legits", "total_legits").alias("false_positive_rate"),
    )


@keeps_only_result
def best_f1_threshold(
    predictions: DataFrame, keys: Sequence[str] = CONFIG_COLUMNS
) -> DataFrame:
    """Return the highest probability threshold that maximizes F1, along with the F1 of the stored predictions."""
    prediction_columns = {
        "flagged": F.col("prediction"),
        "caught": F.expr("prediction * label"),
    }
    curve = (
        score_curve(
            predictions.dropna(subset="probability"),
            keys,
            "probability",
            prediction_columns,
        )
        .withColumnsRenamed({"running_frauds": "tp", "running_legits": "fp"})
        .withColumn("fn", F.expr("total_frauds - tp"))
        .withColumns(metric_columns("f1"))
    )
    best_points = curve.groupBy(*keys).agg(
        F.max(F.struct("f1", "threshold", "tp", "fp", "fn")).alias("best"),
        safe_divide("2 * sum(caught)", "sum(flagged) + sum(frauds)").alias("stored_f1"),
    )
    return best_points.select(
        *keys, "best.threshold", "best.tp", "best.fp", "best.fn", "best.f1", "stored_f1"
    )


def calibration_bins(
    predictions: DataFrame, keys: Sequence[str] = CONFIG_COLUMNS
) -> DataFrame:
    """Compare predicted and observed fraud rates per bin, and count predictions that contradict their probability."""
    bin_index = F.expr(
        f"int(least(floor({PROBABILITY_BINS} * probability), {PROBABILITY_BINS - 1})) AS bin_no"
    )
    return (
        predictions.dropna(subset="probability")
        .groupBy(*keys, bin_index)
        .agg(
            F.count("*").alias("row_count"),
            F.sum("label").alias("fraud_count"),
            F.avg("probability").alias("mean_probability"),
            F.avg("label").alias("fraud_rate"),
            F.expr(
                "count_if((prediction = 1) != (probability > 0.5D)) AS conflict_count"
            ),
        )
    )


def approximate_ranking_metrics(
    predictions: DataFrame, keys: Sequence[str] = CONFIG_COLUMNS
) -> DataFrame:
    """Approximate ROC-AUC and average precision from a probability histogram, avoiding a full sort.

    Bin edges are approximate quantiles of a model's fraud scores, and each edge value gets its own bin. This keeps
    ties exact and, however skewed the scores, any other bin holds only about 0.1% of the frauds.
    """
    quantile_levels = collection_literal(
        np.linspace(0, 1, FRAUD_QUANTILES + 1).tolist(), "array<double>"
    )
    cleaned = predictions.withColumns(
        {"probability": F.expr("nanvl(probability, NULL)"), "model": F.xxhash64(*keys)}
    )
    bin_edges = (
        cleaned.filter("label = 1")
        .groupBy("model")
        .agg(
            F.array_distinct(
                F.percentile_approx("probability", quantile_levels, 5 * FRAUD_QUANTILES)
            ).alias("cuts")
        )
    )
    # Count the model's bin edges below each score by binary search, with one projection per step.
    binned = lookup_join(cleaned, materialize(bin_edges), "model").withColumn(
        "below", F.lit(0)
    )
    for stride in (
        2**bit for bit in reversed(range((FRAUD_QUANTILES + 1).bit_length()))
    ):
        binned = binned.withColumn(
            "below",
            F.expr(
                f"below + IF(get(cuts, below + {stride - 1}) < probability, {stride}, 0)"
            ),
        )
    bin_counts = (
        binned.withColumn(
            "range_no", F.expr("2 * below + IF(get(cuts, below) = probability, 1, 0)")
        )
        .groupBy(*keys, "range_no")
        .agg(
            F.expr("count_if(label = 1 AND probability IS NOT NULL) AS frauds"),
            F.expr("count_if(label = 0 AND probability IS NOT NULL) AS legits"),
        )
    )
    descending_window = Window.partitionBy(*keys).orderBy(F.desc("range_no"))
    return (
        bin_counts.withColumns(
            {
                f"running_{name}": F.sum(name).over(descending_window)
                for name in ("frauds", "legits")
            }
        )
        .groupBy(*keys)
        .agg(
            F.sum("frauds").alias("fraud_count"),
            F.sum("legits").alias("legit_count"),
            *curve_areas(),
        )
    )


def f1_intervals(
    predictions: DataFrame,
    keys: Sequence[str] = CONFIG_COLUMNS,
    confidence: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Compute a bootstrap confidence interval for each model's F1.

    The F1 of a resample depends only on its confusion counts, which follow a multinomial
    distribution. The rows are therefore aggregated once, and the four counts are resampled directly.
    """

    def bootstrap_interval(counts: np.ndarray) -> np.ndarray:
        resampled = np.random.default_rng(seed).multinomial(
            counts.sum(), counts / counts.sum(), BOOTSTRAP_RESAMPLES
        )
        tp, fp, _, fn = resampled.T
        quantile_levels = [(1 - confidence) / 2, (1 + confidence) / 2]
        return np.quantile(
            2 * tp / np.maximum(2 * tp + fp + fn, 1),
            quantile_levels,
            method="inverted_cdf",
        )

    @F.arrow_udf("array<double>")
    def bootstrap_intervals(counts: pa.Array) -> pa.Array:
        return to_arrays(
            np.array([bootstrap_interval(row) for row in to_matrix(counts)])
        )

    return (
        confusion_metrics(predictions, keys)
        .withColumn("ends", bootstrap_intervals(F.array(*CONFUSION_CELLS)))
        .selectExpr(
            *keys,
            "tp + fp + tn + fn AS row_count",
            "f1",
            "ends[0] AS f1_low",
            "ends[1] AS f1_high",
        )
    )
