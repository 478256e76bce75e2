import csv

import numpy as np
import pytest

from ledgersift.operators import evaluation
from ledgersift.queries import evaluation as queries
from ledgersift.runtime import create_small_df

SCHEMA = (
    "resampling string, kernel string, label int, prediction int, probability double"
)


def predictions(spark, models):
    rows = [
        {
            "resampling": "none",
            "kernel": name,
            "label": int(label),
            "prediction": int(pred),
            "probability": score,
        }
        for name, columns in models.items()
        for label, pred, score in zip(*columns)
    ]
    return create_small_df(spark, rows, SCHEMA)


def test_metrics_match_hand_computed_values(spark):
    models = {
        "tied": (
            [1, 0, 1, 0, 1, 0, 0],
            [1, 1, 1, 0, 0, 0, 0],
            [0.9, 0.8, 0.8, 0.4, 0.3, 0.2, 0.1],
        ),
        "no fraud": ([0, 0], [0, 0], [0.1, 0.2]),
    }
    metrics = {
        row.kernel: row[2:]
        for row in evaluation.evaluate(predictions(spark, models)).collect()
    }
    assert metrics["tied"] == pytest.approx(
        (5 / 7, 2 / 3, 2 / 3, 2 / 3, 19 / 24, 34 / 45, 2, 1, 3, 1)
    )
    assert metrics["no fraud"] == (1, 0, 0, 0, None, None, 0, 0, 2, 0)


def assert_close_to_exact(estimates, exact):
    exact = {row[:2]: row for row in exact.collect()}
    estimates = estimates.collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        expected = exact[row[:2]]
        assert (row.fraud_count, row.legit_count) == (
            expected.fraud_count,
            expected.legit_count,
        )
        assert (row.roc_auc, row.pr_auc) == pytest.approx(
            (expected.roc_auc, expected.pr_auc), abs=0.002
        )


def test_approximate_ranking_metrics_handle_tied_and_clustered_scores(spark):
    rng = np.random.default_rng(9)
    labels = rng.random(20_000) < 0.4
    scores = 1 / (1 + np.exp(-rng.normal(labels)))
    rare = labels & (rng.random(len(labels)) < 0.002)
    cases = {
        "spread": scores,
        "tied": scores.round(1),
        "near 0": scores**60,
        "near 1": 1 - 1e-12 * (1 - scores),
    }
    models = {name: (labels, labels, values) for name, values in cases.items()}
    models |= {
        "rare": (rare, rare, scores),
        "unscored": ([0, 1], [0, 1], [None, np.nan]),
        "clean": ([0], [0], [0.0]),
    }
    df = predictions(spark, models)
    assert_close_to_exact(
        evaluation.approximate_ranking_metrics(df), evaluation.ranking_metrics(df)
    )


def test_approximate_ranking_metrics_handle_many_models(spark):
    df = spark.range(6000).selectExpr(
        "'none' AS resampling",
        "string(id DIV 10) AS kernel",
        "int(id % 3 = 0) AS label",
        "id % 7 / 7 AS probability",
    )
    assert_close_to_exact(
        evaluation.approximate_ranking_metrics(df), evaluation.ranking_metrics(df)
    )


def test_approximate_ranking_metrics_on_stored_predictions(spark, small_dir):
    precision = queries.average_precision(spark, small_dir).drop("fraud_count")
    exact = queries.roc_auc(spark, small_dir).join(precision, ["resampling", "kernel"])
    assert_close_to_exact(queries.ranking_metrics_approx(spark, small_dir), exact)


def test_f1_confidence_intervals_match_row_level_bootstrap(spark, small_dir):
    metrics_by_model = {
        row[:2]: row for row in queries.confusion_metrics(spark, small_dir).collect()
    }
    intervals = queries.f1_confidence_intervals(spark, small_dir).collect()
    assert len(intervals) == len(metrics_by_model)
    for row in intervals:
        metrics = metrics_by_model[row[:2]]
        outcomes = np.repeat(
            ["hit", "error", "pass"], [metrics.tp, metrics.fp + metrics.fn, metrics.tn]
        )
        resamples = np.random.default_rng(10).choice(outcomes, (3000, len(outcomes)))
        tp = (resamples == "hit").sum(axis=1)
        errors = (resamples == "error").sum(axis=1)
        bounds = np.percentile(
            2 * tp / np.maximum(2 * tp + errors, 1), [0.5, 6, 94, 99.5]
        )
        assert (row.row_count, row.f1) == (len(outcomes), metrics.f1)
        assert (
            bounds[0] <= row.f1_low <= bounds[1]
            and bounds[2] <= row.f1_high <= bounds[3]
        )


def test_results_are_written_to_single_csv_sorted_by_f1_descending(
    spark, tiny_dir, tmp_path
):
    results = queries.evaluate_stored_predictions(spark, tiny_dir, str(tmp_path))
    (path,) = tmp_path.glob("reports/results/*/*.csv")
    csv_rows = list(csv.DictReader(path.read_text().splitlines()))
    assert list(csv_rows[0]) == results.drop("config").columns
    assert [float(row["f1"]) for row in csv_rows] == sorted(
        (row.f1 for row in results.collect()), reverse=True
    )
