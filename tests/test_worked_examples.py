"""Test queries on a small synthetic dataset against hand-calculated results."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgersift.functions.features import FEATURE_NAMES
from ledgersift.queries import evaluation, features, serving
from ledgersift.sources.tables import SCHEMAS

# The linear model's margin is (amount - 100) / 10 + 2 * is_transfer - 1.
PAYMENT_COLUMNS = (
    "txn_id",
    "step",
    "txn_type",
    "amount",
    "nameorig",
    "namedest",
    "isfraud",
)
PAYMENTS = [
    (1, 0, "TRANSFER", 150.0, "a", "x", 1),  # margin 6
    (2, 23, "PAYMENT", 120.0, "a", "x", 0),  # margin 1
    (3, 5, "TRANSFER", 100.0, "b", "y", 1),  # margin 1
    (4, 150, "PAYMENT", 100.0, None, "x", 1),  # margin -1
    (5, 170, "PAYMENT", 50.0, "c", "z", 0),  # margin -6
    (6, None, "PAYMENT", 130.0, "c", "x", None),  # margin 2
]
PREDICTION_COLUMNS = (
    "txn_id",
    "resampling",
    "kernel",
    "label",
    "prediction",
    "probability",
)
PREDICTIONS = [
    (1, "none", "linear", 1, 1, 0.9),
    (1, "none", "linear", 1, 1, 0.9),
    (2, "none", "linear", 0, 1, 0.6),
    (3, "none", "linear", 1, 1, 0.6),
    (4, "none", "linear", 1, 0, 0.3),
    (5, "none", "linear", 0, 0, 0.1),
    (1, "none", "rbf", 1, 1, 0.7),
    (2, "none", "rbf", 0, 0, math.nan),
    (3, "none", "rbf", 1, 0, None),
    (4, "none", "rbf", 1, 1, 0.5),
]


def write_tables(data_dir, **tables):
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(StructType.fromDDL(schema))
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def make_bundle_record(kernel, intercept):
    return {
        "model_name": f"smote_{kernel}",
        "resampling": "smote",
        "kernel": "linear",
        "gamma": 1.0,
        "intercept": intercept,
        "prob_slope": math.log(2),
        "prob_intercept": 0.0,
        "type_names": ["PAYMENT", "TRANSFER"],
        "large_amount": 140.0,
        "feature_columns": FEATURE_NAMES,
        "scaler_mean": [100.0] + [0.0] * 26,
        "scaler_scale": [10.0] + [1.0] * 26,
    }


@pytest.fixture(scope="module")
def rows_of(spark, tmp_path_factory):
    """Return a query runner that uses the linear model above for both live scoring and explanations."""
    weights = [
        {"amount": 1.0, "is_transfer": 2.0}.get(name, 0.0) for name in FEATURE_NAMES
    ]
    bundles = [
        make_bundle_record("linear", -1.0),
        make_bundle_record("rbf", -1.0),
        make_bundle_record("poly", -3.0),
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("worked"),
        payments=[dict(zip(PAYMENT_COLUMNS, row)) for row in PAYMENTS],
        stored_predictions=[dict(zip(PREDICTION_COLUMNS, row)) for row in PREDICTIONS],
        model_bundles=bundles,
        support_vectors=[
            {**model, "sv_id": i, "coef": 1.0, "features": weights}
            for i, model in enumerate(bundles)
        ],
    )

    def run_query(query, condition="true"):
        return [
            pytest.approx(tuple(row))
            for row in sorted(query(spark, data_dir).where(condition).collect())
        ]

    return run_query


def test_backtest(rows_of):
    roc_auc, pr_auc = 4.5 / 6, (1 + 2 / 3 + 3 / 4) / 3
    assert rows_of(serving.backtest_stored_models, "model_name != 'smote_rbf'") == [
        ("smote_linear", 2, 1, 1, 1, 0.6, 2 / 3, 2 / 3, 2 / 3, roc_auc, pr_auc),
        ("smote_poly", 1, 0, 2, 2, 0.6, 1, 1 / 3, 0.5, roc_auc, pr_auc),
    ]


def test_alert_reasons(rows_of):
    assert rows_of(serving.explain_linear_alerts, "txn_id IN (1, 3, 4)") == [
        (1, 1, "amount", 5, 6),
        (1, 2, "is_transfer", 2, 6),
        (1, 3, "oldbalanceorg", 0, 6),
        (3, 1, "is_transfer", 2, 1),
        (3, 2, "amount", 0, 1),
        (3, 3, "oldbalanceorg", 0, 1),
    ]


def test_receiver_risk(rows_of):
    assert rows_of(serving.receiver_risk_summary) == [
        ("x", 4, 2, 3, 0.75, 400, 64 / 65, 2),
        ("y", 1, 1, 1, 1, 100, 2 / 3, 1),
    ]


def test_daily_top_alerts(rows_of):
    assert rows_of(serving.daily_top_alerts) == [
        (0, 1, 1, "x", 6, 64 / 65, 3),
        (0, 2, 2, "x", 1, 2 / 3, 3),
        (0, 3, 3, "y", 1, 2 / 3, 3),
    ]


def test_model_agreement(rows_of):
    assert rows_of(evaluation.model_agreement) == [
        ("none_linear", "none_rbf", 4, 1, 0.25, 1, 2)
    ]


def test_ensemble_votes(rows_of):
    assert rows_of(evaluation.ensemble_votes) == [
        (1, 1, 2, 2, 1, 0.8, 0),
        (2, 0, 2, 1, 0, 0.6, 1),
        (3, 1, 2, 1, 0, 0.6, 1),
        (4, 1, 2, 1, 0, 0.4, 1),
        (5, 0, 1, 0, 0, 0.1, 0),
    ]


def test_daily_metrics_use_seven_day_rolling_window(rows_of):
    assert rows_of(evaluation.daily_model_metrics, "kernel = 'linear'") == [
        ("none", "linear", 0, 2, 1, 0, 0, 2 / 3, 1),
        ("none", "linear", 6, 0, 0, 0, 1, 2 / 3, 2 / 3),
        ("none", "linear", 7, 0, 0, 1, 0, 0, 0),
    ]


def test_threshold_curve_and_best_f1_threshold(rows_of):
    assert rows_of(evaluation.threshold_curve, "kernel = 'linear'") == [
        ("none", "linear", 1, 0.9, 1, 0, 1, 1 / 3, 0),
        ("none", "linear", 2, 0.6, 2, 1, 2 / 3, 2 / 3, 0.5),
        ("none", "linear", 3, 0.3, 3, 1, 0.75, 1, 0.5),
        ("none", "linear", 4, 0.1, 3, 2, 0.6, 1, 1),
    ]
    assert rows_of(evaluation.best_f1_threshold) == [
        ("none", "linear", 0.3, 3, 1, 0, 6 / 7, 2 / 3),
        ("none", "rbf", 0.5, 2, 0, 0, 1, 1),
    ]


def test_feature_drift(rows_of):
    assert rows_of(features.feature_drift, "feature = 'amount'") == [
        (0, 0, "amount", 3, 370 / 3, 7 / 3, 1),
        (6, 0, "amount", 1, 100, 0, 0),
        (7, 0, "amount", 1, 50, -5, 1),
    ]


def test_feature_separation(rows_of):
    assert rows_of(
        features.feature_separation,
        "feature IN ('amount', 'is_transfer', 'is_cashout')",
    ) == [
        (0, "amount", 350 / 3, 85, 4 / 6),
        (6, "is_transfer", 2 / 3, 0, 5 / 6),
        (7, "is_cashout", 0, 0, 0.5),
    ]


def test_empty_input_returns_overall_summary_row(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    assert features.class_distribution(spark, data_dir).collect() == [
        ("all", None, 0, 0, 0, None, None, math.inf)
    ]
    assert features.amount_quantile_approx(spark, data_dir).collect() == [
        ("all", None, 0, None)
    ]
