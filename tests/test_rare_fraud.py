"""Check reference values for an imbalanced dataset of 100,000 payments with only 141 fraud cases."""

import pytest

from ledgersift.functions.metrics import class_balance
from ledgersift.operators.evaluation import evaluate
from ledgersift.operators.rebalancing import smote, undersample
from ledgersift.operators.sampling import split_stratified

TEST_FRAUDS, TEST_LEGITS = 28, 19_972

# (true positives, false positives, resulting F1) on the test set for each configuration.
EXPECTED_OUTCOMES = {
    "none_linear": (28, 1, 0.982456),
    "none_rbf": (26, 0, 0.962963),
    "none_poly": (28, 1, 0.982456),
    "none_sigmoid": (22, 3698, 0.011740),
    "smote_linear": (28, 1, 0.982456),
    "smote_rbf": (28, 0, 1.0),
    "smote_poly": (24, 4, 0.857143),
    "smote_sigmoid": (24, 1900, 0.024590),
    "undersample_linear": (28, 20, 0.736842),
    "undersample_rbf": (25, 245, 0.167785),
    "undersample_poly": (11, 21, 0.366667),
    "undersample_sigmoid": (23, 419, 0.097872),
    "smotetomek_linear": (28, 1, 0.982456),
    "smotetomek_rbf": (28, 0, 1.0),
    "smotetomek_poly": (24, 4, 0.857143),
    "smotetomek_sigmoid": (24, 1900, 0.024590),
}


def test_training_set_sizes_per_resampling_strategy(spark):
    df = spark.range(100_000).selectExpr(
        "id AS row_id", "int(id < 141) AS label", "array(sin(id)) AS features"
    )
    train = split_stratified(df, "row_id").filter("split = 'train'")

    def get_balance(train_df):
        return tuple(train_df.agg(*class_balance("label")).first())

    assert get_balance(train) == pytest.approx(
        (80_000, 79_887, 113, 99.85875, 0.14125, 706.9646017699115), rel=1e-12
    )
    assert get_balance(smote(train)) == (159_774, 79_887, 79_887, 50, 50, 1)
    assert get_balance(undersample(train)) == (226, 113, 113, 50, 50, 1)
