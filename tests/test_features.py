import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgersift.functions.features import FEATURE_NAMES
from ledgersift.operators import features
from ledgersift.operators.diagnostics import feature_repair_counts
from ledgersift.operators.features import (
    FeatureState,
    TypeList,
    TypeTable,
    build_feature_table,
    fit_feature_state,
)
from ledgersift.operators.scaling import fit_scaler
from ledgersift.sources.tables import SCHEMAS
from tests.support import make_train_df

STATE = FeatureState(
    TypeList(("CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER")), 250_000.0
)

# Synthetic payments, in order: typical, account drained at night, three boundary values, deposit,
# zero denominators, missing values with an unknown type, and a one-cent balance mismatch.
PAYMENTS = [
    (1, 1, "PAYMENT", 100.0, "C1", 999.0, 899.0, "M1", 0.0, 0.0, 0),
    (2, 22, "TRANSFER", 300000.0, "C2", 300000.0, 0.0, "C9", 0.0, 0.0, 1),
    (3, 126, "CASH_OUT", 200000.0, "C3", 0.0, 0.0, "C8", 99999.0, 299999.0, 0),
    (4, 173, "CASH_IN", 50.0, "M4", 99.0, 149.0, "C7", 199.0, 149.0, 0),
    (5, 165, "DEBIT", 10.0, "C5", -1.0, -11.0, "m6", -1.0, 9.0, 0),
    (6, None, "REFUND", math.nan, "C6", 10.0, 0.0, "C5", 0.0, 0.0, 0),
    (7, 743, "PAYMENT", 99.99, "C7", 100.0, 0.0, "M2", 0.0, 0.0, 0),
]
EXPECTED_FEATURES = {
    "amount": [100, 300000, 200000, 50, 10, 0, 99.99],
    "oldbalanceorg": [999, 300000, 0, 99, -1, 10, 100],
    "newbalanceorig": [899, 0, 0, 149, -11, 0, 0],
    "oldbalancedest": [0, 0, 99999, 199, -1, 0, 0],
    "newbalancedest": [0, 0, 299999, 149, 9, 0, 0],
    "type_encoded": [3, 4, 1, 0, 2, 5, 3],
    "is_transfer": [0, 1, 0, 0, 0, 0, 0],
    "is_cashout": [0, 0, 1, 0, 0, 0, 0],
    "is_high_risk_type": [0, 1, 1, 0, 0, 0, 0],
    "hour_of_day": [1, 22, 6, 5, 21, 0, 23],
    "day_of_month": [0, 0, 5, 7, 6, 0, 30],
    "is_night_transaction": [1, 1, 0, 1, 0, 0, 1],
    "is_weekend": [0, 0, 1, 0, 1, 0, 0],
    "dest_is_merchant": [1, 0, 0, 0, 0, 0, 1],
    "orig_is_merchant": [0, 0, 0, 1, 0, 0, 0],
    "balance_change_orig": [-100, -300000, 0, 50, -10, -10, -100],
    "balance_change_dest": [0, 0, 200000, -50, 10, 0, 0],
    "amount_to_balance_ratio_orig": [0.1, 0.999997, 200000, 0.5, 0, 0, 0.99],
    "amount_to_balance_ratio_dest": [100, 300000, 2, 0.25, 0, 0, 99.99],
    "pct_balance_transferred": [0.1, 0.999997, 200000, 0.5, 0, 0, 0.99],
    "drains_origin_account": [0, 1, 0, 0, 0, 1, 1],
    "is_large_transaction": [0, 1, 0, 0, 0, 0, 0],
    "balance_mismatch_orig": [0, 0, 1, 1, 0, 0, 1],
    "balance_mismatch_dest": [1, 1, 0, 1, 0, 0, 1],
    "high_value_to_zero": [0, 1, 0, 0, 0, 0, 0],
    "high_risk_large_amount": [0, 1, 0, 0, 0, 0, 0],
    "night_drain_interaction": [0, 1, 0, 0, 0, 0, 1],
}


@pytest.fixture
def payments(spark):
    return spark.createDataFrame(PAYMENTS, SCHEMAS["payments"])


def test_features_match_hand_computed_values(payments, tmp_path):
    actual = (
        build_feature_table(payments, STATE, str(tmp_path))
        .orderBy("txn_id")
        .toArrow()
        .to_pydict()
    )
    assert tuple(EXPECTED_FEATURES) == FEATURE_NAMES
    for name, expected in EXPECTED_FEATURES.items():
        assert actual[name] == pytest.approx(expected, abs=1e-6), name


@pytest.mark.parametrize("count", [3, 300])
def test_feature_table_metadata_exposes_fitted_state_at_any_cardinality(
    spark, payments, tmp_path, count
):
    type_names = [f"type {i:03}" for i in range(count)]
    exploded_df = payments.withColumn("txn_type", F.explode(F.lit(type_names)))
    state = fit_feature_state(exploded_df)
    schema = build_feature_table(exploded_df, state, str(tmp_path)).schema
    codes = spark.read.parquet(schema["type_encoded"].metadata["type_table"])
    assert sorted(codes.collect()) == list(zip(type_names, range(count)))
    assert (
        float(schema["is_large_transaction"].metadata["large_amount"])
        == state.large_amount
    )


def test_lookup_table_fallback_produces_same_type_codes(payments, monkeypatch):
    type_list = features.fit_type_dictionary(payments.filter("txn_id < 6"))
    monkeypatch.setattr(features, "MAX_LISTED_TYPES", 2)
    table = features.fit_type_dictionary(payments.filter("txn_id < 6"))
    assert isinstance(table, TypeTable)
    assert (
        tuple(name for name, _ in table.codes.orderBy("type_code").collect())
        == type_list.names
        == STATE.types.names
    )
    from_table, from_list = (
        types.encode(payments).select("txn_id", "type_code")
        for types in (table, type_list)
    )
    assert sorted(from_table.collect()) == sorted(from_list.collect())


def test_repair_counts_include_every_feature_for_empty_input(payments):
    empty_df = payments.limit(0)
    state = fit_feature_state(empty_df)
    assert state == FeatureState(TypeList(()), None)
    assert [
        row.zero_count for row in feature_repair_counts(empty_df, state).collect()
    ] == [0] * 27


def test_scaler_uses_population_stddev_and_unit_scale_for_constant_features(spark):
    scaler = fit_scaler(
        make_train_df(spark, [(1, 0.1), (2, 0.1), (3, 0.1)], [0, 0, 1]), width=2
    )
    assert scaler.mean == (2, 0.1)
    assert scaler.scale == pytest.approx((0.816497, 1))
    scaled = list(
        scaler.transform(
            spark.createDataFrame([(3.0, 2.1)], ["a", "b"]), ["a", "b"]
        ).first()
    )
    assert scaled == pytest.approx([1.224745, 2])
    assert scaled == scaler.transform_block(np.array([[3, 2.1]]))[0].tolist()


def test_scaler_handles_values_whose_squares_or_sums_overflow(spark):
    scaler = fit_scaler(
        make_train_df(spark, [(1e160, 1e308), (0, 1.6e308)], [0, 1]), width=2
    )
    assert scaler.mean == pytest.approx((5e159, 1.3e308))
    assert scaler.scale == pytest.approx((5e159, 3e307))


def test_scaler_fitted_on_empty_input_is_identity(spark):
    scaler = fit_scaler(make_train_df(spark, [], []), width=2)
    assert (scaler.mean, scaler.scale) == ((0, 0), (1, 1))
