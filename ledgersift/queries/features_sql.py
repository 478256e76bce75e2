"""DuckDB SQL versions of the feature queries."""

from ledgersift.functions.features import (
    BALANCE_FEATURES,
    FEATURE_NAMES,
    INDICATOR_FEATURES,
    PARTY_FEATURES,
    TIME_FEATURES,
    TYPE_FEATURES,
)
from ledgersift.queries.evaluation_sql import CONFUSION_COUNTS, RATES

FEATURE_COLUMNS = ", ".join(FEATURE_NAMES)

# SELECT expressions that unpivot the feature columns into one row per feature.
UNPIVOT_FEATURES = f"""
    unnest(range(27))::INTEGER AS position, unnest({list(FEATURE_NAMES)}) AS feature, unnest([{FEATURE_COLUMNS}]) AS value"""

# Defines the `raw` and zero-imputed `matrix` CTEs from `source`: payments with `type_names` and `large_amount`.
DERIVED_FEATURE_CTES = f"""
raw AS (
    SELECT *,
        coalesce(list_position(type_names, txn_type) - 1, len(type_names)) AS type_encoded,
        IF(txn_type = 'TRANSFER', 1, 0) AS is_transfer,
        IF(txn_type = 'CASH_OUT', 1, 0) AS is_cashout,
        is_transfer + is_cashout AS is_high_risk_type,
        (step % 24 + 24) % 24 AS hour_of_day,
        floor(step / 24)::INTEGER AS day_no,
        day_no AS day_of_month,
        IF(hour_of_day NOT BETWEEN 6 AND 21, 1, 0) AS is_night_transaction,
        IF(day_of_month % 7 IN (5, 6, -1, -2), 1, 0) AS is_weekend,
        IF(namedest LIKE 'M%', 1, 0) AS dest_is_merchant,
        IF(nameorig LIKE 'M%', 1, 0) AS orig_is_merchant,
        newbalanceorig - oldbalanceorg AS balance_change_orig,
        newbalancedest - oldbalancedest AS balance_change_dest,
        IF(oldbalanceorg = -1, amount * 'inf'::DOUBLE, amount / nullif(oldbalanceorg + 1, 0))
            AS amount_to_balance_ratio_orig,
        IF(oldbalancedest = -1, amount * 'inf'::DOUBLE, amount / nullif(oldbalancedest + 1, 0))
            AS amount_to_balance_ratio_dest,
        amount_to_balance_ratio_orig AS pct_balance_transferred,
        IF(oldbalanceorg > 0 AND NOT isnan(oldbalanceorg) AND newbalanceorig = 0, 1, 0)
            AS drains_origin_account,
        IF(amount > large_amount AND NOT isnan(amount), 1, 0) AS is_large_transaction,
        abs(oldbalanceorg - amount - newbalanceorig) AS sender_error,
        abs(oldbalancedest + amount - newbalancedest) AS receiver_error,
        IF(sender_error > 0.01 AND NOT isnan(sender_error), 1, 0) AS balance_mismatch_orig,
        IF(receiver_error > 0.01 AND NOT isnan(receiver_error), 1, 0) AS balance_mismatch_dest,
        IF(amount > 200000 AND NOT isnan(amount) AND newbalanceorig = 0, 1, 0) AS high_value_to_zero,
        is_high_risk_type * is_large_transaction AS high_risk_large_amount,
        is_night_transaction * drains_origin_account AS night_drain_interaction
    FROM source
), matrix AS (
    SELECT * REPLACE ({", ".join(f"IF(isfinite({n}::DOUBLE), {n}::DOUBLE, 0) AS {n}" for n in FEATURE_NAMES)}),
        isfraud AS label
    FROM raw
)"""

_THRESHOLD = (
    "(SELECT quantile_cont(amount, 0.95) FROM payments WHERE NOT isnan(amount))"
)

# FITTED_FEATURE_CTES fits the dictionary and threshold on all payments; FROZEN_FEATURE_CTES reuses the live model's.
FITTED_FEATURE_CTES = f"""
source AS (
    SELECT *, {_THRESHOLD} AS large_amount,
        (SELECT coalesce(list_sort(list(DISTINCT txn_type)), []) FROM payments WHERE txn_type IS NOT NULL)
            AS type_names
    FROM payments
), {DERIVED_FEATURE_CTES}"""
FROZEN_FEATURE_CTES = f"source AS (SELECT * FROM payments JOIN model_bundles ON model_name = 'smote_rbf'), {DERIVED_FEATURE_CTES}"

CLASS_BALANCE = """
    count(*) AS total, count(*) FILTER (label = 0) AS non_fraud, count(*) FILTER (label = 1) AS fraud,
    100 * non_fraud / nullif(total, 0) AS non_fraud_pct, 100 * fraud / nullif(total, 0) AS fraud_pct,
    coalesce(non_fraud / nullif(fraud, 0), 'inf'::DOUBLE) AS imbalance_ratio"""


def _build_integer_features_query(feature_names: tuple[str, ...]) -> str:
    return f"WITH {FITTED_FEATURE_CTES} SELECT txn_id, {', '.join(f'{name}::INTEGER AS {name}' for name in feature_names)} FROM matrix"


FEATURE_MATRIX = (
    f"WITH {FITTED_FEATURE_CTES} SELECT txn_id, {FEATURE_COLUMNS}, label FROM matrix"
)
TYPE_PARTY_FEATURES = _build_integer_features_query(TYPE_FEATURES + PARTY_FEATURES)
HOUR_AND_DAY_FEATURES = _build_integer_features_query(TIME_FEATURES)
BALANCE_CHANGE_FEATURES = f"WITH {FITTED_FEATURE_CTES} SELECT txn_id, {', '.join(BALANCE_FEATURES)} FROM matrix"
FRAUD_INDICATOR_FEATURES = _build_integer_features_query(INDICATOR_FEATURES)

FEATURE_REPAIR_COUNTS = f"""
WITH {FITTED_FEATURE_CTES}
SELECT position, feature, count(*) FILTER (value IS NULL OR isnan(value)) AS missing_count,
    count(*) FILTER (isinf(value)) AS infinite_count, count(*) FILTER (value = 0) AS zero_count
FROM (SELECT {UNPIVOT_FEATURES} FROM raw) GROUP BY position, feature"""

TYPE_DICTIONARY = """
SELECT (row_number() OVER (ORDER BY txn_type NULLS LAST) - 1)::INTEGER AS type_code,
    txn_type, count(*) AS row_count
FROM payments GROUP BY txn_type"""

AMOUNT_QUANTILE = f"""
SELECT count(*) AS amount_count, {_THRESHOLD} AS threshold, count(*) FILTER (amount > {_THRESHOLD}) AS large_count
FROM payments WHERE NOT isnan(amount)"""

CLASS_DISTRIBUTION = f"""
SELECT IF(grouping(txn_type) = 1, 'all', 'type') AS scope, txn_type, {CLASS_BALANCE}
FROM (SELECT txn_type, isfraud AS label FROM payments) GROUP BY ROLLUP (txn_type)"""

INDICATOR_RULE_QUALITY = f"""
WITH {FITTED_FEATURE_CTES}
SELECT indicator, txn_type, {CONFUSION_COUNTS}, {RATES}
FROM (
    SELECT txn_type, label,
        unnest({list(INDICATOR_FEATURES)}) AS indicator, unnest([{", ".join(INDICATOR_FEATURES)}]) AS prediction
    FROM matrix WHERE label IN (0, 1)
) GROUP BY indicator, txn_type"""

FEATURE_SEPARATION = f"""
WITH {FITTED_FEATURE_CTES}
SELECT position, feature,
    avg(value) FILTER (label = 1) AS fraud_mean, avg(value) FILTER (label = 0) AS legit_mean,
    (avg(mid_rank) FILTER (label = 1) - (sum(label) + 1) / 2) / nullif(sum(1 - label), 0) AS roc_auc
FROM (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM (SELECT label, {UNPIVOT_FEATURES} FROM matrix WHERE label IN (0, 1))
    WINDOW rising AS (PARTITION BY position ORDER BY value)
) GROUP BY position, feature"""

FEATURE_DRIFT = f"""
WITH {FROZEN_FEATURE_CTES}
SELECT day_no, position, feature, count(*) AS row_count, avg(value) AS mean, (mean - centre) / scale AS shift,
    count(*) FILTER ((value - centre) / scale NOT BETWEEN -3 AND 3) AS outlier_count
FROM (
    SELECT day_no, {UNPIVOT_FEATURES}, unnest(scaler_mean) AS centre, unnest(scaler_scale) AS scale
    FROM matrix WHERE step IS NOT NULL
) GROUP BY day_no, position, feature, centre, scale"""
