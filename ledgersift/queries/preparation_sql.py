"""DuckDB SQL versions of the scaling queries and prepared dataset reports."""

from ledgersift.functions.features import FEATURE_NAMES
from ledgersift.queries.features_sql import (
    CLASS_BALANCE,
    FITTED_FEATURE_CTES,
    UNPIVOT_FEATURES,
)

_SCALER_CTES = f"""{FITTED_FEATURE_CTES},
sided AS (
    SELECT *, IF(txn_id IN (SELECT txn_id FROM stored_predictions), 'test', 'train') AS split FROM matrix
), scaler AS (
    SELECT position, feature, count(seen) AS train_count, coalesce(avg(seen), 0) AS mean,
        IF(min(seen) < max(seen), stddev_pop(seen), 1) AS scale
    FROM (SELECT *, IF(split = 'train', value, NULL) AS seen FROM (SELECT split, {UNPIVOT_FEATURES} FROM sided))
    GROUP BY position, feature
)"""

SCALER_STATISTICS = f"WITH {_SCALER_CTES} SELECT * FROM scaler"

SCALED_FEATURES = f"""
WITH {_SCALER_CTES}
SELECT txn_id, split, label,
    {", ".join(f"({name} - means[{idx}]) / scales[{idx}] AS {name}" for idx, name in enumerate(FEATURE_NAMES, 1))}
FROM (
    SELECT *, (SELECT list(mean ORDER BY position) FROM scaler) AS means,
        (SELECT list(scale ORDER BY position) FROM scaler) AS scales
    FROM sided
)"""

SET_SHAPES = """
SELECT resampling, split, count(*) AS row_count, count(*) FILTER (label = 1) AS fraud_count,
    max(len(features))::INTEGER AS n_features,
    sum(list_sum([p * abs(features[p]) FOR p IN range(1, len(features) + 1)])) AS feature_checksum
FROM prepared_rows GROUP BY resampling, split"""

_CLASS_BALANCE_CTE = f"""
balance AS (SELECT resampling, {CLASS_BALANCE} FROM prepared_rows WHERE split = 'train' GROUP BY resampling)"""

CLASS_DISTRIBUTION_REPORT = f"""
WITH {_CLASS_BALANCE_CTE}
SELECT upper(resampling) AS strategy, total, non_fraud AS non_fraud_count, fraud AS fraud_count,
    non_fraud_pct, fraud_pct
FROM balance WHERE resampling IN ('none', 'smote', 'undersample', 'smotetomek')"""

IMBALANCE_COMPARISON = f"""
WITH {_CLASS_BALANCE_CTE}
SELECT 'Training Set (After Resampling)' AS stage, * FROM balance
UNION ALL
SELECT 'Training Set (Before Resampling)', 'original', * EXCLUDE (resampling)
FROM balance WHERE resampling = 'none'"""
