"""DuckDB SQL for the final state of the streaming jobs' output tables, after all input is processed."""

from ledgersift.queries.features_sql import (
    CLASS_BALANCE,
    FROZEN_FEATURE_CTES,
    FEATURE_COLUMNS,
    UNPIVOT_FEATURES,
)
from ledgersift.queries.serving_sql import LIVE_SCORES

FROZEN_FEATURES = (
    f"WITH {FROZEN_FEATURE_CTES} SELECT txn_id, {FEATURE_COLUMNS}, label FROM matrix"
)

FRAUD_ALERTS = f"""
WITH {LIVE_SCORES} SELECT txn_id, step, nameorig, namedest, margin, probability FROM scored WHERE margin > 0"""

RECEIVER_TOTALS = f"""
WITH {LIVE_SCORES}
SELECT namedest, count(*) AS payment_count, count(*) FILTER (margin > 0) AS alert_count,
    min(step) FILTER (margin > 0) AS first_alert_step, max(step) FILTER (margin > 0) AS last_alert_step,
    max(probability) AS max_probability
FROM scored WHERE namedest IS NOT NULL GROUP BY namedest"""

DAILY_CLASS_BALANCE = f"""
SELECT floor(step / 24)::INTEGER AS day_no, {CLASS_BALANCE}
FROM (SELECT step, isfraud AS label FROM payments WHERE step IS NOT NULL) GROUP BY day_no"""

FEATURE_STATISTICS = f"""
WITH {FROZEN_FEATURE_CTES}
SELECT position, feature, count(*) AS row_count, avg(value) AS mean,
    IF(min(value) < max(value), stddev_pop(value), 1) AS scale
FROM (SELECT {UNPIVOT_FEATURES} FROM matrix) GROUP BY position, feature"""

MISSED_FRAUDS = """
SELECT DISTINCT resampling, kernel, txn_id, step, txn_type, IF(isfinite(amount), amount, NULL) AS amount,
    nameorig, namedest
FROM stored_predictions JOIN payments USING (txn_id) WHERE label = 1 AND prediction = 0"""
