"""DuckDB SQL for the model serving queries."""

from ledgersift.functions.features import FEATURE_NAMES
from ledgersift.queries.evaluation_sql import GRID_ORDER, METRICS, RESULTS
from ledgersift.queries.features_sql import DERIVED_FEATURE_CTES, FROZEN_FEATURE_CTES
from ledgersift.queries.ingestion_sql import VALIDATED_LINES

# Defines `scored` from `scaled`, which has a bundle's columns, a `txn_id` and the scaled vector `x`.
_SCORING_CTES = """
sums AS (
    SELECT model_name, txn_id, sum(v.coef * CASE kernel
        WHEN 'linear' THEN list_inner_product(x, v.features)
        WHEN 'rbf' THEN exp(-gamma * list_distance(x, v.features) ** 2)
        WHEN 'poly' THEN (gamma * list_inner_product(x, v.features)) ** 3
        WHEN 'sigmoid' THEN tanh(gamma * list_inner_product(x, v.features)) END) AS weighted
    FROM scaled JOIN support_vectors v USING (model_name) GROUP BY model_name, txn_id
), scored AS (
    SELECT *, intercept + coalesce(weighted, 0) AS margin, (margin > 0)::INTEGER AS prediction,
        1 / (1 + exp(-(prob_slope * margin + prob_intercept))) AS probability
    FROM scaled LEFT JOIN sums USING (model_name, txn_id)
)"""

_STANDARDISED_FEATURES = ", ".join(
    f"({name} - scaler_mean[{index}]) / scaler_scale[{index}]"
    for index, name in enumerate(FEATURE_NAMES, 1)
)
_SCORED_MATRIX = f"scaled AS MATERIALIZED (SELECT *, [{_STANDARDISED_FEATURES}] AS x FROM matrix), {_SCORING_CTES}"

# Defines `scored`: every payment scored by the live model.
LIVE_SCORES = f"{FROZEN_FEATURE_CTES}, {_SCORED_MATRIX}"

_BUNDLE_METADATA = """
described AS (
    SELECT *, IF(json_type(try_cast(metadata_json AS JSON)) = 'OBJECT', metadata_json, NULL) AS document,
        (SELECT count(*) FROM support_vectors v WHERE v.model_name = m.model_name) AS support_count
    FROM model_bundles m
)"""


def _metadata_field_sql(path: str, sql_type: str) -> str:
    json_types = {
        "VARCHAR": "'VARCHAR'",
        "BIGINT": "'BIGINT', 'UBIGINT'",
        "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    }
    value_sql = f"try_cast(json_extract_string(document, '$.{path}') AS {sql_type})"
    return f"IF(json_type(document, '$.{path}') IN ({json_types[sql_type]}), {value_sql}, NULL)"


BUNDLE_SUMMARY = f"""
WITH {_BUNDLE_METADATA}
SELECT model_name, kernel, gamma, intercept, support_count,
    (SELECT coalesce(sum(abs(coef)), 0) FROM support_vectors v WHERE v.model_name = d.model_name)
        AS coef_abs_sum,
    len(feature_columns)::INTEGER AS feature_count, list_sum(scaler_scale) AS scale_sum,
    document IS NOT NULL AS metadata_ok,
    {_metadata_field_sql("training_date", "VARCHAR")} AS training_date,
    {_metadata_field_sql("training_samples", "BIGINT")} AS training_samples,
    {_metadata_field_sql("test_samples", "BIGINT")} AS test_samples,
    {_metadata_field_sql("metrics.f1_score", "DOUBLE")} AS f1_score,
    {_metadata_field_sql("metrics.pr_auc", "DOUBLE")} AS pr_auc,
    {_metadata_field_sql("confusion_matrix.true_positives", "BIGINT")} AS true_positives,
    {_metadata_field_sql("confusion_matrix.false_negatives", "BIGINT")} AS false_negatives
FROM described d"""

REPUBLISHED_BUNDLES = f"""
WITH {_BUNDLE_METADATA}, {RESULTS}
SELECT model_name, config IS NOT NULL AS republished, support_count,
    r.resampling AS resampling_strategy, r.kernel, strftime(finished_at, '%Y-%m-%d %H:%M:%S') AS training_date,
    accuracy, precision, recall, f1 AS f1_score, roc_auc, pr_auc,
    tp AS true_positives, fp AS false_positives, tn AS true_negatives, fn AS false_negatives,
    training_samples, tp + fp + tn + fn AS test_samples,
    IF(republished, len(feature_columns), NULL)::INTEGER AS n_features
FROM described LEFT JOIN results r ON config = model_name"""

PAYMENT_SCORES = (
    f"WITH {LIVE_SCORES} SELECT txn_id, margin, prediction, probability FROM scored"
)

BEST_MODEL_CSV_SCORES = f"""
WITH {VALIDATED_LINES}, {_BUNDLE_METADATA}, source AS (
    SELECT *, row_number() OVER (ORDER BY file_name, line_no) AS txn_id
    FROM accepted JOIN model_bundles ON model_name = (
        SELECT model_name FROM described
        ORDER BY {_metadata_field_sql("metrics.f1_score", "DOUBLE")} DESC NULLS LAST, {GRID_ORDER} LIMIT 1)
), {DERIVED_FEATURE_CTES}, {_SCORED_MATRIX}
SELECT file_name, line_no, model_name, margin, prediction, probability FROM scored"""

HELD_OUT_PREDICTIONS = f"""
WITH scaled AS (
    SELECT m.*, row_id AS txn_id, label, features AS x
    FROM prepared_rows JOIN model_bundles m USING (resampling) WHERE split = 'test'
), {_SCORING_CTES}
SELECT resampling, kernel, txn_id AS row_id, label, margin, prediction, probability FROM scored"""

BACKFILLED_PREDICTIONS = f"""
WITH source AS (
    SELECT * FROM (SELECT * FROM payments SEMI JOIN stored_predictions USING (txn_id)) p, model_bundles m
    WHERE NOT EXISTS (
        SELECT 1 FROM stored_predictions s
        WHERE s.txn_id = p.txn_id AND s.resampling = m.resampling AND s.kernel = m.kernel)
), {DERIVED_FEATURE_CTES}, {_SCORED_MATRIX}
SELECT resampling, kernel, txn_id, label, margin, prediction, probability, 'added' AS origin FROM scored
UNION
SELECT resampling, kernel, txn_id, label, margin, prediction, IF(isnan(probability), NULL, probability), 'stored'
FROM stored_predictions"""

BACKTEST = f"""
WITH source AS (SELECT * FROM payments, model_bundles WHERE isfraud IN (0, 1)), {DERIVED_FEATURE_CTES}, {_SCORED_MATRIX},
once AS (SELECT resampling, kernel, label, prediction, round(margin, 6) AS score FROM scored), {METRICS}
SELECT config AS model_name, tp, fp, tn, fn, accuracy, precision, recall, f1, roc_auc, pr_auc FROM metrics"""

DAILY_TOP_ALERTS = f"""
WITH {LIVE_SCORES}
SELECT day_no, (row_number() OVER (PARTITION BY day_no ORDER BY round(margin, 6) DESC, txn_id))::INTEGER AS place,
    txn_id, namedest, margin, probability, count(*) OVER (PARTITION BY day_no) AS day_alerts
FROM scored WHERE prediction = 1 AND step IS NOT NULL QUALIFY place <= 20"""

RECEIVER_RISK = f"""
WITH {LIVE_SCORES}
SELECT namedest, count(*) AS payment_count, count(DISTINCT nameorig) AS sender_count,
    count(*) FILTER (prediction = 1) AS alert_count, avg(prediction) AS alert_share,
    sum(amount * prediction) AS alert_amount, max(probability) AS max_probability,
    count(*) FILTER (isfraud = 1) AS known_frauds
FROM scored WHERE namedest IS NOT NULL GROUP BY namedest HAVING alert_count > 0"""

ALERT_REASONS = f"""
WITH source AS (SELECT * FROM payments JOIN model_bundles ON model_name = 'smote_linear'),
{DERIVED_FEATURE_CTES}, {_SCORED_MATRIX}, weights AS (
    SELECT position, sum(coef * entry) AS weight
    FROM (
        SELECT coef, unnest(range(27)) AS position, unnest(features) AS entry
        FROM support_vectors WHERE model_name = 'smote_linear'
    ) GROUP BY position
), contributions AS (
    SELECT *, coalesce(weight, 0) * value AS contribution
    FROM (
        SELECT txn_id, margin, unnest(range(27)) AS position, unnest({list(FEATURE_NAMES)}) AS feature,
            unnest(x) AS value
        FROM scored WHERE prediction = 1
    ) LEFT JOIN weights USING (position)
)
SELECT txn_id,
    (row_number() OVER (PARTITION BY txn_id ORDER BY round(contribution, 6) DESC, position))::INTEGER
        AS reason_rank,
    feature, contribution, margin
FROM contributions QUALIFY reason_rank <= 3"""
