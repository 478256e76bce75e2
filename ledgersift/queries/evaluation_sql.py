"""DuckDB SQL queries for evaluating stored predictions."""

CONFUSION_COUNTS = """
    count(*) FILTER (label = 1 AND prediction = 1) AS tp, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 0 AND prediction = 0) AS tn, count(*) FILTER (label = 1 AND prediction = 0) AS fn"""

RATES = """
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""

GRID_ORDER = """
    list_position(['none', 'smote', 'undersample', 'smotetomek'], resampling) NULLS LAST, resampling,
    list_position(['linear', 'rbf', 'poly', 'sigmoid'], kernel) NULLS LAST, kernel"""

_DEDUPLICATED_PREDICTIONS = """
once AS (
    SELECT DISTINCT *, resampling || '_' || kernel AS config, IF(isnan(probability), NULL, probability) AS score
    FROM stored_predictions
)"""

# Defines the `confusion`, `ranking` and `metrics` CTEs. Requires a `once` CTE with one row per model and payment.
METRICS = f"""
confusion AS (
    SELECT resampling, kernel, {CONFUSION_COUNTS}, (tp + tn) / count(*) AS accuracy, {RATES}
    FROM once GROUP BY resampling, kernel
), ranked AS (
    SELECT *,
        (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank, avg(label) OVER falling AS precision_here
    FROM once
    WINDOW rising AS (PARTITION BY resampling, kernel ORDER BY score NULLS LAST),
        falling AS (PARTITION BY resampling, kernel ORDER BY score DESC NULLS LAST)
), ranking AS (
    SELECT resampling, kernel,
        count(score) FILTER (label = 1) AS fraud_count, count(score) FILTER (label = 0) AS legit_count,
        count(*) - count(score) AS unscored_count, count(DISTINCT score) AS threshold_count,
        (sum(mid_rank) FILTER (label = 1 AND score IS NOT NULL) - fraud_count * (fraud_count + 1) / 2)
            / nullif(fraud_count * legit_count, 0) AS roc_auc,
        avg(precision_here) FILTER (label = 1 AND score IS NOT NULL) AS pr_auc
    FROM ranked GROUP BY resampling, kernel
), metrics AS (
    SELECT *, resampling || '_' || kernel AS config FROM confusion JOIN ranking USING (resampling, kernel)
)"""

# Defines the `results` CTE: metrics from the stored predictions, joined to each configuration's latest logged fit.
RESULTS = f"""{_DEDUPLICATED_PREDICTIONS}, {METRICS},
results AS (
    SELECT * FROM metrics LEFT JOIN (
        SELECT * FROM fit_log
        QUALIFY row_number() OVER (PARTITION BY resampling, kernel ORDER BY finished_at DESC, fit_id DESC) = 1
    ) USING (resampling, kernel)
)"""

RESULTS_TABLE = f"""
WITH {RESULTS}
SELECT resampling, kernel, accuracy, precision, recall, f1, roc_auc, pr_auc, tp, fp, tn, fn,
    training_time, config
FROM results"""

CONFUSION_METRICS = (
    f"WITH {_DEDUPLICATED_PREDICTIONS}, {METRICS} SELECT * FROM confusion"
)

ROC_AUC = f"WITH {_DEDUPLICATED_PREDICTIONS}, {METRICS} SELECT * EXCLUDE (threshold_count, pr_auc) FROM ranking"

AVERAGE_PRECISION = f"""
WITH {_DEDUPLICATED_PREDICTIONS}, {METRICS} SELECT resampling, kernel, fraud_count, threshold_count, pr_auc FROM ranking"""

_THRESHOLD_POINTS = """
points AS (
    SELECT DISTINCT resampling, kernel, dense_rank() OVER falling AS point_no, score AS threshold,
        (sum(label) OVER falling)::BIGINT AS tp, (sum(1 - label) OVER falling)::BIGINT AS fp,
        (sum(label) OVER model)::BIGINT - tp AS fn, (sum(1 - label) OVER model)::BIGINT - fp AS tn
    FROM once WHERE score IS NOT NULL
    WINDOW model AS (PARTITION BY resampling, kernel), falling AS (model ORDER BY score DESC)
)"""

THRESHOLD_CURVE = f"""
WITH {_DEDUPLICATED_PREDICTIONS}, {_THRESHOLD_POINTS}
SELECT * EXCLUDE (fn, tn, f1), coalesce(fp / nullif(fp + tn, 0), 0) AS false_positive_rate
FROM (SELECT *, {RATES} FROM points)"""

BEST_F1_THRESHOLD = f"""
WITH {_DEDUPLICATED_PREDICTIONS}, {_THRESHOLD_POINTS}
SELECT resampling, kernel, threshold, p.tp, p.fp, p.fn, p.f1, s.f1 AS stored_f1
FROM (SELECT *, {RATES} FROM points) p JOIN (
    SELECT resampling, kernel, {CONFUSION_COUNTS}, {RATES} FROM once WHERE score IS NOT NULL GROUP BY resampling, kernel
) s USING (resampling, kernel)
QUALIFY row_number() OVER (PARTITION BY resampling, kernel ORDER BY p.f1 DESC, threshold DESC) = 1"""

CALIBRATION_BINS = f"""
WITH {_DEDUPLICATED_PREDICTIONS}
SELECT resampling, kernel, least(floor(10 * score), 9)::INTEGER AS bin_no,
    count(*) AS row_count, count(*) FILTER (label = 1) AS fraud_count,
    avg(score) AS mean_probability, fraud_count / row_count AS fraud_rate,
    count(*) FILTER (prediction = 1 AND score <= 0.5 OR prediction = 0 AND score > 0.5) AS conflict_count
FROM once WHERE score IS NOT NULL GROUP BY resampling, kernel, bin_no"""

METRIC_PIVOT = f"""
WITH {RESULTS}
SELECT metric, resampling,
    max(score) FILTER (kernel = 'linear') AS linear, max(score) FILTER (kernel = 'rbf') AS rbf,
    max(score) FILTER (kernel = 'poly') AS poly, max(score) FILTER (kernel = 'sigmoid') AS sigmoid
FROM (
    SELECT resampling, kernel,
        unnest(['f1', 'roc_auc', 'training_time']) AS metric, unnest([f1, roc_auc, training_time]) AS score
    FROM results
) GROUP BY metric, resampling"""

PRECISION_RECALL_POINTS = f"""
WITH {_DEDUPLICATED_PREDICTIONS}, {METRICS}
SELECT resampling, kernel,
    list_position(['none', 'smote', 'undersample', 'smotetomek'], resampling) AS series_no, recall, precision
FROM confusion WHERE series_no IS NOT NULL"""

TOP_CONFIGURATIONS = f"""
WITH {_DEDUPLICATED_PREDICTIONS}, {METRICS}
SELECT (row_number() OVER (ORDER BY f1 DESC, {GRID_ORDER}))::INTEGER AS place,
    config, f1, f1 / nullif(max(f1) OVER (), 0) AS relative_f1
FROM metrics QUALIFY place <= 10"""

BEST_MODEL = f"""
WITH {_DEDUPLICATED_PREDICTIONS}, {METRICS}
SELECT unnest(['precision', 'recall', 'f1', 'roc_auc', 'pr_auc']) AS metric, config,
    unnest([precision, recall, f1, roc_auc, pr_auc]) AS score
FROM (SELECT * FROM metrics ORDER BY f1 DESC, {GRID_ORDER} LIMIT 1)"""

MODEL_AGREEMENT = f"""
WITH {_DEDUPLICATED_PREDICTIONS}
SELECT a.config AS config_a, b.config AS config_b, count(*) AS shared_count,
    count(*) FILTER (a.prediction = 1 AND b.prediction = 1) AS both_flag,
    avg((a.prediction = b.prediction)::INTEGER) AS agreement,
    count(*) FILTER (a.prediction = a.label AND b.prediction != b.label) AS only_a_right,
    count(*) FILTER (a.prediction != a.label AND b.prediction = b.label) AS only_b_right
FROM once a JOIN once b ON a.txn_id = b.txn_id AND a.config < b.config GROUP BY a.config, b.config"""

ENSEMBLE_VOTES = f"""
WITH {_DEDUPLICATED_PREDICTIONS}
SELECT txn_id, max(once.label) AS label, count(*) AS model_count,
    count(*) FILTER (prediction = 1) AS fraud_votes, (fraud_votes > model_count / 2)::INTEGER AS majority,
    avg(score) AS mean_probability, count(*) FILTER (prediction != once.label) AS wrong_count
FROM once GROUP BY txn_id"""

METRICS_BY_PAYMENT_TYPE = f"""
WITH {_DEDUPLICATED_PREDICTIONS}
SELECT resampling, kernel, txn_type, {CONFUSION_COUNTS}, {RATES},
    coalesce(sum(amount) FILTER (isfinite(amount) AND label = 1 AND prediction = 1), 0) AS caught_amount,
    coalesce(sum(amount) FILTER (isfinite(amount) AND label = 1 AND prediction = 0), 0) AS missed_amount
FROM once JOIN payments USING (txn_id) GROUP BY resampling, kernel, txn_type"""

DAILY_MODEL_METRICS = f"""
WITH {_DEDUPLICATED_PREDICTIONS}
SELECT *,
    coalesce(sum(tp) OVER week / nullif(sum(tp + fp) OVER week, 0), 0) AS week_precision,
    coalesce(sum(tp) OVER week / nullif(sum(tp + fn) OVER week, 0), 0) AS week_recall
FROM (
    SELECT resampling, kernel, floor(step / 24)::INTEGER AS day_no, {CONFUSION_COUNTS}
    FROM once JOIN payments USING (txn_id) WHERE step IS NOT NULL GROUP BY resampling, kernel, day_no
) WINDOW week AS (PARTITION BY resampling, kernel ORDER BY day_no RANGE 6 PRECEDING)"""
