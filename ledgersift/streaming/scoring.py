"""Streaming jobs that compute payment features, alerts and account totals with a published model.

No job sets a watermark, so late payments are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.models import Bundle
from ledgersift.operators.features import FeatureState, build_feature_table
from ledgersift.operators.scoring import score_payments
from ledgersift.streaming.jobs import StreamJob, append_job, upsert_job


def features(
    payments: DataFrame, feature_state: FeatureState, job_dir: str
) -> StreamJob:
    """Append each payment's unscaled features, computed with a fixed dictionary and threshold."""
    return append_job(
        build_feature_table(payments, feature_state, f"{job_dir}/dictionaries"), job_dir
    )


def fraud_alerts(payments: DataFrame, bundle: Bundle, job_dir: str) -> StreamJob:
    """Append one alert for each payment that the model flags."""
    detail_cols = ["txn_id", "step", "nameorig", "namedest"]
    alerts = score_payments(payments, [bundle], detail_cols).filter("prediction = 1")
    return append_job(alerts.select(*detail_cols, "margin", "probability"), job_dir)


def receiver_alerts(payments: DataFrame, bundle: Bundle, job_dir: str) -> StreamJob:
    """Maintain running payment and alert totals for each receiving account."""
    totals = (
        score_payments(
            payments.dropna(subset="namedest"), [bundle], ["namedest", "step"]
        )
        .groupBy("namedest")
        .agg(
            F.expr("count(*) AS payment_count"),
            F.expr("count_if(prediction = 1) AS alert_count"),
            F.expr("min(IF(prediction = 1, step, NULL)) AS first_alert_step"),
            F.expr("max(IF(prediction = 1, step, NULL)) AS last_alert_step"),
            F.expr("max(probability) AS max_probability"),
        )
    )
    return upsert_job(totals, ["namedest"], job_dir, large_state=True)
