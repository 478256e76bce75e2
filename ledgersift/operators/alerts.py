"""Build analyst reports from flagged payments: a daily alert queue, account risk and alert explanations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.functions.arrays import Batches, to_arrays, to_matrix
from ledgersift.functions.features import day_index, feature_name, finite_or_null
from ledgersift.functions.metrics import rounded_sort_key
from ledgersift.models import Bundle
from ledgersift.operators.scoring import score_payments
from ledgersift.runtime import materialize

ALERTS_PER_DAY = 20
REASONS_PER_ALERT = 3


def daily_top_alerts(
    payments: DataFrame, bundle: Bundle, max_per_day: int = ALERTS_PER_DAY
) -> DataFrame:
    """Return each day's top flagged payments by margin, with that day's total alert count."""
    scored = score_payments(
        payments.dropna(subset="step"), [bundle], [day_index(), "txn_id", "namedest"]
    )
    alerts = materialize(scored.filter("prediction = 1"))
    daily_counts = alerts.groupBy("day_no").agg(F.count("*").alias("day_alerts"))
    # Spark also applies this rank limit before the shuffle, so no single task gets all of a high-volume day's alerts.
    rank_window = Window.partitionBy("day_no").orderBy(
        rounded_sort_key(F.col("margin")).desc(), "txn_id"
    )
    return (
        alerts.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= max_per_day)
        .join(daily_counts, "day_no")
        .select(
            "day_no",
            "place",
            "txn_id",
            "namedest",
            "margin",
            "probability",
            "day_alerts",
        )
    )


def receiver_risk(payments: DataFrame, bundle: Bundle) -> DataFrame:
    """Aggregate risk metrics for each receiving account with at least one alert."""
    passthrough_columns = [
        "namedest",
        "nameorig",
        finite_or_null("amount").alias("money"),
        "isfraud",
    ]
    return (
        score_payments(
            payments.dropna(subset="namedest"), [bundle], passthrough_columns
        )
        .groupBy("namedest")
        .agg(
            F.expr("count(*) AS payment_count"),
            F.expr("count(DISTINCT nameorig) AS sender_count"),
            F.expr("sum(prediction) AS alert_count"),
            F.expr("sum(prediction) / count(*) AS alert_share"),
            F.expr(
                "coalesce(sum(IF(prediction = 1, money, NULL)), 0D) AS alert_amount"
            ),
            F.expr("max(probability) AS max_probability"),
            F.expr("count_if(isfraud = 1) AS known_frauds"),
        )
        .filter("alert_count > 0")
    )


def explain_alerts(
    payments: DataFrame, bundle: Bundle, max_reasons: int = REASONS_PER_ALERT
) -> DataFrame:
    """Return the features that contribute most to the margin of each payment flagged by a linear model.

    Contributions are compared at six decimal places, with ties broken by feature order.
    """
    classifier = bundle.classifier
    scaler = bundle.preprocessing.scaler
    weights = bundle.classifier.weights

    def compute_top_contributions(batches: Batches) -> Batches:
        for batch in batches:
            scaled = scaler.transform_block(to_matrix(batch["features"]))
            margins = classifier.margins(scaled)
            alert_indices = np.flatnonzero(margins > 0)
            contributions = scaled[alert_indices] * weights
            top_indices = np.argsort(-contributions.round(6), axis=1, kind="stable")[
                :, :max_reasons
            ]
            yield pa.record_batch(
                {
                    "txn_id": batch["txn_id"].take(alert_indices),
                    "margin": margins[alert_indices],
                    "positions": to_arrays(top_indices.astype(np.int32)),
                    "contributions": to_arrays(
                        np.take_along_axis(contributions, top_indices, axis=1)
                    ),
                }
            )

    return (
        bundle.preprocessing.feature_state.vectors(payments, "txn_id")
        .mapInArrow(
            compute_top_contributions,
            "txn_id bigint, margin double, positions array<int>, contributions array<double>",
        )
        .select("*", F.posexplode("positions").alias("place", "position"))
        .withColumns(
            {
                "reason_rank": F.col("place") + 1,
                "contribution": F.get("contributions", "place"),
            }
        )
        .select("txn_id", "reason_rank", feature_name(), "contribution", "margin")
    )
