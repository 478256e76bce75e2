"""Permutation feature importance, measured as the drop in F1 when a feature is shuffled (Breiman, 2001)."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.arrays import Batches, slice_batches, to_matrix
from ledgersift.functions.draws import SEED
from ledgersift.functions.metrics import metric_columns, safe_divide
from ledgersift.models import Bundle, Classifier
from ledgersift.operators.diagnostics import with_all_features
from ledgersift.operators.features import filter_labelled
from ledgersift.operators.sampling import ExactSampler
from ledgersift.operators.scaling import Scaler

ROWS_PER_BLOCK = 2**13

_COUNT_COLUMNS = ("row_count", "tp", "fp", "fn", "base_tp", "base_fp", "base_fn")


def permutation_importance(
    payments: DataFrame, bundle: Bundle, seed: int = SEED
) -> DataFrame:
    """Compute confusion counts and the drop in F1 after permuting each feature across all labelled payments.

    Joining two random orderings by position pairs every payment with a donor row, giving a uniform permutation
    of the whole table. All features reuse this permutation, so the rows are joined only once.
    """
    features_df = bundle.preprocessing.feature_state.vectors(
        filter_labelled(payments), "txn_id", "label"
    )
    recipients_df, donors_df = (
        ExactSampler(features_df, "txn_id", role, seed).shuffled("place")
        for role in ("recipient", "donor")
    )
    paired_df = recipients_df.join(
        donors_df.selectExpr("place", "features AS donated"), "place"
    ).select("label", "features", "donated")
    count_errors = partial(
        _count_errors, bundle.classifier, bundle.preprocessing.scaler
    )
    counts_df = paired_df.mapInArrow(
        count_errors,
        ", ".join(f"{name} bigint" for name in ("position", *_COUNT_COLUMNS)),
    )
    totals_df = counts_df.groupBy("position").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    return (
        with_all_features(totals_df)
        .fillna(0)
        .withColumns(
            metric_columns("f1")
            | {"base_f1": safe_divide("2 * base_tp", "2 * base_tp + base_fp + base_fn")}
        )
        .selectExpr(
            "position",
            "feature",
            "row_count",
            "base_f1",
            "tp",
            "fp",
            "fn",
            "f1",
            "base_f1 - f1 AS importance",
        )
    )


def _count_errors(classifier: Classifier, scaler: Scaler, batches: Batches) -> Batches:
    def count_tp_fp_fn(block: np.ndarray, is_fraud: np.ndarray) -> list[int]:
        is_flagged = classifier.margins(block) > 0
        return [
            np.sum(is_flagged & is_fraud),
            np.sum(is_flagged & ~is_fraud),
            np.sum(~is_flagged & is_fraud),
        ]

    for batch in slice_batches(batches, ROWS_PER_BLOCK):
        original, permuted = (
            scaler.transform_block(to_matrix(batch[name]))
            for name in ("features", "donated")
        )
        is_fraud, positions = batch["label"].to_numpy() == 1, np.arange(
            original.shape[1]
        )
        baseline = count_tp_fp_fn(original, is_fraud)
        rows = [
            [
                i,
                len(original),
                *count_tp_fp_fn(np.where(positions == i, permuted, original), is_fraud),
                *baseline,
            ]
            for i in positions
        ]
        yield pa.record_batch(list(np.array(rows).T), ["position", *_COUNT_COLUMNS])
