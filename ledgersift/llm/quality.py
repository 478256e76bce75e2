"""A quality classifier: kernel ridge regression on document statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate the Gaussian kernel, so training reduces to fixed-size
normal equations aggregated over all labelled documents. Keeping one Gram matrix per fold lets the same scan select
the ridge penalty and fit the models whose out-of-fold scores are used for calibration.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.arrays import Batches, slice_batches
from ledgersift.functions.draws import SEED
from ledgersift.llm.frames import aggregate_arrays, deduplicate_labels, settle
from ledgersift.llm.statistics import STATISTICS, document_statistics
from ledgersift.runtime import task_count_for_rows, working_tables

NUM_FOLDS = 4
PENALTIES = (0.001, 0.01, 0.1, 1.0, 10.0)
ROWS_PER_TASK = 2**19
ROWS_PER_MATMUL = 2**12
# Prevents statistics with near-zero variance in the training set from dominating distances on other documents.
MIN_SCALE = 0.05
# Histogram bin edges for ridge scores, whose targets are 0 and 1. The two outer bins are unbounded.
SCORE_EDGES = np.linspace(-0.5, 1.5, 2001)


@dataclass(frozen=True)
class FourierMap:
    """Maps statistics to vectors whose dot products approximate a Gaussian kernel on their z-scores."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def drawn(
        cls, mean: np.ndarray, scale: np.ndarray, features: int, gamma: float, seed: int
    ) -> FourierMap:
        """Sample a random feature map for the kernel ``exp(-gamma * squared distance)``."""
        return cls(
            mean,
            scale,
            np.random.default_rng(seed).normal(
                0, np.sqrt(2 * gamma), (len(mean), features // 2)
            ),
        )

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.mean) / self.scale @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` (intercept last) and calibrated label-1 probabilities (``chances``) at ascending ``knots``."""

    mapping: FourierMap
    weights: np.ndarray
    knots: np.ndarray
    chances: np.ndarray

    def score(self, statistics: DataFrame) -> DataFrame:
        """Return ``doc_id``, the calibrated ``score`` and ``ridge_score`` for each row of ``document_statistics``."""

        def score_batches(batches: Batches) -> Batches:
            for batch in slice_batches(batches, ROWS_PER_MATMUL):
                raw_scores = _design_matrix(self.mapping, batch) @ self.weights
                probabilities = np.interp(raw_scores, self.knots, self.chances)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "score": probabilities,
                        "ridge_score": raw_scores,
                    }
                )

        return statistics.mapInArrow(
            score_batches, "doc_id long, score double, ridge_score double"
        )


def score_quality(docs: DataFrame, labels: DataFrame, **fit_params: float) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``label``) and return each row's probability of label 1 as ``score``.

    Texts are scanned once. Null and blank texts are scored normally, and duplicate rows get the same score. Rows
    with a null id and null labels are dropped. With no labelled documents every score is 0.5, and an empty input
    returns no rows. ``fit_params`` are passed to ``fit_quality``.
    """
    statistics = settle(document_statistics(docs))
    return fit_quality(statistics, labels, **fit_params).score(statistics)


def fit_quality(
    statistics: DataFrame,
    labels: DataFrame,
    features: int = 384,
    gamma: float = 0.02,
    seed: int = SEED,
) -> QualityModel:
    """Fit on all labelled rows of ``document_statistics``, with an even number of Fourier ``features``."""
    if features < 2 or features % 2 or gamma <= 0:
        raise ValueError("features must be even and positive, and gamma positive")
    with working_tables():
        fold = F.pmod(F.xxhash64(F.lit(seed), *STATISTICS), F.lit(NUM_FOLDS))
        examples = settle(
            statistics.join(deduplicate_labels(labels), "doc_id").select(
                *STATISTICS, "label", fold.alias("fold")
            )
        )
        moments = (
            F.array(*(F.coalesce(agg(name), F.lit(0.0)) for name in STATISTICS))
            for agg in (F.avg, F.stddev_pop)
        )
        count, mean, scale = examples.agg(F.count("*"), *moments).first()
        feature_map = FourierMap.drawn(
            np.array(mean), np.maximum(scale, MIN_SCALE), features, gamma, seed
        )
        if not count:
            return QualityModel(
                feature_map, np.zeros(features + 1), np.zeros(1), np.full(1, 0.5)
            )
        examples = examples.coalesce(
            task_count_for_rows(statistics.sparkSession, count, ROWS_PER_TASK)
        )

        def update_grams(batches: Batches, fold_grams: np.ndarray) -> None:
            for batch in slice_batches(batches, ROWS_PER_MATMUL):
                rows = np.column_stack(
                    [_design_matrix(feature_map, batch), batch["label"]]
                )
                for fold in range(NUM_FOLDS):
                    fold_rows = rows[batch["fold"].to_numpy() == fold]
                    fold_grams[fold] += fold_rows.T @ fold_rows

        weights, fold_weights = solve_ridge(
            aggregate_arrays(
                examples, update_grams, (NUM_FOLDS, features + 2, features + 2)
            )
        )

        def update_histogram(batches: Batches, histogram: np.ndarray) -> None:
            for batch in slice_batches(batches, ROWS_PER_MATMUL):
                raw_scores = np.vecdot(
                    _design_matrix(feature_map, batch),
                    fold_weights[batch["fold"].to_numpy()],
                )
                increments = np.column_stack(
                    [np.ones(len(raw_scores)), batch["label"], raw_scores]
                )
                np.add.at(
                    histogram, np.searchsorted(SCORE_EDGES, raw_scores), increments
                )

        histogram = aggregate_arrays(
            examples, update_histogram, (len(SCORE_EDGES) + 1, 3)
        )
    bin_counts, positives, score_sums = histogram[histogram[:, 0] > 0].T
    return QualityModel(
        feature_map,
        weights,
        score_sums / bin_counts,
        fit_isotonic(positives, bin_counts),
    )


def solve_ridge(fold_grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the full-data and leave-one-fold-out weights at the penalty with the lowest cross-validation error.

    ``fold_grams`` holds each fold's Gram matrix ``X.T @ X``, where each row of ``X`` ends with a constant 1 and the label.
    """
    total_gram = fold_grams.sum(0)

    def solve(gram: np.ndarray, penalty: float) -> np.ndarray:
        penalties = np.append(np.full(len(gram) - 2, penalty), 1e-9)
        return np.linalg.solve(gram[:-1, :-1] + np.diag(penalties), gram[:-1, -1])

    def solve_cv_folds(penalty: float) -> np.ndarray:
        return np.array([solve(total_gram - gram, penalty) for gram in fold_grams])

    def compute_cv_error(penalty: float) -> float:
        residual_coefs = np.column_stack(
            [solve_cv_folds(penalty), -np.ones(len(fold_grams))]
        )
        return np.einsum("fi,fij,fj", residual_coefs, fold_grams, residual_coefs)

    best_penalty = min(PENALTIES, key=compute_cv_error)
    return solve(total_gram, best_penalty), solve_cv_folds(best_penalty)


def fit_isotonic(positives: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit non-decreasing rates to ``positives / counts`` with the pool adjacent violators algorithm (PAVA)."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([positives, counts, np.ones(len(counts))]):
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    positives, counts, bins_per_pool = np.array(pools).T
    return np.repeat(positives / counts, bins_per_pool.astype(int))


def _design_matrix(feature_map: FourierMap, batch: pa.RecordBatch) -> np.ndarray:
    feature_matrix = feature_map(np.column_stack([batch[name] for name in STATISTICS]))
    return np.column_stack([feature_matrix, np.ones(len(feature_matrix))])
