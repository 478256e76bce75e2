"""Fit the sigmoid that maps margins to probabilities (Platt, 1999), for many models at once.

Each fit is warm-started from a histogram of the model's margins, then refined to convergence with Newton steps
on the full data. Each step runs a single aggregation for all models.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ledgersift.functions.arrays import logistic
from ledgersift.models import Calibration, ConvergenceError
from ledgersift.runtime import cached, collect_bounded, create_small_df

BINS_PER_UNIT = 32
MAX_BINS = 2_000_000
MAX_STEPS = 100
# A fit has converged when a Newton step's predicted improvement is below this fraction of the loss.
TOLERANCE = 1e-14

_RESULT_SCHEMA = "fraud_count bigint, legit_count bigint, slope double, intercept double, log_loss double"
_PARAMETER_SCHEMA = "centre double, slope double, level double, legit_target double, fraud_target double"


class _SigmoidFit:
    """Newton solver state for one model. Its log-odds are ``slope * (margin - centre) + level``."""

    def __init__(self, bins: Sequence[Row]) -> None:
        fraud_counts, sizes, means = (
            np.array([row[name] for row in bins]) for name in ("frauds", "size", "mean")
        )
        self.frauds = int(fraud_counts.sum())
        self.legits = int((sizes - fraud_counts).sum())
        # Smooth the targets away from 0 and 1 to keep the slope finite when the classes are separable.
        self.targets = (1 / (self.legits + 2), (self.frauds + 1) / (self.frauds + 2))
        self.centre = float(means[sizes.argmax()])
        has_constant_margin = min(row.low for row in bins) == max(
            row.high for row in bins
        )
        self._flat = has_constant_margin or not (self.frauds and self.legits)

        weights = sizes / sizes.sum()
        targets = np.interp(fraud_counts / sizes, (0, 1), self.targets)
        self._start_at(
            np.array([0.0, math.log(weights @ targets / (weights @ (1 - targets)))])
        )
        self._fit_histogram(weights, means - self.centre, targets)
        self._start_at(self.trial)

    def advance(self, statistics: Sequence[float]) -> None:
        """Take a Newton step from the mean loss, gradient and Hessian at ``trial``, or backtrack if the loss rose."""
        loss, grad_slope, grad_level, hess_slope, hess_cross, hess_level = statistics
        if not loss <= self.loss * (1 + 1e-12):
            self.trial = (self.trial + self._accepted) / 2
            return
        self.loss, self._accepted = loss, self.trial
        determinant = hess_slope * hess_level - hess_cross**2
        if self._flat or not determinant > 0:
            self.finished = True
            return
        inverse_hessian = (
            np.array([[hess_level, -hess_cross], [-hess_cross, hess_slope]])
            / determinant
        )
        step = inverse_hessian @ (grad_slope, grad_level)
        self.trial = self.trial - step
        self.finished = step @ (grad_slope, grad_level) < TOLERANCE * loss

    def parameters(self) -> dict[str, float]:
        """Return the parameters needed to evaluate the current trial on the full data."""
        names = ("centre", "slope", "level", "legit_target", "fraud_target")
        return dict(zip(names, (self.centre, *self.trial.tolist(), *self.targets)))

    def result(self) -> dict[str, float]:
        """Return the fitted sigmoid in terms of uncentred margins, with its class counts and log loss."""
        slope, level = self.trial.tolist()
        return {
            "fraud_count": self.frauds,
            "legit_count": self.legits,
            "slope": slope,
            "intercept": level - slope * self.centre,
            "log_loss": self.loss,
        }

    def _start_at(self, start: np.ndarray) -> None:
        self.trial = self._accepted = start
        self.loss, self.finished = math.inf, False

    def _fit_histogram(
        self, weights: np.ndarray, centred_margins: np.ndarray, targets: np.ndarray
    ) -> None:
        for _ in range(MAX_STEPS):
            if self.finished:
                return
            log_odds = self.trial[0] * centred_margins + self.trial[1]
            probs = logistic(log_odds)
            loss = np.logaddexp(0, log_odds) - targets * log_odds
            grad = probs - targets
            hess = probs * (1 - probs)
            terms = [
                loss,
                grad * centred_margins,
                grad,
                hess * centred_margins**2,
                hess * centred_margins,
                hess,
            ]
            self.advance(np.array(terms) @ weights)


def fit_calibrations(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit a sigmoid per model and return its class counts, ``slope``, ``intercept`` and mean ``log_loss``.

    ``keys`` identify a model. Rows have a ``label`` and a ``margin``; null margins are skipped. If a model's
    margins are all equal, or only one label occurs, its slope is 0.
    """
    valid_scores = scores.filter(F.col("margin").isNotNull()).select(
        *keys, "label", "margin"
    )
    with cached(valid_scores):
        sigmoids = {
            key: _SigmoidFit(bins)
            for key, bins in _build_histograms(valid_scores, keys).items()
        }
        for _ in range(MAX_STEPS):
            unconverged = {
                key: sigmoid
                for key, sigmoid in sigmoids.items()
                if not sigmoid.finished
            }
            if not unconverged:
                break
            for row in _compute_fit_statistics(valid_scores, keys, unconverged):
                sigmoids[row[: len(keys)]].advance(row[len(keys) :])
    if not all(sigmoid.finished for sigmoid in sigmoids.values()):
        raise ConvergenceError(
            f"A calibration had not converged after {MAX_STEPS} scans"
        )
    results = [
        dict(zip(keys, key)) | sigmoid.result() for key, sigmoid in sigmoids.items()
    ]
    return create_small_df(
        valid_scores.sparkSession,
        results,
        f"{_key_schema(valid_scores, keys)}, {_RESULT_SCHEMA}",
    )


def fit_calibrations_by_key(
    scores: DataFrame, key: str, margin_limit: float | None = None
) -> dict[object, Calibration]:
    """Fit calibrations for a small number of models and collect them to the driver.

    A single extreme misclassified outlier, which a polynomial kernel can produce, may outweigh all other rows and
    make the fitted slope negative. Setting ``margin_limit`` prevents this by clipping the margins before fitting.
    """
    if margin_limit:
        margin = F.col("margin")
        clipped = F.when(
            F.abs(margin) > margin_limit, F.sign(margin) * margin_limit
        ).otherwise(margin)
        scores = scores.withColumn("margin", clipped)
    return {
        row[key]: Calibration(row.slope, row.intercept)
        for row in fit_calibrations(scores, [key]).collect()
    }


def _build_histograms(scores: DataFrame, keys: Sequence[str]) -> dict[tuple, list[Row]]:
    """Build a margin histogram per model. Bins widen away from 0, which bounds their number for any margins."""
    bins = scores.groupBy(*keys, F.floor(F.asinh("margin") * BINS_PER_UNIT)).agg(
        F.sum("label").alias("frauds"),
        F.count("*").alias("size"),
        F.avg("margin").alias("mean"),
        F.min("margin").alias("low"),
        F.max("margin").alias("high"),
    )
    histograms = defaultdict(list)
    for row in collect_bounded(bins, MAX_BINS, "margin bins"):
        histograms[row[: len(keys)]].append(row)
    return histograms


def _compute_fit_statistics(
    scores: DataFrame, keys: Sequence[str], sigmoids: Mapping[tuple, _SigmoidFit]
) -> list[Row]:
    """Return each model's keys with the mean loss, gradient and Hessian terms for ``_SigmoidFit.advance``."""
    records = [
        dict(zip(keys, key)) | sigmoid.parameters() for key, sigmoid in sigmoids.items()
    ]
    trial_params = create_small_df(
        scores.sparkSession,
        records,
        f"{_key_schema(scores, keys)}, {_PARAMETER_SCHEMA}",
    )
    terms = (
        "greatest(log_odds, 0) + log1p(exp(-abs(log_odds))) - target * log_odds",
        "(chance - target) * distance",
        "chance - target",
        "chance * (1 - chance) * distance * distance",
        "chance * (1 - chance) * distance",
        "chance * (1 - chance)",
    )
    return (
        scores.join(F.broadcast(trial_params), list(keys))
        .selectExpr(
            *keys,
            "IF(label = 1, fraud_target, legit_target) AS target",
            "margin - centre AS distance",
            "slope * (margin - centre) + level AS log_odds",
        )
        .withColumn("chance", F.expr("1 / (1 + exp(-log_odds))"))
        .groupBy(*keys)
        .agg(*(F.expr(f"avg({term})") for term in terms))
        .collect()
    )


def _key_schema(df: DataFrame, keys: Sequence[str]) -> str:
    return ", ".join(f"{key} {df.schema[key].dataType.simpleString()}" for key in keys)
