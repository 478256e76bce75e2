"""Fitted models. Their size depends on the hyperparameters, not on the amount of training data."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from ledgersift.functions.arrays import logistic
from ledgersift.functions.kernels import Kernel
from ledgersift.operators.features import FeatureState
from ledgersift.operators.scaling import Scaler


class ConvergenceError(RuntimeError):
    """Raised when a fit does not converge, leaving no model to store or publish."""


class Calibration(NamedTuple):
    """Platt scaling parameters. The log-odds of fraud are ``slope * margin + intercept``."""

    slope: float
    intercept: float

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        """Return the fraud probability for each margin."""
        return logistic(self.slope * margins + self.intercept)


@dataclass(frozen=True)
class Classifier:
    """A kernel classifier. A row's margin is ``intercept`` plus its kernel values with ``vectors`` dotted with ``coefs``.

    Without a ``calibration`` it predicts labels but no probabilities. ``class_weight`` records how it was fitted.
    """

    kernel: Kernel
    vectors: np.ndarray
    coefs: np.ndarray
    intercept: float
    calibration: Calibration | None = None
    class_weight: str = "balanced"

    @property
    def weights(self) -> np.ndarray:
        """The weight of each feature in a linear model."""
        if self.kernel.name != "linear":
            raise ValueError(
                f"A model with the {self.kernel.name} kernel has no feature weights"
            )
        return self.coefs @ self.vectors

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Compute the margin of each row of scaled features. A positive margin predicts fraud."""
        if self.kernel.name == "linear":
            return np.einsum("ij,j->i", features, self.weights) + self.intercept
        return (
            self.kernel.weighted_sums(features, self.vectors, self.coefs)
            + self.intercept
        )


@dataclass(frozen=True)
class Preprocessing:
    """The fitted state needed to transform a raw payment into a scaled feature vector."""

    feature_state: FeatureState
    scaler: Scaler


@dataclass(frozen=True)
class Bundle:
    """A published model, with the preprocessing needed to score raw payments."""

    name: str
    resampling: str
    preprocessing: Preprocessing
    classifier: Classifier
    metadata_json: str | None = None

    @property
    def config(self) -> tuple[str, str]:
        """The resampling strategy and the kernel that the model was trained with."""
        return self.resampling, self.classifier.kernel.name
