"""Low-dimensional feature maps that approximate a kernel (the Nystroem method, Williams and Seeger, 2001).

A kernel machine evaluates the kernel for every pair of training rows. Evaluating it against a fixed number
of landmark rows instead gives a linear model, whose cost scales linearly with the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.arrays import to_arrays, to_bytes, to_matrix
from ledgersift.functions.draws import SEED, uniform
from ledgersift.functions.kernels import Kernel, squared_norms

NUM_LANDMARKS = 256
CANDIDATES_PER_LANDMARK = 8
# Fraction of landmarks sampled systematically to represent typical rows; the rest cover outliers.
SYSTEMATIC_SAMPLE_FRACTION = 0.125

# Components with an eigenvalue below this fraction of the largest are dropped as noise. The sigmoid kernel
# is indefinite, so only its clearly positive eigenvalues are kept.
EIGENVALUE_FLOOR = {"rbf": 1e-9, "poly": 1e-9, "sigmoid": 1e-4}


@dataclass(frozen=True, eq=False)
class KernelValues:
    """Precomputed kernel matrix between input rows and the landmarks of a feature map."""

    matrix: np.ndarray

    def __len__(self) -> int:
        return len(self.matrix)


@dataclass(frozen=True, eq=False)
class FeatureMap:
    """Nystroem feature map: evaluates the kernel against ``landmarks`` and multiplies by ``basis``."""

    kernel: Kernel
    landmarks: np.ndarray
    basis: np.ndarray

    @property
    def width(self) -> int:
        """Number of output dimensions."""
        return self.basis.shape[1]

    def transform_block(
        self, block: np.ndarray | KernelValues, out: np.ndarray | None = None
    ) -> np.ndarray:
        """Transform a block of feature vectors or precomputed kernel values within a task."""
        if isinstance(block, KernelValues):
            return np.matmul(block.matrix, self.basis, out=out)
        return self.kernel.weighted_sums(block, self.landmarks, self.basis, out)

    def column(self, features: str = "features") -> Column:
        """Return a column expression that applies the feature map to each row."""

        @F.arrow_udf("array<double>")
        def map_features(vectors: pa.Array) -> pa.Array:
            return to_arrays(self.transform_block(to_matrix(vectors)))

        return map_features(features)


def compute_gammas(train_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the ``scale`` and ``auto`` kernel coefficients for each training set.

    ``auto`` is 1 / number of features. ``scale`` divides that by the variance of the flattened feature
    matrix, and is 1 if the variance is zero.
    """
    exploded_df = train_df.select(
        *keys, F.posexplode("features").alias("position", "value")
    )
    stats_df = exploded_df.groupBy(*keys).agg(
        F.expr("count_if(position = 0) AS row_count"),
        F.expr("max(position) + 1 AS width"),
        F.expr("IF(min(value) = max(value), 0D, var_pop(value)) AS cell_variance"),
    )
    return stats_df.selectExpr(
        *keys,
        "row_count",
        "cell_variance",
        "coalesce(try_divide(1, width * cell_variance), 1D) AS gamma_scale",
        "1 / width AS gamma_auto",
    )


def identity_map(num_features: int) -> FeatureMap:
    """Return the identity feature map, which is exact for the linear kernel."""
    return FeatureMap(
        Kernel("linear", 1 / num_features), np.eye(num_features), np.eye(num_features)
    )


def fit_feature_maps(
    train_df: DataFrame,
    class_counts: Sequence[int],
    kernels: Iterable[Kernel],
    num_landmarks: int = NUM_LANDMARKS,
    seed: int = SEED,
) -> dict[Kernel, FeatureMap]:
    """Fit a feature map of at most ``num_landmarks`` dimensions for each kernel.

    One task per kernel selects the landmarks from a seeded sample of fixed expected size. The sample is
    stratified by label so that the minority class is represented.
    """
    kernels = list(set(kernels))
    if not kernels:
        return {}

    def fit_kernel(candidates: pa.Table) -> pa.Table:
        kernel = kernels[candidates["kernel_no"][0].as_py()]
        landmarks, basis = _landmark_basis(
            kernel, np.unique(to_matrix(candidates["features"]), axis=0), num_landmarks
        )
        index_columns = {
            "kernel_no": candidates["kernel_no"][: len(landmarks)],
            "place": np.arange(len(landmarks)),
        }
        return pa.table(
            index_columns | {"landmark": to_bytes(landmarks), "basis": to_bytes(basis)}
        )

    legit_rate, fraud_rate = (
        num_landmarks * CANDIDATES_PER_LANDMARK / max(count, 1)
        for count in class_counts
    )
    fitted = (
        train_df.filter(
            uniform("row_id", "landmark", seed)
            < F.when(F.col("label") == 1, fraud_rate).otherwise(legit_rate)
        )
        .selectExpr(
            "features", f"explode(sequence(0, {len(kernels) - 1})) AS kernel_no"
        )
        .groupBy("kernel_no")
        .applyInArrow(
            fit_kernel, "kernel_no int, place bigint, landmark binary, basis binary"
        )
        .toArrow()
        .sort_by("place")
    )
    feature_maps = {}
    for kernel_idx, kernel in enumerate(kernels):
        kernel_rows = fitted.filter(pc.field("kernel_no") == kernel_idx)
        feature_maps[kernel] = FeatureMap(
            kernel, to_matrix(kernel_rows["landmark"]), to_matrix(kernel_rows["basis"])
        )
    return feature_maps


def _landmark_basis(
    kernel: Kernel, candidates: np.ndarray, num_landmarks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select landmarks and compute the basis under which their mapped vectors reproduce their kernel matrix."""
    # The polynomial kernel is homogeneous, so only the direction of a landmark matters.
    norms = np.maximum(kernel.magnitudes(candidates), 1e-100)
    indices = _farthest_point_sample(
        candidates / norms[:, None] ** (1 / kernel.degree), num_landmarks
    )
    landmarks = candidates[indices]
    norms = norms[indices]
    eigenvalues, eigenvectors = np.linalg.eigh(
        kernel.matrix(landmarks, landmarks) / np.outer(norms, norms)
    )
    above_floor = (
        eigenvalues > max(eigenvalues.max(), 0) * EIGENVALUE_FLOOR[kernel.name]
    )
    return (
        landmarks,
        eigenvectors[:, above_floor]
        / np.sqrt(eigenvalues[above_floor])
        / norms[:, None],
    )


def _farthest_point_sample(points: np.ndarray, num_samples: int) -> list[int]:
    """Return indices chosen by farthest-point sampling, initialised with an evenly spaced systematic sample."""
    initial_indices = np.linspace(
        0,
        len(points) - 1,
        math.ceil(num_samples * SYSTEMATIC_SAMPLE_FRACTION),
        dtype=int,
    )
    sq_norms = squared_norms(points)
    min_sq_distances = np.full(len(points), np.inf)
    selected = set()
    for i in range(num_samples):
        idx = int(
            initial_indices[i]
            if i < len(initial_indices)
            else min_sq_distances.argmax()
        )
        selected.add(idx)
        min_sq_distances = np.minimum(
            min_sq_distances, sq_norms + sq_norms[idx] - 2 * (points @ points[idx])
        )
    return sorted(selected)
