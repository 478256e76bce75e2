"""Fit class-weighted support vector classifiers in shared scans of the full training set."""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.functions.arrays import Batches
from ledgersift.functions.draws import SEED, choice, uniform
from ledgersift.functions.grid import KERNELS
from ledgersift.functions.kernels import DEGREE, Kernel
from ledgersift.models import Classifier
from ledgersift.operators.blocks import pack_blocks, unpack_blocks
from ledgersift.operators.calibration import fit_calibrations_by_key
from ledgersift.operators.feature_maps import (
    NUM_LANDMARKS,
    FeatureMap,
    fit_feature_maps,
    compute_gammas,
    identity_map,
)
from ledgersift.operators.hinge import Problem, Solution, minimise_hinge
from ledgersift.operators.scoring import score_vectors
from ledgersift.runtime import cached, get_parallelism, summary_task_count

CALIBRATION_FOLDS = 5
GAMMA_RULES = ("scale", "auto")
CLASS_WEIGHTS = ("balanced", "none")
MIN_ROWS_PER_TASK = 4_000
MAX_ROWS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class SvmSpec:
    """SVM hyperparameters: the kernel, margin violation penalty ``c``, and ``gamma`` (a number or rule name).

    ``degree`` applies only to the polynomial kernel. A ``class_weight`` of ``balanced`` gives both classes
    the same total weight, and ``none`` weights all rows equally.
    """

    kernel: str = "linear"
    c: float = 1.0
    gamma: str | float = "scale"
    degree: int = DEGREE
    class_weight: str = "balanced"

    def __post_init__(self) -> None:
        if self.kernel not in KERNELS:
            raise ValueError(
                f"Unknown kernel {self.kernel!r}; choose from {', '.join(KERNELS)}"
            )
        if not self.c > 0:
            raise ValueError(f"c must be positive, not {self.c!r}")
        if not (
            self.gamma in GAMMA_RULES if isinstance(self.gamma, str) else self.gamma > 0
        ):
            raise ValueError(
                f"gamma must be scale, auto or a positive number, not {self.gamma!r}"
            )
        if not isinstance(self.degree, int) or self.degree < 1:
            raise ValueError(
                f"degree must be a positive whole number, not {self.degree!r}"
            )
        if self.class_weight not in CLASS_WEIGHTS:
            raise ValueError(
                f"class_weight must be balanced or none, not {self.class_weight!r}"
            )

    def effective(self) -> SvmSpec:
        """Return an equivalent spec with the parameters its kernel ignores reset to their defaults."""
        gamma = self.gamma if isinstance(self.gamma, str) else float(self.gamma)
        return replace(
            self,
            c=float(self.c),
            gamma=SvmSpec.gamma if self.kernel == "linear" else gamma,
            degree=self.degree if self.kernel == "poly" else DEGREE,
        )

    def costs(self, legit_count: int, fraud_count: int) -> tuple[float, float]:
        """Return the (legitimate, fraud) margin violation penalties for the given class counts."""
        if self.class_weight == "none":
            return self.c, self.c
        cost_per_class = self.c * (legit_count + fraud_count) / 2
        return cost_per_class / legit_count, cost_per_class / fraud_count


class FitResult(NamedTuple):
    """A classifier fitted on all rows, plus one per held-out calibration fold, if any.

    Models fitted together share scans, so ``seconds`` is the elapsed time prorated by each model's task time.
    """

    classifier: Classifier
    fold_classifiers: list[Classifier]
    objective: float
    seconds: float


def class_weights(train_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute balanced class weights for each training set identified by ``keys``."""
    counts_df = train_df.groupBy(*keys, "label").agg(F.count("*").alias("class_count"))
    return counts_df.withColumn(
        "weight",
        F.avg("class_count").over(Window.partitionBy(*keys)) / counts_df.class_count,
    )


class Trainer:
    """Fits models to one training set with ``row_id``, ``label`` and scaled ``features`` columns.

    ``rows`` is the training set with a calibration ``fold`` column added. See ``minimise_hinge`` for
    ``rehearsal_rows`` and ``fit_calibrations_by_key`` for ``margin_limit``.
    """

    def __init__(
        self,
        train_df: DataFrame,
        num_landmarks: int = NUM_LANDMARKS,
        num_folds: int = CALIBRATION_FOLDS,
        seed: int = SEED,
        rehearsal_rows: int | None = None,
        margin_limit: float | None = None,
    ) -> None:
        self._landmarks = num_landmarks
        self._folds = num_folds
        self._seed = seed
        self._rehearsal_rows = rehearsal_rows
        self._margin_limit = margin_limit
        self.rows = train_df.withColumn(
            "fold", choice(num_folds, "row_id", "fold", seed).cast("int")
        )
        count_rows = (
            self.rows.groupBy(F.expr("IF(label IN (0, 1), label, NULL)"), "fold")
            .count()
            .collect()
        )
        self._counts = Counter(
            {(label, fold): count for label, fold, count in count_rows}
        )
        if not count_rows or any(label is None for label, _ in self._counts):
            raise ValueError("Training needs rows whose labels are all 0 or 1")
        self.row_count = self._counts.total()

    def feature_map(self, spec: SvmSpec) -> FeatureMap:
        """Fit the feature map that approximates the spec's kernel on this training set."""
        return self._feature_maps(self.rows, [spec])[0]

    def fit(self, specs: Sequence[SvmSpec], calibrate: bool = False) -> list[FitResult]:
        """Fit one classifier per spec, sharing data scans across all specs.

        With ``calibrate``, also fit each spec once per held-out fold and use the out-of-fold margins
        to calibrate its probabilities.
        """
        if 0 in self._class_counts():
            raise ValueError("Fitting a classifier needs rows of both classes")
        start_time = time.perf_counter()
        feature_maps = self._feature_maps(self.rows, specs)
        blocks_df, num_tasks = self._spread()
        with cached(blocks_df):
            fits = self._solve(
                blocks_df,
                num_tasks,
                specs,
                feature_maps,
                [None, *range(self._folds if calibrate else 0)],
            )
            if calibrate:
                fits = _calibrate_fits(blocks_df, fits, self._margin_limit)
        elapsed = time.perf_counter() - start_time
        total_task_seconds = sum(fit.seconds for fit in fits)
        return [
            fit._replace(seconds=float(elapsed * fit.seconds / total_task_seconds))
            for fit in fits
        ]

    def _spread(self) -> tuple[DataFrame, int]:
        """Pack the rows into blocks and return them with their partition count.

        Shuffle only when the training set is too small to use the whole cluster.
        """
        spark = self.rows.sparkSession
        blocks_df = pack_blocks(
            self.rows.withColumn("draw", uniform("row_id", "fit", self._seed))
        )
        if self.row_count > get_parallelism(spark) * MAX_ROWS_PER_TASK:
            return blocks_df.coalesce(summary_task_count(spark)), summary_task_count(
                spark
            )
        num_tasks = max(
            min(self.row_count // MIN_ROWS_PER_TASK, get_parallelism(spark)), 2
        )
        return blocks_df.repartition(num_tasks), num_tasks

    def _feature_maps(
        self, df: DataFrame, specs: Sequence[SvmSpec]
    ) -> list[FeatureMap]:
        """Return a feature map per spec; specs with the same kernel, gamma and degree share one."""
        min_width, width = df.selectExpr(
            "min(size(features))", "max(size(features))"
        ).first()
        if min_width != width:
            raise ValueError("Feature vectors must all be equally long")
        nonlinear = [spec for spec in specs if spec.kernel != "linear"]
        gammas = {"auto": 1 / width}
        if any(spec.gamma == "scale" for spec in nonlinear):
            gammas["scale"] = compute_gammas(df).first().gamma_scale
        kernels = {
            spec: Kernel(
                spec.kernel, gammas.get(spec.gamma, spec.gamma), spec.effective().degree
            )
            for spec in nonlinear
        }
        maps_by_kernel = fit_feature_maps(
            df, self._class_counts(), kernels.values(), self._landmarks, self._seed
        )
        identity = identity_map(width)
        return [
            maps_by_kernel[kernels[spec]] if spec in kernels else identity
            for spec in specs
        ]

    def _solve(
        self,
        blocks_df: DataFrame,
        num_tasks: int,
        specs: Sequence[SvmSpec],
        feature_maps: Sequence[FeatureMap],
        held_out_folds: Sequence[int | None],
    ) -> list[FitResult]:
        problems, solutions = {}, {}
        for fit_no, (spec, feature_map) in enumerate(zip(specs, feature_maps)):
            for held_out in held_out_folds:
                legit_count, fraud_count = self._class_counts(held_out)
                if legit_count and fraud_count:
                    problems[fit_no, held_out] = Problem(
                        feature_map, spec.costs(legit_count, fraud_count), held_out
                    )
                else:
                    # The held-out fold contains an entire class, so the optimal model always predicts the other.
                    intercept = float(np.sign(fraud_count - legit_count))
                    solutions[fit_no, held_out] = Solution(
                        np.zeros(feature_map.width), intercept, 0.0, 0.0
                    )
        solved = minimise_hinge(
            blocks_df,
            self.row_count,
            num_tasks,
            list(problems.values()),
            self._rehearsal_rows,
        )
        solutions.update(zip(problems, solved))

        fits = []
        for fit_no, (spec, feature_map) in enumerate(zip(specs, feature_maps)):
            results = [solutions[fit_no, held_out] for held_out in held_out_folds]
            full_model, *fold_models = (
                _as_classifier(spec, feature_map, r) for r in results
            )
            fits.append(
                FitResult(
                    full_model,
                    fold_models,
                    results[0].objective,
                    sum(r.task_seconds for r in results),
                )
            )
        return fits

    def _class_counts(self, held_out: int | None = None) -> list[int]:
        train_folds = [fold for fold in range(self._folds) if fold != held_out]
        return [
            sum(self._counts[label, fold] for fold in train_folds) for label in (0, 1)
        ]


def out_of_fold_margins(df: DataFrame, fits: Sequence[FitResult]) -> DataFrame:
    """Score each row once per fit, using the model that held out its ``fold``; ``fit_no`` identifies the fit.

    Rows with a null fold were not used in training, and are scored by the model fitted on the full training set.
    """
    classifiers = {
        f"{fit_no}/{fold}": classifier
        for fit_no, fit in enumerate(fits)
        for fold, classifier in [
            ("all", fit.classifier),
            *enumerate(fit.fold_classifiers),
        ]
    }
    model_names = F.array(*(_model_name(fit_no) for fit_no in range(len(fits))))
    scored_df = score_vectors(df, classifiers, wanted=model_names)
    fit_no_col = F.substring_index("model_name", "/", 1).cast("int")
    return scored_df.withColumn("fit_no", fit_no_col).drop("model_name", "probability")


def _model_name(fit_no: int) -> Column:
    return F.expr(f"concat('{fit_no}/', coalesce(string(fold), 'all'))")


def _out_of_fold_margin_batches(fits: Sequence[FitResult], batches: Batches) -> Batches:
    """Yield the same margins as ``out_of_fold_margins`` for training rows already packed into blocks."""
    for block in unpack_blocks(batches):
        labels = np.full(len(block.features), block.label, np.int32)
        for fit_no, fit in enumerate(fits):
            margins = fit.fold_classifiers[block.fold].margins(block.features)
            yield pa.record_batch(
                {
                    "fit_no": np.full_like(labels, fit_no),
                    "label": labels,
                    "margin": margins,
                }
            )


def _calibrate_fits(
    blocks_df: DataFrame, fits: Sequence[FitResult], margin_limit: float | None
) -> list[FitResult]:
    margins_df = blocks_df.mapInArrow(
        partial(_out_of_fold_margin_batches, fits),
        "fit_no int, label int, margin double",
    )
    calibrations = fit_calibrations_by_key(margins_df, "fit_no", margin_limit)
    return [
        fit._replace(
            classifier=replace(fit.classifier, calibration=calibrations[fit_no])
        )
        for fit_no, fit in enumerate(fits)
    ]


def _as_classifier(
    spec: SvmSpec, feature_map: FeatureMap, solution: Solution
) -> Classifier:
    """Convert the weights to landmark coefficients and build a classifier with the landmarks as support vectors."""
    coefs = feature_map.basis @ solution.weights
    return Classifier(
        feature_map.kernel,
        feature_map.landmarks,
        coefs,
        solution.intercept,
        None,
        spec.class_weight,
    )
