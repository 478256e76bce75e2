"""Minimise ``|w|^2 / 2 + sum(cost * max(0, 1 - y * (w.x + b)))`` over a DataFrame, in about ten scans.

The hinge loss is smoothed by a decreasing amount, and the smoothed problem is solved with the primal-dual
Newton method of Chan, Golub and Mulet (1999). Each scan aggregates the loss, gradient and Hessian for all
unconverged problems at once. The size of these aggregates depends on the dimension of the feature map, not
on the number of rows.

The method needs one dual variable per row. Tasks recompute it from a short history of iterates rather than
store it, so they are stateless and a failed task can simply be retried.

Only the Hessian needs dual variables and mapped vectors, and only for a bounded number of rows. The loss and
gradient of every row are computed directly from its kernel values, by expressing the weights as landmark
coefficients.
"""

from __future__ import annotations

import logging
import math
import time
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.arrays import Batches
from ledgersift.models import ConvergenceError
from ledgersift.operators.blocks import (
    BLOCK_SCHEMA,
    ROWS_PER_BLOCK,
    Block,
    pack,
    unpack_blocks,
)
from ledgersift.operators.feature_maps import FeatureMap, KernelValues
from ledgersift.runtime import cached, get_parallelism

log = logging.getLogger(__name__)

# A fit converges once its estimated optimality gap is below this fraction of the objective.
TOLERANCE = 0.005
MAX_SCANS = 300
SUMS_PER_TASK = 256
MAX_COLLECTED_SUMS = 2**18
CURVATURE_ROWS_PER_DIMENSION = 300
# The effect of the initial dual values decays quickly, so a scan replays only this many steps to recompute them.
REPLAYED_STEPS = 16

# Backtracking line search: fractions of the last step at which a scan evaluates the loss, in case it overshot.
_STEP_FRACTIONS = np.array([1, 0.5, 0.2, 0.05, 0.01, 0.001, 0])
# A dual variable moves at most this fraction of the distance to its bound, which keeps the curvature positive.
_FRACTION_TO_BOUNDARY = 0.99
# Add a little curvature for rows far from the hinge point, so that one step does not push many across the margin.
# The damping is this fraction of the mean loss, so it vanishes when the classes are separable.
_DAMPING = 0.2
# Number of random projections used to estimate a row's leverage score.
_NUM_PROBES = 8
# Number of kernel values to buffer before updating the Hessian, sized to fit in the CPU cache.
_MAX_BUFFERED_VALUES = 2**18
# A problem's sums start with the task time, the loss, the smoothing error and the line search losses.
_NUM_LOSSES = 3 + len(_STEP_FRACTIONS)
_SUMS_SCHEMA = "problem int, sums binary"


class Problem(NamedTuple):
    """Inputs of one fit: a feature map, misclassification costs for labels 0 and 1, and an optional held-out fold."""

    feature_map: FeatureMap
    costs: tuple[float, float]
    held_out: int | None = None


class Solution(NamedTuple):
    """Result of one fit: weights in the mapped space, intercept, exact objective value and total task time."""

    weights: np.ndarray
    intercept: float
    objective: float
    task_seconds: float


def minimise_hinge(
    blocks_df: DataFrame,
    row_count: int,
    num_tasks: int,
    problems: Sequence[Problem],
    rehearsal_rows: int | None = None,
) -> list[Solution]:
    """Solve all problems together, or raise ``ConvergenceError``.

    ``blocks_df`` is the output of ``pack_blocks`` in at most ``num_tasks`` partitions, and should be cached. If
    ``rehearsal_rows`` is set, the fits are warm-started on a weighted sample of about that size. On a large
    dataset this saves most of the full scans, though every fit still takes its final steps on all rows.
    """
    descents = [
        _DescentState(problem, [np.zeros(problem.feature_map.width + 1)])
        for problem in problems
    ]
    if rehearsal_rows:
        num_sample_tasks = min(
            get_parallelism(blocks_df.sparkSession),
            rehearsal_rows // ROWS_PER_BLOCK + 1,
        )
        subsample = partial(_thin, problems, rehearsal_rows / row_count)
        sample_df = blocks_df.mapInArrow(
            lambda batches: pack(subsample(batches)), BLOCK_SCHEMA
        ).repartition(num_sample_tasks)
        with cached(sample_df):
            _run_descents(sample_df, num_sample_tasks, descents)
        descents = [
            replace(descent, best=None, objective=np.inf, finished=False)
            for descent in descents
        ]

    _run_descents(blocks_df, num_tasks, descents)
    if not all(descent.finished for descent in descents):
        raise ConvergenceError(f"A fit had not converged after {MAX_SCANS} scans")
    return [
        Solution(
            descent.best[:-1],
            float(descent.best[-1]),
            float(descent.objective),
            descent.task_seconds,
        )
        for descent in descents
    ]


def _run_descents(
    blocks_df: DataFrame, num_tasks: int, descents: Sequence[_DescentState]
) -> None:
    for scan in range(MAX_SCANS):
        unconverged = {
            problem_id: descent
            for problem_id, descent in enumerate(descents)
            if not descent.finished
        }
        if not unconverged:
            return
        log.debug(
            "Scan %d serves %d of %d fits", scan + 1, len(unconverged), len(descents)
        )
        partials_df = blocks_df.mapInArrow(
            partial(_compute_partition_sums, unconverged), _SUMS_SCHEMA
        )
        for problem_id, result in _reduce_and_solve(
            partials_df, num_tasks, unconverged
        ).items():
            descents[problem_id].advance(result)


def _thin(
    problems: Sequence[Problem], share: float, batches: Batches
) -> Iterator[Block]:
    """Importance-sample about ``share`` of the rows by cost and kernel norm, with inverse-probability weights."""
    costs = np.array(problems[0].costs)
    class_fractions = share * costs * np.mean(1 / costs)
    kernels = {problem.feature_map.kernel for problem in problems}
    for label, fold, features, draws, _ in unpack_blocks(batches):
        norms = np.max(
            [kernel.magnitudes(features) for kernel in kernels], axis=0, initial=1
        )
        probs = np.minimum(class_fractions[label] * norms, 1)
        is_sampled = draws < probs
        yield Block(
            label,
            fold,
            features[is_sampled],
            draws[is_sampled] / probs[is_sampled],
            1 / probs[is_sampled],
        )


def _compute_partition_sums(
    descents: Mapping[int, _DescentState], batches: Batches
) -> Batches:
    """Aggregate one partition for every problem. Problems with the same feature map reuse the large matrix products."""
    accumulators = {
        problem_id: _PartitionSums(descent) for problem_id, descent in descents.items()
    }
    for block in unpack_blocks(batches):
        by_feature_map = defaultdict(list)
        for acc in accumulators.values():
            if acc.descent.problem.held_out != block.fold:
                by_feature_map[acc.descent.problem.feature_map].append(acc)
        for feature_map, group in by_feature_map.items():
            start_time = time.perf_counter()
            _add_block(block, feature_map, group)
            seconds_per_problem = (time.perf_counter() - start_time) / len(group)
            for acc in group:
                acc.losses[0] += seconds_per_problem
    yield pa.record_batch(
        {
            "problem": pa.array(accumulators, pa.int32()),
            "sums": [acc.packed() for acc in accumulators.values()],
        }
    )


def _reduce_and_solve(
    partials_df: DataFrame, num_tasks: int, descents: Mapping[int, _DescentState]
) -> dict[int, np.ndarray]:
    """Reduce the partial sums of each problem and solve for its Newton step.

    Small sums are collected to the driver. Larger ones are tree-reduced on the executors to bound the fan-in.
    """

    def solve_group(group: pa.Table) -> pa.Table:
        return _to_sums_row(
            group, descents[group["problem"][0].as_py()].solve(_sum_partials(group))
        )

    sums_df = partials_df.withColumn("task", F.spark_partition_id())
    if (
        num_tasks * sum(len(descent.points[0]) ** 2 for descent in descents.values())
        <= MAX_COLLECTED_SUMS
    ):
        collected = sums_df.toArrow()
        results = pa.concat_tables(
            solve_group(collected.filter(pc.field("problem") == problem_id))
            for problem_id in descents
        )
    else:
        while num_tasks > SUMS_PER_TASK:
            num_tasks = math.ceil(num_tasks / SUMS_PER_TASK)
            grouped = sums_df.withColumn("task", F.col("task") % num_tasks).groupBy(
                "problem", "task"
            )
            sums_df = grouped.applyInArrow(
                lambda group: _to_sums_row(group, _sum_partials(group)),
                f"{_SUMS_SCHEMA}, task int",
            )
        results = (
            sums_df.groupBy("problem")
            .applyInArrow(solve_group, f"{_SUMS_SCHEMA}, task int")
            .toArrow()
        )
    return {row["problem"]: np.frombuffer(row["sums"]) for row in results.to_pylist()}


def _sum_partials(group: pa.Table) -> np.ndarray:
    return sum(
        np.frombuffer(sums.as_buffer()) for sums in group.sort_by("task")["sums"]
    )


def _to_sums_row(group: pa.Table, sums: np.ndarray) -> pa.Table:
    return pa.table(
        {
            "problem": group["problem"][:1],
            "sums": [sums.tobytes()],
            "task": group["task"][:1],
        }
    )


@dataclass
class _DescentState:
    """Optimiser state for one fit. Each iterate in ``points`` holds the weights followed by the intercept."""

    problem: Problem
    points: list[np.ndarray]
    smoothings: list[float] = field(default_factory=lambda: [1.0])
    probes: list[np.ndarray] = field(default_factory=list)
    total_cost: float = 0.0
    damping: float = 0.0
    best: np.ndarray | None = None
    objective: float = np.inf
    task_seconds: float = 0.0
    finished: bool = False

    def solve(self, sums: np.ndarray) -> np.ndarray:
        """Solve the Newton system from the global sums, and return the losses, gradient, step and new probes.

        The sum of a row's squared dot products with the probes approximates its leverage score.
        """
        point, dim = self.points[-1], len(self.points[-1])
        losses, gradient, lower_triangle = np.split(
            sums, [_NUM_LOSSES, _NUM_LOSSES + dim]
        )
        if not np.isfinite(sums).all():
            raise ValueError(
                "Features must be finite, and scaled so that the kernel does not overflow"
            )
        gradient = gradient + np.append(point[:-1], 0)
        hessian = np.zeros((dim, dim))
        hessian[np.tri(dim, dtype=bool)] = lower_triangle
        # The L2 penalty applies to the weights but not the intercept; the tiny terms absorb floating-point error.
        ridge = np.append(np.ones(dim - 1), 1e-10) + 1e-12 * hessian.diagonal()
        hessian += np.tril(hessian, -1).T + np.diag(ridge)
        noise = np.random.default_rng(len(self.points)).normal(
            0, _NUM_PROBES**-0.5, (dim, _NUM_PROBES)
        )
        step_and_probes = np.linalg.solve(
            hessian, np.column_stack([gradient, np.linalg.cholesky(hessian) @ noise])
        )
        return np.concatenate([losses, gradient, *step_and_probes.T])

    def advance(self, result: np.ndarray) -> None:
        """Apply the result of ``solve``: backtrack if the smoothed objective increased, or else take the next step."""
        point = self.points[-1]
        prev_point = self.points[self.previous]
        seconds, loss, smoothing_error, *trial_losses = result[:_NUM_LOSSES]
        gradient, step, *probes = result[_NUM_LOSSES:].reshape(-1, len(point))
        self.task_seconds += seconds
        has_stepped = self.best is not None
        objective = loss + _l2_penalty(point)
        if objective < self.objective:
            self.best, self.objective = point, objective

        trial_points = prev_point + np.outer(_STEP_FRACTIONS, point - prev_point)
        trial_objectives = trial_losses + _l2_penalty(trial_points)
        if trial_objectives[0] > trial_objectives[-1] * (1 + 1e-9):
            self.points[-1], self.smoothings[-1] = (
                trial_points[trial_objectives[:-1].argmin()],
                self.smoothings[-2],
            )
            return

        # At the initial iterate every margin is 0, so the loss equals the total cost.
        self.total_cost = self.total_cost or loss
        self.probes, self.damping = probes, _DAMPING * min(loss / self.total_cost, 1)
        expected_decrease = gradient @ step
        abs_tolerance = TOLERANCE * objective
        self.finished = (
            has_stepped and expected_decrease + smoothing_error < abs_tolerance
        )
        self.points.append(point - step)
        reduce_smoothing = smoothing_error > max(expected_decrease, abs_tolerance) / 2
        self.smoothings.append(
            self.smoothings[-1] / 2 if reduce_smoothing else self.smoothings[-1]
        )
        del self.points[:-REPLAYED_STEPS], self.smoothings[:-REPLAYED_STEPS]

    @property
    def previous(self) -> int:
        """Index of the iterate from which the last step started."""
        return max(len(self.points) - 2, 0)


def _l2_penalty(points: np.ndarray) -> np.ndarray:
    return (points[..., :-1] ** 2).sum(axis=-1) / 2


class _PartitionSums:
    """Accumulates one problem's losses, gradient and Hessian within a task.

    ``points``, ``probes`` and ``gradient`` have one entry per landmark, followed by one for the intercept.
    The hinge loss of a residual z = 1 - y * (w.x + b) is (z + |z|) / 2, and smoothing replaces |z| with
    sqrt(z^2 + smoothing^2).
    """

    def __init__(self, descent: _DescentState) -> None:
        self.descent = descent
        self._basis = descent.problem.feature_map.basis
        mapped_coefs = np.array(descent.points + descent.probes)
        landmark_coefs = np.column_stack(
            [mapped_coefs[:, :-1] @ self._basis.T, mapped_coefs[:, -1]]
        )
        self.points, self.probes = np.split(landmark_coefs, [len(descent.points)])
        self.losses = np.zeros(_NUM_LOSSES)
        self.gradient = np.zeros(landmark_coefs.shape[1])
        self.curvature = np.zeros((mapped_coefs.shape[1],) * 2)

    def add_losses(
        self,
        residuals: np.ndarray,
        prev_residuals: np.ndarray,
        smooth_abs: np.ndarray,
        row_scales: np.ndarray,
        costs: np.ndarray,
    ) -> None:
        """Accumulate the loss, smoothing error and line search losses from the current and previous residuals."""
        self.losses[1] += np.maximum(residuals, 0) @ costs
        self.losses[2] += (
            (np.abs(residuals) - residuals * (residuals / smooth_abs)) @ costs / 2
        )
        delta = residuals - prev_residuals
        sq_smoothing = (
            self.descent.smoothings[self.descent.previous] * row_scales
        ) ** 2
        for i, fraction in enumerate(_STEP_FRACTIONS, 3):
            trial_residuals = prev_residuals + fraction * delta
            self.losses[i] += (
                (trial_residuals + np.sqrt(trial_residuals**2 + sq_smoothing))
                @ costs
                / 2
            )

    def bends(
        self, residuals: np.ndarray, row_scales: np.ndarray, costs: np.ndarray
    ) -> np.ndarray:
        """Return the loss curvature (Hessian weight) of each row, given its residuals at every stored iterate."""
        smooth_abs = np.sqrt(
            residuals**2 + np.outer(self.descent.smoothings, row_scales) ** 2
        )
        signs = residuals / smooth_abs
        dual = np.zeros(len(costs))
        for sign, delta in zip(signs, np.diff(residuals, axis=0) / smooth_abs[:-1]):
            unclipped = sign + (1 - dual * sign) * delta
            centre = (1 - _FRACTION_TO_BOUNDARY) * dual
            dual = centre + np.minimum(
                np.maximum(unclipped - centre, -_FRACTION_TO_BOUNDARY),
                _FRACTION_TO_BOUNDARY,
            )
        return (
            costs
            * (1 - dual * signs[-1] + self.descent.damping / row_scales**2)
            / (2 * smooth_abs[-1])
        )

    def packed(self) -> bytes:
        """Serialise the sums in the mapped space, in the layout that ``_DescentState.solve`` expects."""
        lower_triangle = self.curvature[np.tri(len(self.curvature), dtype=bool)]
        return np.concatenate(
            [
                self.losses,
                self.gradient[:-1] @ self._basis,
                self.gradient[-1:],
                lower_triangle,
            ]
        ).tobytes()


def _add_block(
    block: Block, feature_map: FeatureMap, group: Sequence[_PartitionSums]
) -> None:
    """Accumulate a block for problems that share a feature map, computing its kernel values only once."""
    label_sign = 2.0 * block.label - 1
    class_costs = np.array([acc.descent.problem.costs[block.label] for acc in group])
    costs = np.outer(class_costs, block.weights)
    # Scale up the smoothing for rows with a large norm, whose margins change sharply with every step.
    row_scales = np.sqrt(np.maximum(feature_map.kernel.magnitudes(block.features), 1))
    if not len(group[0].probes):
        _add_initial_block(block, feature_map, group, class_costs, row_scales)
        return
    sq_smoothings = (
        np.outer([acc.descent.smoothings[-1] for acc in group], row_scales) ** 2
    )
    # Dual variables lie in [-1, 1], so buffer only rows that could be sampled for the Hessian within those bounds.
    sampling_bounds = (
        CURVATURE_ROWS_PER_DIMENSION
        * costs
        * [[1 + acc.descent.damping / 2] for acc in group]
    )

    directions = np.stack(
        [[*acc.points[[-1, acc.descent.previous]], *acc.probes] for acc in group],
        axis=1,
    )
    directions[:2] *= -label_sign
    directions[:2, :, -1] += 1
    coefs = np.vstack(directions[..., :-1])
    intercepts = directions[..., -1:]
    residuals, prev_residuals, smooth_abs, grad_weights, leverages = np.empty(
        (5, *costs.shape)
    )
    gradients = np.zeros((len(group), coefs.shape[1]))
    buffer_indices, buffer = np.arange(0), []
    for chunk, kernel_values in feature_map.kernel.quick_pieces(
        block.features, feature_map.landmarks
    ):
        products = (coefs @ kernel_values.T).reshape(len(directions), len(group), -1)
        products += intercepts
        residuals[:, chunk], prev_residuals[:, chunk] = products[:2]
        smooth_abs[:, chunk] = chunk_abs = np.sqrt(
            products[0] ** 2 + sq_smoothings[:, chunk]
        )
        grad_weights[:, chunk] = chunk_weights = costs[:, chunk] * (
            1 + products[0] / chunk_abs
        )
        leverages[:, chunk] = chunk_leverages = np.einsum(
            "ijk,ijk->jk", products[2:], products[2:]
        )
        gradients += chunk_weights @ kernel_values
        candidates = np.flatnonzero(
            (
                block.draws[chunk]
                < chunk_leverages * sampling_bounds[:, chunk] / chunk_abs
            ).any(axis=0)
        )
        buffer_indices = np.append(buffer_indices, chunk.start + candidates)
        buffer.append(kernel_values[candidates])
        if len(buffer_indices) * kernel_values.shape[1] >= _MAX_BUFFERED_VALUES or (
            len(buffer_indices) and chunk.stop >= len(row_scales)
        ):
            row_arrays = (
                array.take(buffer_indices, axis=-1)
                for array in (block.draws, costs, row_scales, leverages)
            )
            _accumulate_hessian(
                np.vstack(buffer), label_sign, feature_map, group, *row_arrays
            )
            buffer_indices, buffer = np.arange(0), []
    for i, acc in enumerate(group):
        acc.gradient -= label_sign / 2 * np.append(gradients[i], grad_weights[i].sum())
        acc.add_losses(
            residuals[i], prev_residuals[i], smooth_abs[i], row_scales, costs[i]
        )


def _add_initial_block(
    block: Block,
    feature_map: FeatureMap,
    group: Sequence[_PartitionSums],
    class_costs: np.ndarray,
    row_scales: np.ndarray,
) -> None:
    """Accumulate a block on the first scan. Every residual is 1, so the problems' sums differ only by class cost."""
    residuals = np.ones(len(row_scales))
    smooth_abs = np.sqrt(1 + (group[0].descent.smoothings[-1] * row_scales) ** 2)
    grad_weights = block.weights * (1 + 1 / smooth_abs)
    hessian_weights = block.weights / (2 * smooth_abs)
    gradient = np.zeros(len(feature_map.landmarks))
    design_matrix = np.ones((len(row_scales), feature_map.width + 1))
    for chunk, kernel_values in feature_map.kernel.quick_pieces(
        block.features, feature_map.landmarks
    ):
        gradient += grad_weights[chunk] @ kernel_values
        feature_map.transform_block(
            KernelValues(kernel_values), out=design_matrix[chunk, :-1]
        )
    design_matrix *= np.sqrt(hessian_weights)[:, None]
    hessian = design_matrix.T @ design_matrix
    for acc, cost in zip(group, class_costs):
        acc.gradient -= (
            (block.label - 0.5) * cost * np.append(gradient, grad_weights.sum())
        )
        acc.add_losses(
            residuals, residuals, smooth_abs, row_scales, cost * block.weights
        )
        acc.curvature += cost * hessian


def _accumulate_hessian(
    kernel_values: np.ndarray,
    side: float,
    feature_map: FeatureMap,
    group: Sequence[_PartitionSums],
    draws: np.ndarray,
    costs: np.ndarray,
    row_scales: np.ndarray,
    leverages: np.ndarray,
) -> None:
    """Update the Hessians of problems that share a feature map, from the kernel values of rows of one class.

    The Hessian affects only the steps, yet costs far more than the loss and gradient that determine the
    optimum. It is therefore estimated by sampling rows by their leverage scores under the previous estimate
    (Xu et al., 2016).
    """
    points = np.vstack([acc.points for acc in group])
    residuals = 1 - side * (points[:, :-1] @ kernel_values.T + points[:, -1:])
    residual_histories = np.split(
        residuals, np.cumsum([len(acc.points) for acc in group])
    )
    hessian_weights = np.array(
        [
            acc.bends(residual_histories[i], row_scales, costs[i])
            for i, acc in enumerate(group)
        ]
    )
    sample_probs = np.minimum(
        CURVATURE_ROWS_PER_DIMENSION * leverages * hessian_weights, 1
    )
    sample_masks = draws < sample_probs
    union_mask = sample_masks.any(axis=0)
    design_matrix = np.ones((union_mask.sum(), feature_map.width + 1))
    feature_map.transform_block(
        KernelValues(kernel_values[union_mask]), out=design_matrix[:, :-1]
    )
    for acc, weights, probs, mask in zip(
        group, hessian_weights, sample_probs, sample_masks
    ):
        if mask.any():
            weighted_rows = design_matrix[mask[union_mask]]
            weighted_rows *= np.sqrt(weights[mask] / probs[mask])[:, None]
            acc.curvature += weighted_rows.T @ weighted_rows
