"""Linear, RBF, polynomial and sigmoid kernels, evaluated on chunks of rows."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from ledgersift.functions.exponentials import STEPS_PER_UNIT, decay, tanh_of_half
from ledgersift.functions.grid import KERNELS

DEGREE = 3
# Inputs are clipped so their powers stay below this power of ten, since an overflow would produce a NaN margin.
LARGEST_POWER_OF_TEN = 270

VALUES_PER_CHUNK = 2**16
MIN_ROWS_PER_CHUNK = 16

# Kernel name -> (lookup table approximation, input scale factor).
_TABULATED_KERNELS = {"rbf": (decay, -1), "sigmoid": (tanh_of_half, 2)}


@dataclass(frozen=True)
class Kernel:
    """``x.v`` (linear), ``exp(-g |x - v|^2)`` (rbf), ``(g x.v)^degree`` (poly) or ``tanh(g x.v)`` (sigmoid)."""

    name: str
    gamma: float
    degree: int = DEGREE

    def __post_init__(self) -> None:
        if self.name not in KERNELS:
            raise ValueError(
                f"Unknown kernel {self.name!r}; choose from {', '.join(KERNELS)}"
            )

    def matrix(self, rows: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Compute the pairwise kernel matrix between ``rows`` and ``vectors``."""
        return self._values(*self._factors(rows, vectors))

    def pieces(
        self, rows: np.ndarray, vectors: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield ``matrix(rows, vectors)`` as (row slice, values) chunks that fit in the CPU cache."""
        left, right = self._factors(rows, vectors)
        chunk_size = _rows_per_chunk(vectors)
        for start in range(0, len(rows), chunk_size):
            yield slice(start, start + chunk_size), self._values(
                left[start : start + chunk_size], right
            )

    def quick_pieces(
        self, rows: np.ndarray, vectors: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Approximate ``pieces`` to within 1e-13 for faster repeated scans. Each chunk overwrites the previous one."""
        if self.name not in _TABULATED_KERNELS:
            yield from self.pieces(rows, vectors)
            return
        (kernel_fn, scale), (left, right) = _TABULATED_KERNELS[
            self.name
        ], self._factors(rows, vectors)
        right = right * (scale * STEPS_PER_UNIT)
        chunk_size = _rows_per_chunk(vectors)
        buffers = np.empty((3, min(chunk_size, len(rows)), len(vectors)))
        for start in range(0, len(rows), chunk_size):
            values, *scratch = buffers[:, : len(rows) - start]
            np.matmul(left[start : start + chunk_size], right, out=values)
            yield slice(start, start + chunk_size), kernel_fn(values, scratch)

    def weighted_sums(
        self,
        rows: np.ndarray,
        vectors: np.ndarray,
        weights: np.ndarray,
        out: np.ndarray | None = None,
    ) -> np.ndarray:
        """Compute ``matrix(rows, vectors) @ weights`` in chunks."""
        out = np.empty((len(rows), *weights.shape[1:])) if out is None else out
        for row_slice, values in self.pieces(rows, vectors):
            np.matmul(values, weights, out=out[row_slice])
        return out

    def magnitudes(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's norm in the kernel's feature space, scaled so a typical row has norm 1."""
        if self.name in ("rbf", "sigmoid"):
            return np.ones(len(rows))
        norms = np.sqrt(self.gamma * squared_norms(rows))
        return norms**self.degree if self.name == "poly" else norms

    def _factors(
        self, rows: np.ndarray, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return two matrices whose product is the input to the kernel's elementwise function."""
        if self.name == "linear":
            return rows, vectors.T
        clip_limit = 10.0 ** (LARGEST_POWER_OF_TEN // max(self.degree, DEGREE))
        rows = np.clip(rows, -clip_limit, clip_limit)
        if self.name == "rbf":
            # Append two columns to each side so a single matrix product gives 2 x.v - |x|^2 - |v|^2.
            rows = np.column_stack([rows, squared_norms(rows), np.ones(len(rows))])
            vectors = np.column_stack(
                [2 * vectors, -np.ones(len(vectors)), -squared_norms(vectors)]
            )
        return rows, (self.gamma * vectors).T

    def _values(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        values = left @ right
        if self.name == "rbf":
            return np.exp(values, out=values)
        if self.name == "sigmoid":
            return np.tanh(values, out=values)
        if self.name == "linear" or self.degree == 1:
            return values
        powers = values * values
        for _ in range(self.degree - 2):
            powers *= values
        return powers


def _rows_per_chunk(vectors: np.ndarray) -> int:
    return max(VALUES_PER_CHUNK // max(len(vectors), 1), MIN_ROWS_PER_CHUNK)


def squared_norms(rows: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean norm of each row."""
    return np.einsum("ij,ij->i", rows, rows)
