"""Conversions between Arrow batches and NumPy matrices, for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors (arrays or ``to_bytes`` output) to a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if vectors.type in (pa.binary(), pa.large_binary()):
        return np.frombuffer(b"".join(vectors.to_numpy(zero_copy_only=False))).reshape(
            len(vectors), -1
        )
    if np.ptp(np.diff(vectors.offsets)):
        raise ValueError("Feature vectors must all be equally long")
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_arrays(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one array per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_bytes(matrix: np.ndarray) -> pa.BinaryArray:
    """Pack each matrix row into one binary value, which Spark transfers much faster than an array."""
    buffer = pa.py_buffer(np.ascontiguousarray(matrix, np.float64))
    return pa.Array.from_buffers(
        pa.binary(8 * matrix.shape[1]), len(matrix), [None, buffer]
    ).cast(pa.binary())


def slice_batches(batches: Iterable[pa.RecordBatch], max_rows: int) -> Batches:
    """Split batches into non-empty slices of at most ``max_rows`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            yield batch.slice(start, max_rows)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities. Extreme values saturate to 0 or 1."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-log_odds))
