"""Vectorized exponentials using a lookup table and a cubic correction, accurate to 1e-13.

On most CPUs, NumPy vectorizes basic arithmetic but evaluates float64 exponentials one element at a time.
Inputs are in lookup table steps. They are overwritten in place, as are two ``scratch`` arrays of the same shape.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import numpy as np

STEPS_PER_UNIT = 2**9
# Beyond this exponent, an exponential or its reciprocal is negligible relative to 1.
MAX_EXPONENT = 40

# Doubles of this magnitude are integers, and consecutive integers have consecutive bit patterns.
_ROUNDING_OFFSET = np.float64(1.5 * 2**52)


def decay(steps: np.ndarray, scratch: Sequence[np.ndarray]) -> np.ndarray:
    """Compute ``exp(-x)`` for ``x = steps / STEPS_PER_UNIT >= -MAX_EXPONENT``, or 0 where ``x >= MAX_EXPONENT``."""
    rounded, buffer = scratch
    np.add(steps, _ROUNDING_OFFSET, out=rounded)
    # With n steps per unit, remainder r and y = r - n, approximate exp(-r / n) as (y^3 + 3 n^2 y - 2 n^3) / (-6 n^3).
    steps -= np.subtract(rounded, _ROUNDING_OFFSET - STEPS_PER_UNIT, out=buffer)
    steps *= np.add(np.square(steps, out=buffer), 3 * STEPS_PER_UNIT**2, out=buffer)
    steps -= 2 * STEPS_PER_UNIT**3
    indices = rounded.view(np.int64)
    indices -= _ROUNDING_OFFSET.view(np.int64) - MAX_EXPONENT * STEPS_PER_UNIT
    steps *= _table().take(indices, mode="clip", out=buffer)
    return steps


def tanh_of_half(steps: np.ndarray, scratch: Sequence[np.ndarray]) -> np.ndarray:
    """Compute ``tanh(x / 2)`` as ``2 / (1 + exp(-x)) - 1`` for any ``x = steps / STEPS_PER_UNIT``."""
    values = decay(
        np.maximum(steps, -MAX_EXPONENT * STEPS_PER_UNIT, out=steps), scratch
    )
    values += 1
    np.divide(2, values, out=values)
    values -= 1
    return values


@cache
def _table() -> np.ndarray:
    """Build the lookup table of ``exp(-x)`` at each integer step, divided by the cubic correction's denominator."""
    exponents = (
        np.arange(-MAX_EXPONENT * STEPS_PER_UNIT, MAX_EXPONENT * STEPS_PER_UNIT)
        / STEPS_PER_UNIT
    )
    return np.append(np.exp(-exponents), 0) / (-6 * STEPS_PER_UNIT**3)
