import numpy as np
import pytest

from ledgersift.functions.grid import KERNELS
from ledgersift.functions.kernels import Kernel

RNG = np.random.default_rng(14)
LANDMARKS = RNG.normal(size=(256, 5))
ROWS = np.vstack(
    [
        LANDMARKS,
        *(
            RNG.normal(size=(75, 5)) * scale
            for scale in (0, 1e-9, 1, 6, 100, 1e7, 1e13, 1e80)
        ),
    ]
)


def fast_kernel_matrix(kernel, vectors):
    matrix = np.zeros((len(vectors), len(LANDMARKS)))
    for chunk, values in kernel.quick_pieces(vectors, LANDMARKS):
        matrix[chunk] = values
    return matrix


@pytest.mark.parametrize("name", KERNELS)
def test_fast_kernel_matches_reference_at_any_distance(name):
    kernel = Kernel(name, 0.2)
    np.testing.assert_allclose(
        fast_kernel_matrix(kernel, ROWS),
        kernel.matrix(ROWS, LANDMARKS),
        rtol=0,
        atol=1e-13,
    )


@pytest.mark.parametrize("name", KERNELS)
def test_fast_kernel_propagates_nan(name):
    assert np.isnan(
        fast_kernel_matrix(Kernel(name, 0.2), np.array([[1, 2, np.nan, 4, 5]]))
    ).all()


def test_fast_sigmoid_kernel_does_not_call_tanh(monkeypatch):
    expected = np.tanh(0.2 * LANDMARKS @ LANDMARKS.T)
    monkeypatch.delattr(np, "tanh")
    np.testing.assert_allclose(
        fast_kernel_matrix(Kernel("sigmoid", 0.2), LANDMARKS),
        expected,
        rtol=0,
        atol=1e-13,
    )
