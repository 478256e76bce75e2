import numpy as np
import pytest
from ledgersift.operators.rebalancing import tomek_links
from ledgersift.queries.rebalancing import minority_knn_approx
from tests import brute_force
from tests.support import prepared_arrays

RNG = np.random.default_rng(2)
POINT_CLOUDS = {
    "no rows": np.empty((0, 2)),
    "one row": np.zeros((1, 2)),
    "fewer rows than neighbours": RNG.normal(size=(4, 2)),
    "no structure": RNG.normal(size=(900, 27)),
    "long tails": RNG.standard_cauchy(size=(1500, 4)) ** 3,
    "a lattice full of ties": RNG.integers(0, 6, size=(1200, 4)).astype(float),
    "far from the origin": 1e9 + RNG.normal(size=(600, 3)) * 1e-3,
    "a third are copies": np.vstack(
        [np.zeros((250, 3)), -np.zeros((250, 3)), RNG.normal(size=(1000, 3))]
    ),
    "only copies": np.ones((400, 3)),
}


def test_approximate_minority_knn_has_high_recall(spark, small_dir):
    ids, vectors, labels = prepared_arrays(small_dir, "train")
    exact = brute_force.neighbors(ids[labels == 1], vectors[labels == 1], 5)
    kth_distance = {
        row_id: distance for row_id, rank, _, distance in exact if rank == 5
    }
    approx = sorted(minority_knn_approx(spark, small_dir).collect())
    assert [row[:2] for row in approx] == [row[:2] for row in exact]
    assert np.mean([row.distance <= kth_distance[row.row_id] for row in approx]) >= 0.9
