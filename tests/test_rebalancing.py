import math
from collections import Counter

import numpy as np
import pytest

from ledgersift.operators import rebalancing
from ledgersift.plans.workspace import Workspace
from ledgersift.queries import rebalancing as queries
from ledgersift.runtime import materialize
from tests import brute_force
from tests.support import assert_near_expectation, prepared_arrays, make_train_df


def make_random_train_df(spark, legit, fraud):
    vectors = np.random.default_rng(5).normal(size=(legit + fraud, 3))
    return make_train_df(spark, vectors, [0] * legit + [1] * fraud)


def assert_marks_exactly_the_links(rows):
    rows = sorted(rows, key=lambda row: (row.synthetic, row.row_id))
    vectors = np.array([row.features for row in rows])
    labels = [row.label for row in rows]
    links = brute_force.tomek_links(range(len(rows)), vectors, labels)
    assert links
    assert {i for i, row in enumerate(rows) if not row.kept} == {
        endpoint for link in links for endpoint in link
    }


@pytest.mark.parametrize("legit, fraud", [(3000, 500), (40, 300), (25, 25)])
def test_undersampling_reduces_majority_class_to_minority_size(spark, legit, fraud):
    train = make_random_train_df(spark, legit, fraud)
    sampled = sorted(rebalancing.undersample(train).collect())
    assert Counter(row.label for row in sampled) == dict.fromkeys(
        (0, 1), min(legit, fraud)
    )
    assert sampled == sorted(rebalancing.undersample(train.repartition(3)).collect())


def test_undersampling_is_uniform_over_stored_training_set(spark, small_dir):
    ids, _, labels = prepared_arrays(small_dir, "train")
    is_sampled = np.isin(
        ids, [row.row_id for row in queries.undersample(spark, small_dir).collect()]
    )
    assert is_sampled[labels == 1].all()
    assert_near_expectation(
        [chunk.sum() for chunk in np.array_split(is_sampled[labels == 0], 4)],
        labels.sum() / 4,
    )


def test_resampling_raises_on_too_few_minority_rows(spark):
    with pytest.raises(ValueError, match="both classes"):
        rebalancing.undersample(make_random_train_df(spark, 10, 0))
    with pytest.raises(ValueError, match="6 minority rows"):
        rebalancing.smote(make_random_train_df(spark, 20, 5))


def test_smote_interpolates_uniformly_between_exact_neighbors(spark, small_dir):
    ids, vectors, labels = prepared_arrays(small_dir, "train")
    vector_by_id = dict(zip(ids, vectors))
    exact_neighbors = brute_force.neighbors(ids[labels == 1], vectors[labels == 1], 5)
    rank_by_pair = {
        (row_id, neighbor): rank for row_id, rank, neighbor, _ in exact_neighbors
    }
    rows = sorted(queries.smote(spark, small_dir).collect())
    originals = rows[: len(ids)]
    synthetic = rows[len(ids) :]

    assert originals == [
        (False, i, label, None, None, None, list(v))
        for i, v, label in zip(ids, vectors, labels)
    ]
    assert [row[:3] for row in synthetic] == [
        (True, i + 1, 1) for i in range(len(ids) - 2 * labels.sum())
    ]
    for row in synthetic:
        base, neighbor = vector_by_id[row.base_id], vector_by_id[row.neighbor_id]
        assert row.features == pytest.approx(
            base + row.gap * (neighbor - base), abs=1e-12
        )
    ranks = [rank_by_pair[row.base_id, row.neighbor_id] - 1 for row in synthetic]
    assert_near_expectation(np.bincount(ranks), len(synthetic) / 5)
    assert_near_expectation(
        np.bincount([int(10 * row.gap) for row in synthetic]),
        [len(synthetic) / 10] * 10,
    )
    assert {row.base_id for row in synthetic} == set(ids[labels == 1])


def test_smote_does_not_depend_on_partitions_or_join_strategy(spark, monkeypatch):
    train = make_random_train_df(spark, 8, 808)
    expected = sorted(rebalancing.smote(train).collect())
    assert_near_expectation(
        np.bincount([row.base_id for row in expected if row.synthetic]), [100] * 8
    )
    monkeypatch.setattr(rebalancing, "BROADCAST_BYTES", 0)
    assert sorted(rebalancing.smote(train.repartition(3)).collect()) == expected


def test_smote_adds_no_rows_to_balanced_classes(spark):
    assert rebalancing.smote(make_random_train_df(spark, 10, 10)).count() == 20


def test_tomek_links_require_mutual_nearest_neighbors(spark):
    train = make_train_df(
        spark,
        [[0], [1], [4], [4.5], [8], [9], [11]],
        [0, 0, 0, 1, 1, 1, 0],
        range(1, 8),
    )
    assert rebalancing.tomek_links(train).collect() == [(4, 3, 0.5)]


def test_tomek_links_break_ties_by_original_rows_then_lowest_id(spark):
    rng = np.random.default_rng(6)
    train = make_train_df(
        spark, rng.integers(0, 2, (700, 5)), rng.random(700) < 0.3, range(-350, 350)
    )
    assert_marks_exactly_the_links(
        rebalancing.mark_tomek_links(materialize(rebalancing.smote(train))).collect()
    )


def test_smote_tomek_marks_links_and_stores_remaining_rows(spark, small_dir, tmp_path):
    rows = queries.smote_tomek(spark, small_dir, str(tmp_path)).collect()
    assert_marks_exactly_the_links(rows)
    stored = (
        Workspace(spark, str(tmp_path))
        .sets.read()
        .select("synthetic", "row_id")
        .collect()
    )
    assert sorted(stored) == sorted(row[:2] for row in rows if row.kept)


def test_approximate_tomek_links_are_close_to_exact(spark, small_dir):
    exact = brute_force.tomek_links(*prepared_arrays(small_dir, "train"))
    approx = {row[:2] for row in queries.tomek_links_approx(spark, small_dir).collect()}
    assert max(len(exact - approx), len(approx - exact)) <= math.ceil(len(exact) / 10)
