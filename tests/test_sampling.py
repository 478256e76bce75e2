from collections import Counter

import numpy as np
import pytest

from ledgersift.operators import sampling
from ledgersift.queries import preparation
from tests.support import assert_near_expectation, read_records


@pytest.fixture
def rows(spark):
    return spark.range(20_000).selectExpr("id AS txn_id", "int(id % 50 = 0) AS label")


def ids(df):
    return sorted(row.txn_id for row in df.collect())


@pytest.mark.parametrize(
    "size, expected", [(0, 0), (1, 1), (4321, 4321), (19_999, 19_999), (50_000, 20_000)]
)
def test_sample_has_exact_requested_size(rows, size, expected):
    assert len(set(ids(sampling.sample_exact(rows, size)))) == expected


def test_sample_is_uniform_and_depends_only_on_seed(rows):
    sampled_ids = ids(sampling.sample_exact(rows, 5000))
    assert_near_expectation(np.bincount(np.array(sampled_ids) // 500), 125)
    assert sampled_ids == ids(sampling.sample_exact(rows.repartition(3, "label"), 5000))
    assert sampled_ids != ids(sampling.sample_exact(rows, 5000, seed=1))


def test_sample_is_unchanged_when_cutoff_search_needs_multiple_scans(rows, monkeypatch):
    sampled_ids = ids(sampling.sample_exact(rows, 777))
    monkeypatch.setattr(sampling, "MAX_LISTED_TICKETS", 0)
    assert ids(sampling.sample_exact(rows, 777)) == sampled_ids


def test_shuffled_rows_are_numbered_without_gaps(rows):
    positions = (
        sampling.ExactSampler(rows, "txn_id", "test")
        .shuffled("place")
        .select("place")
        .collect()
    )
    assert sorted(row.place for row in positions) == list(range(20_000))


@pytest.mark.parametrize(
    "legit, fraud, expected",
    [
        (99_859, 141, (79_887, 113)),
        (2, 2, (2, 1)),
        (12, 3, (10, 2)),
        (5, 0, (4, 0)),
        (0, 1, (0, 0)),
        (0, 0, (0, 0)),
    ],
)
def test_train_quotas(legit, fraud, expected):
    assert sampling.train_quotas(legit, fraud) == dict(enumerate(expected))


def test_stratified_split_meets_quotas_and_is_independent_of_sample(rows):
    split_df = sampling.split_stratified(rows)
    counts = Counter((row.split, row.label) for row in split_df.collect())
    assert counts == {
        ("train", 0): 15_680,
        ("train", 1): 320,
        ("test", 0): 3920,
        ("test", 1): 80,
    }
    test_ids = ids(split_df.filter("split = 'test'"))
    assert test_ids == ids(
        sampling.split_stratified(rows.repartition(5)).filter("split = 'test'")
    )
    assert_near_expectation(np.bincount(np.array(test_ids) // 500), 100)
    assert_near_expectation(
        [len(set(test_ids) & set(ids(sampling.sample_exact(rows, 5000))))], 1000
    )


def test_queries_sample_and_split_payments(spark, small_dir):
    payments = {row["txn_id"]: row for row in read_records(small_dir, "payments")}
    samples = preparation.sample_exact(spark, small_dir).collect()
    assert Counter(row.sample_size for row in set(samples)) == {
        100_000: len(payments),
        10_000: 10_000,
    }
    assert all(row.step == payments[row.txn_id]["step"] for row in samples)

    split_rows = preparation.split_stratified(spark, small_dir).collect()
    labels = {
        txn_id: row["isfraud"]
        for txn_id, row in payments.items()
        if row["isfraud"] in (0, 1)
    }
    assert {row.txn_id: row.label for row in split_rows} == labels
    assert sum(row.split == "test" for row in split_rows) == -(-len(labels) // 5)


def test_shuffled_positions_do_not_depend_on_window_size(spark, monkeypatch):
    sampler = sampling.ExactSampler(spark.range(20_000), "id", "order")
    expected = sorted(sampler.shuffled("place").collect())
    monkeypatch.setattr(sampling, "ROWS_PER_WINDOW", 1)
    assert sorted(sampler.shuffled("place").collect()) == expected
