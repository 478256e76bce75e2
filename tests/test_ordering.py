import math

import numpy as np
import pytest

from ledgersift.operators import ordering
from ledgersift.queries.features import amount_quantile_approx
from ledgersift.runtime import create_small_df
from tests.support import read_records

RNG = np.random.default_rng(1)
SAMPLES = {
    "one value": [3.0],
    "two values": [1.0, 2.0],
    "whole position": np.arange(21.0),
    "long tail": RNG.lognormal(5, 3, 30_011),
    "mostly ties": RNG.choice([-1.0, 0.0, 5.0, 9.0], 20_000, p=[0.3, 0.3, 0.35, 0.05]),
}


def make_df(spark, values):
    return create_small_df(spark, [{"x": value} for value in values], "x double")


@pytest.mark.parametrize("name", SAMPLES)
@pytest.mark.parametrize("share", [0.0, 0.8, 0.95, 1.0])
def test_quantiles_are_exact(spark, name, share):
    values = SAMPLES[name]
    df = make_df(spark, [*values, None, math.nan])
    assert ordering.interpolated_quantile(df, "x", share) == pytest.approx(
        np.quantile(values, share), rel=1e-12
    )
    assert ordering.discrete_quantile(df, "x", share) == np.quantile(
        values, share, method="inverted_cdf"
    )


@pytest.mark.parametrize("name", SAMPLES)
def test_quantiles_are_exact_when_collect_limit_is_exceeded(spark, name, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_COLLECTED_VALUES", 0)
    actual = ordering.interpolated_quantile(make_df(spark, SAMPLES[name]), "x", 0.95)
    assert actual == pytest.approx(np.quantile(SAMPLES[name], 0.95), rel=1e-12)


@pytest.mark.parametrize(
    "values, expected",
    [
        ([None, math.nan], None),
        ([1.0, math.inf], math.inf),
        ([math.inf] * 2, math.inf),
        ([-math.inf, 1.0], -math.inf),
    ],
)
def test_quantile_of_missing_and_infinite_values(spark, values, expected):
    assert ordering.interpolated_quantile(make_df(spark, values), "x", 0.95) == expected


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_accumulate_across_range_partitions(spark, descending):
    clustered_values = [None, -math.inf, *(0.5 + 1e-13 * np.arange(2000)), math.inf]
    rows = [
        {"group": group, "x": x, "n": i % 7}
        for group in "ab"
        for i, x in enumerate(clustered_values)
    ]
    totals = ordering.running_totals(
        create_small_df(spark, rows, "group string, x double, n int"),
        ["group"],
        "x",
        ["n"],
        descending,
    )
    actual = (
        totals.filter("group = 'b'").orderBy("x", ascending=not descending).collect()
    )
    amounts = [i % 7 for i in range(len(clustered_values))][:: -1 if descending else 1]
    assert [row.running_n for row in actual] == np.cumsum(amounts).tolist()
    assert {row.total_n for row in actual} == {sum(amounts)}


def test_approximate_quantiles_are_within_rank_error_bound(spark, small_dir):
    payments = [
        row
        for row in read_records(small_dir, "payments")
        if not math.isnan(row["amount"] or 0)
    ]
    payments = [row for row in payments if row["amount"] is not None]
    estimates = amount_quantile_approx(spark, small_dir).collect()
    assert len(estimates) == 1 + len({row["txn_type"] for row in payments})
    for scope, txn_type, count, threshold in estimates:
        amounts = np.array(
            [
                row["amount"]
                for row in payments
                if scope == "all" or row["txn_type"] == txn_type
            ]
        )
        assert count == len(amounts) and threshold in amounts
        assert (amounts < threshold).sum() <= 0.951 * count + 1
        assert (amounts <= threshold).sum() >= 0.949 * count - 1


@pytest.mark.parametrize("count", [8_000, 32_000])
def test_group_counts_are_exact_and_partition_size_is_bounded(
    spark, monkeypatch, count
):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 1000)
    df = spark.range(count).selectExpr(
        "CASE id % 4 WHEN 0 THEN 0D WHEN 1 THEN -0D WHEN 2 THEN id END AS x"
    )
    counts = (
        ordering.group_with_partial_counts(df, ["x"])
        .sum("copies")
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    singleton_counts = dict.fromkeys(range(2, count, 4), 1)
    assert dict(row[:2] for row in counts) == {
        0: count // 2,
        None: count // 4,
        **singleton_counts,
    }
    assert (
        np.bincount([row.task for row in counts]).max() <= 1.2 * ordering.ROWS_PER_TASK
    )
