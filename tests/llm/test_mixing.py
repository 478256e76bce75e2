from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgersift.llm import queries, queries_sql, recipe
from ledgersift.llm.mixing import (
    capped_targets,
    assign_blocks_to_shards,
    permute_ranks,
    plan_mix,
    shard_quota,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    make_corpus,
    run_sql,
)
from tests.support import assert_same_rows


def assert_targets_are_met(allocations):
    rows_by_source = defaultdict(list)
    for row in allocations:
        assert row.taken == row.copies * row["size"] and row.copies <= 3
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row["size"] for row in rows) / 2
        )
        assert np.ptp([row.copies for row in rows]) <= 1


def test_excess_is_redistributed_until_no_source_exceeds_cap():
    assert capped_targets([1000, 10, 100, 0], [1, 2, 3, 1], 1, 3) == [780, 30, 300, 0]
    assert capped_targets([60, 60], [1, 3], 0.5, 3) == [15, 45]
    assert capped_targets([10, 1000], [1, 0], 1, 3) == [30, 0]
    with pytest.raises(ValueError):
        capped_targets([1], [-1], 1, 3)


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000])
def test_permuted_ranks_are_a_permutation(size):
    assert sorted(permute_ranks(np.arange(size), size, [1, 2])) == list(range(size))


def test_shard_quota_is_hypergeometric():
    draws = np.array(
        [shard_quota(np.array([300, 700]), 3, 5, seed)[1][0] for seed in range(1500)]
    )
    assert draws.mean() == pytest.approx(60, abs=0.7)
    assert draws.var() == pytest.approx(200 * 0.3 * 0.7 * 800 / 999, rel=0.15)


def test_each_block_is_assigned_once_and_shards_are_balanced(spark):
    quotas = [500, 0, 3, 120]
    assignments = assign_blocks_to_shards(spark, quotas, 7).collect()
    assert sorted(row[:2] for row in assignments) == [
        (source, block) for source in range(4) for block in range(quotas[source])
    ]
    assert set(Counter(row.shard for row in assignments).values()) == {89}


def test_mix_is_shuffled_deterministic_and_matches_allocations(spark):
    generator = TextGenerator(1)
    texts = [generator.prose(generator.randint(5, 60)) for _ in range(600)]
    docs = make_corpus(spark, texts, source=["big"] * 450 + ["mid"] * 130 + [None] * 20)
    weights = {"big": 1, "mid": 2, None: 1}

    def run_mix(df):
        mix = plan_mix(df, weights, block_words=64, shard_words=4000)
        mixed = mix.apply_to(df)
        assert mixed.columns == docs.columns
        return mix, mixed.select(F.spark_partition_id(), "doc_id", "source").collect()

    mix, mixed = run_mix(docs)
    allocations = mix.accounts().collect()
    assert_targets_are_met(allocations)
    assert mixed == run_mix(docs.repartition(7))[1]
    assert sorted(row[:2] for row in mixed) == sorted(
        (shard, row.doc_id) for row in allocations for shard in row.shards
    )
    assert len({(shard, source) for shard, _, source in mixed}) == 3 * mix.shards == 15
    assert sum(a.source != b.source for a, b in zip(mixed, mixed[1:])) > 0.4 * len(
        mixed
    )


def test_handles_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        TextGenerator(2).prose(50_000),
        "twice over",
        "twice over",
        "no id",
    ]
    ids = [*range(9), 9, 9, None]
    sources = ["wordless"] * 3 + [None, "é", "Z", "", "Z", "long", "Z", "Z", "Z"]
    allocations = collect_by_id(
        plan_mix(
            make_corpus(spark, texts, ids, source=sources), recipe.source_weights
        ).accounts()
    )
    assert [allocations[doc_id]["size"] for doc_id in sorted(allocations)] == [
        0,
        0,
        0,
        1,
        7,
        1,
        2,
        1,
        50_000,
        4,
    ]
    assert (allocations[0].target, allocations[0].taken, allocations[3].taken) == (
        0,
        0,
        3,
    )
    assert_targets_are_met(allocations.values())


def test_empty_input_returns_empty_mix(spark):
    docs = make_corpus(spark, [], source=[])
    mix = plan_mix(docs, recipe.source_weights)
    assert mix.accounts().count() == mix.apply_to(docs).count() == 0


def test_query_meets_sql_reference_targets(spark, small_dir):
    allocations = queries.source_mix(spark, small_dir)
    expected = run_sql(queries_sql.SOURCE_TARGETS_SQL, small_dir)
    assert_same_rows(allocations.select(expected.column_names).toArrow(), expected)
    assert_targets_are_met(allocations.collect())
