import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgersift.llm import maxscore, queries, queries_sql
from ledgersift.llm.maxscore import PostingList, ShardIndex, quantize_embeddings, top_k
from ledgersift.runtime import create_small_df
from tests.llm.support import CONFLICTING_COLUMNS, run_sql
from tests.support import assert_same_rows


def build_index(matrix):
    rows, terms = np.nonzero(matrix)
    return ShardIndex(
        np.arange(len(matrix)),
        np.searchsorted(rows, np.arange(len(matrix) + 1)),
        terms,
        matrix[rows, terms],
    )


def make_embeddings(spark, pairs):
    df = create_small_df(
        spark,
        [{"vec_id": vec_id, "embedding": x} for vec_id, x in pairs],
        "vec_id long, embedding array<double>",
    )
    return df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "terms", "rank"]}
    )


@pytest.mark.parametrize(("low", "high"), [(-3, 4), (0, 50), (-9, 1), (1, 2)])
def test_shard_search_matches_brute_force(monkeypatch, low, high):
    monkeypatch.setattr(maxscore, "FIRST_WINDOW", 4)
    monkeypatch.setattr(maxscore, "WINDOW_GROWTH", 2)
    rng = np.random.default_rng(high)
    matrix = rng.integers(low, high, (700, 30)) * (
        rng.random((700, 30)) < np.linspace(0, 1, 30) ** 4
    )
    index = build_index(matrix)
    for excluded_id in range(60):
        query = rng.integers(-2, 6, 30) * (rng.random(30) < 0.3)
        scores, k = matrix @ query, int(rng.choice([1, 7, 1000]))
        expected_ids = [
            row for row in np.argsort(-scores, kind="stable") if row != excluded_id
        ][:k]
        ids, actual_scores = index.search(
            np.flatnonzero(query), query[query != 0], k, excluded_id
        )
        assert (ids.tolist(), actual_scores.tolist()) == (
            expected_ids,
            scores[expected_ids].tolist(),
        )


def test_frequent_low_impact_term_is_not_fully_traversed(monkeypatch):
    matrix = np.zeros((50_000, 2), np.int64)
    matrix[:, 0], matrix[::100, 1] = 1, np.arange(100, 600)
    traversed_factors = []
    original_traverse = PostingList.traverse

    def traverse_spy(postings, scores, start, factor):
        traversed_factors.append(factor)
        original_traverse(postings, scores, start, factor)

    monkeypatch.setattr(PostingList, "traverse", traverse_spy)
    ids, _ = build_index(matrix).search(np.array([0, 1]), np.array([2, 3]), 2, None)
    assert ids.tolist() == [49_900, 49_800] and traversed_factors == [2, 3, 3, 3]


def test_raises_when_scores_overflow_int64():
    with pytest.raises(OverflowError):
        build_index(np.array([[2**40]])).search(
            np.array([0]), np.array([2**40]), 1, None
        )


@pytest.mark.parametrize("k", [3, 500])
def test_merged_shards_match_brute_force_with_edge_case_vectors(spark, k):
    vectors = dict(
        enumerate(np.random.default_rng(0).normal(0, 0.02, (90, 4)).tolist(), -10)
    )
    vectors |= {
        100: [],
        101: [0.0] * 4,
        102: [0.5],
        103: [0.1] * 3000,
        **dict.fromkeys(range(110, 150), [0.3] * 4),
    }
    invalid_rows = [
        (200, None),
        (201, [1.0, None]),
        (202, [math.nan]),
        (203, [-math.inf]),
        (None, [9.0]),
    ]
    df = quantize_embeddings(
        make_embeddings(spark, [*vectors.items(), *invalid_rows, (110, [0.3] * 4)]), 64
    )
    expected = []
    for query_id in (vec_id for vec_id in vectors if vec_id % 10 == 0):
        scores = {
            vec_id: sum(
                math.floor(64 * x) * math.floor(64 * y)
                for x, y in zip(vectors[query_id], vector)
            )
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    assert (
        sorted(top_k(df.filter("vec_id % 10 = 0"), df, k, shard_postings=600).collect())
        == expected
    )


def test_empty_queries_or_candidates_return_no_rows(spark):
    empty, one = (
        quantize_embeddings(make_embeddings(spark, pairs), 64)
        for pairs in ([], [(0, [1.0])])
    )
    assert [
        top_k(*inputs, 5).count()
        for inputs in [(empty, empty), (one, empty), (empty, one), (one, one)]
    ] == [0] * 4
    assert top_k(one, one, 5, skip_own=False).collect() == [(0, 1, 0, 4096)]


def test_query_matches_sql(spark, small_dir):
    assert_same_rows(
        queries.similar_vectors(spark, small_dir).toArrow(),
        run_sql(queries_sql.TOP_INNER_PRODUCTS_SQL, small_dir),
    )
