"""Exact top-k inner product search with MaxScore (Turtle and Flood, 1995) over a sharded inverted index.

Each query term has an *upper bound* on its score contribution. Once ``k`` results are known, terms whose combined
bounds cannot exceed the k-th score are *non-essential*. Only the essential posting lists are traversed, and the
non-essential lists are probed for a row only while it can still reach the top k. Rows are processed in growing
windows, and the essential terms are recomputed for each window.

Rows are hash-partitioned into shards, and queries into blocks, of bounded size. Each shard and block pair is
searched in its own task, and Spark merges the per-shard results.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.llm.ragged import change_mask, parent_indices
from ledgersift.runtime import get_parallelism

POSTINGS_PER_SHARD = 2**21
FIRST_WINDOW, WINDOW_GROWTH = 2**10, 8
# Posting lists covering at least this fraction of a shard's rows are stored densely to avoid binary searches.
DENSITY_THRESHOLD = 0.25
NO_THRESHOLD = -(2**63)


def quantize_embeddings(embeddings: DataFrame, scale: float) -> DataFrame:
    """Quantize each dense ``embedding`` into ``terms`` (dimension indices) and ``weights`` (``floor(scale * x)``).

    Drops rows with a null ``vec_id``, a null vector, or a null or non-finite component.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return embeddings.filter(F.col("vec_id").isNotNull() & is_finite).select(
        "vec_id",
        F.transform(vector, lambda _, dimension: dimension).alias("terms"),
        F.transform(vector, lambda x: F.floor(x * scale)).alias("weights"),
    )


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    skip_own: bool = True,
    shard_postings: int = POSTINGS_PER_SHARD,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs are sparse vectors: a ``vec_id``, distinct integer ``terms``, and signed integer ``weights`` of the
    same length. Ties go to the smaller ``vec_id``. ``skip_own`` excludes the row with the query's own id.

    Rows that share no term with a query, including empty vectors, score 0. Rows with a null in these columns are
    dropped, ids are deduplicated, and the result is empty if either input is. Scores beyond 62 bits raise an error.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = _prepare_vectors(queries)
    vectors = _prepare_vectors(vectors)
    num_shards = _estimate_num_partitions(vectors, 1, shard_postings)
    num_blocks = max(
        _estimate_num_partitions(queries, k, shard_postings),
        get_parallelism(vectors.sparkSession) // num_shards,
    )

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        bucketed = df.withColumn(
            bucket_col, F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets))
        )
        return bucketed.withColumn(
            replica_col,
            F.explode(
                F.sequence(F.lit(0), F.lit(num_replicas - 1)).cast("array<long>")
            ),
        )

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        index, (query_ids, offsets, terms, weights) = ShardIndex(
            *_unpack_vectors(shard)
        ), _unpack_vectors(block)
        results = [np.empty((3, 0), np.int64)]
        for query_id, start, end in zip(query_ids, offsets, offsets[1:]):
            vec_ids, scores = index.search(
                terms[start:end], weights[start:end], k, query_id if skip_own else None
            )
            results.append(np.stack([np.full(len(scores), query_id), vec_ids, scores]))
        return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])

    sides = bucket_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    ), bucket_and_replicate(vectors, "shard", num_shards, "block", num_blocks)
    query_groups, vector_groups = (
        df.repartition(4 * num_shards * num_blocks, "shard", "block").groupBy(
            "shard", "block"
        )
        for df in sides
    )
    candidates = query_groups.cogroup(vector_groups).applyInArrow(
        search_shard, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class PostingList:
    """The sorted row indices and weights of one term within a shard."""

    def __init__(self, rows: np.ndarray, weights: np.ndarray, shard_size: int) -> None:
        self._rows, self._weights = rows, weights
        if len(rows) >= DENSITY_THRESHOLD * shard_size:
            self._rows = None
            self._weights = np.zeros(shard_size, np.int64)
            self._weights[rows] = weights

    def traverse(self, scores: np.ndarray, start: int, query_weight: int) -> None:
        """Add ``query_weight`` times each posting's weight to ``scores`` in place, for the window at ``start``."""
        if self._rows is None:
            scores += query_weight * self._weights[start : start + len(scores)]
        else:
            window = slice(*np.searchsorted(self._rows, [start, start + len(scores)]))
            scores[self._rows[window] - start] += query_weight * self._weights[window]

    def probe(self, rows: np.ndarray) -> np.ndarray:
        """Look up the weights of ``rows``, returning 0 for rows without the term."""
        if self._rows is None:
            return self._weights[rows]
        indices = np.searchsorted(self._rows, rows, side="right") - 1
        return self._weights[indices] * (self._rows[indices] == rows)


class ShardIndex:
    """An inverted index with lower and upper weight bounds per term. Input vectors must be in ascending id order."""

    def __init__(
        self,
        ids: np.ndarray,
        offsets: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        order = np.argsort(terms, kind="stable")
        self._ids = ids
        self._rows = parent_indices(offsets)[order]
        self._weights = weights[order]
        term_starts = np.flatnonzero(change_mask(terms[order]))
        self._terms = terms[order[term_starts]]
        self._edges = np.append(term_starts, len(order))
        self._lowest = np.minimum.reduceat(self._weights, term_starts).clip(max=0)
        self._highest = np.maximum.reduceat(self._weights, term_starts).clip(min=0)
        self._lists: dict[int, PostingList] = {}

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int, skip_id: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of this shard's top ``k`` rows, excluding ``skip_id``."""
        posting_lists, query_weights, cumulative_bounds = self._by_rising_bound(
            terms, weights
        )
        best_rows = best_scores = np.empty(0, np.int64)
        start, window_size = 0, FIRST_WINDOW
        while start < len(self._ids):
            # Later rows have larger ids and lose ties, so they must exceed the threshold.
            threshold = int(best_scores[-1]) if len(best_scores) == k else NO_THRESHOLD
            num_non_essential = int(
                np.searchsorted(cumulative_bounds, threshold, side="right")
            )
            rows = np.arange(start, min(start + window_size, len(self._ids)))
            scores = np.zeros(len(rows), np.int64)
            for postings, query_weight in zip(
                posting_lists[num_non_essential:], query_weights[num_non_essential:]
            ):
                postings.traverse(scores, start, query_weight)
            for term_idx in reversed(range(num_non_essential)):
                competitive = np.flatnonzero(
                    scores > threshold - cumulative_bounds[term_idx]
                )
                rows = rows[competitive]
                scores = scores[competitive]
                if not len(rows):
                    break
                scores += query_weights[term_idx] * posting_lists[term_idx].probe(rows)

            is_candidate = (scores > threshold) & (
                skip_id is None or self._ids[rows] != skip_id
            )
            rows = np.append(best_rows, rows[is_candidate])
            scores = np.append(best_scores, scores[is_candidate])
            top_indices = np.argsort(-scores, kind="stable")[:k]
            best_rows = rows[top_indices]
            best_scores = scores[top_indices]
            start = start + window_size
            window_size = window_size * WINDOW_GROWTH
        return self._ids[best_rows], best_scores

    def _by_rising_bound(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[list[PostingList], list[int], np.ndarray]:
        """Return the query's posting lists, weights and cumulative score bounds, by ascending term upper bound."""
        indices = np.searchsorted(self._terms, terms)
        in_shard = np.searchsorted(self._terms, terms, side="right") > indices
        indices = indices[in_shard]
        weights = weights[in_shard]
        min_weights = self._lowest[indices]
        max_weights = self._highest[indices]
        if (
            np.abs(weights.astype(float))
            @ np.maximum(max_weights, -min_weights.astype(float))
            >= 2.0**62
        ):
            raise OverflowError("Inner products must fit in 62 bits")
        upper_bounds = np.maximum(weights * min_weights, weights * max_weights)
        order = np.argsort(upper_bounds, kind="stable")
        return (
            [*map(self._list, indices[order].tolist())],
            weights[order].tolist(),
            np.cumsum(upper_bounds[order]),
        )

    def _list(self, place: int) -> PostingList:
        if place not in self._lists:
            span = slice(*self._edges[place : place + 2])
            self._lists[place] = PostingList(
                self._rows[span], self._weights[span], len(self._ids)
            )
        return self._lists[place]


def _prepare_vectors(df: DataFrame) -> DataFrame:
    typed = df.selectExpr(
        "bigint(vec_id)", "cast(terms AS array<long>)", "cast(weights AS array<long>)"
    )
    has_nulls = F.exists(F.concat("terms", "weights"), lambda value: value.isNull())
    valid = typed.filter(
        F.col("vec_id").isNotNull()
        & (F.array_size("terms") == F.array_size("weights"))
        & ~has_nulls
    )
    return valid.withColumn("digest", F.xxhash64("terms", "weights"))


def _estimate_num_partitions(
    df: DataFrame, row_overhead: int, target_postings: int
) -> int:
    """Estimate the partition count for about ``target_postings`` postings each, including a per-row overhead."""
    return max(
        math.ceil(
            (df.agg(F.sum(F.size("terms") + row_overhead)).first()[0] or 0)
            / target_postings
        ),
        1,
    )


def _unpack_vectors(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Sort and deduplicate vectors by id, and return their ids, offsets, and flattened terms and weights."""
    table = table.sort_by([("vec_id", "ascending"), ("digest", "ascending")])
    table = table.filter(change_mask(table["vec_id"].to_numpy()))
    terms, weights = (table[name].combine_chunks() for name in ("terms", "weights"))
    return (
        table["vec_id"].to_numpy(),
        terms.offsets.to_numpy(),
        terms.flatten().to_numpy(),
        weights.flatten().to_numpy(),
    )
