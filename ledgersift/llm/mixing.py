"""Mix sources to target weights and partition the mix into shuffled shards with a hypergeometric splitting tree.

Each source is a cyclic stream of its documents in seeded random order. The first ``target`` words of the stream
are split into equal blocks, and each document is assigned to the block containing its midpoint. A binary tree then
splits the sources' block quotas among the shards, with one multivariate hypergeometric draw per node. This matches
the distribution of a uniform shuffle of all blocks, while quotas are met exactly, block counts are balanced across
shards, and each shard computes its allocation independently from the seed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgersift.functions.arrays import Batches
from ledgersift.functions.draws import SEED, seeded_hash
from ledgersift.llm.frames import select_docs_with_id, join_by_id, settle
from ledgersift.llm.ragged import mix64
from ledgersift.operators.ordering import running_totals
from ledgersift.runtime import collect_bounded, create_small_df, task_count_for_rows

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 2**11
SHARD_WORDS = 2**22
# Weights are configured per source, so their number does not grow with the document count.
MAX_SOURCES = 250_000
# NumPy's hypergeometric sampler needs a population below one billion. Block size grows to stay well under that.
MAX_BLOCKS = 500_000_000
BLOCKS_PER_TASK = 2**20
FEISTEL_ROUNDS = 4

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]


@dataclass(frozen=True)
class MixPlan:
    """A sampling and sharding plan for a source mix.

    ``sizes`` has one row per document: ``doc_id``, ``source``, ``size``, ``source_size`` and its source's
    ``target``. ``draws`` has one row per sampled copy of a document: ``doc_id``, ``epoch``, ``shard``, ``position``.
    """

    sizes: DataFrame
    draws: DataFrame
    shards: int

    def accounts(self) -> DataFrame:
        """Return ``sizes`` with each document's sampled word count (``taken``), ``copies`` and assigned ``shards``."""
        doc_shards = self.draws.groupBy("doc_id").agg(
            F.sort_array(F.collect_list("shard")).alias("shards")
        )
        shards = F.coalesce("shards", F.array().cast("array<long>"))
        return self.sizes.join(doc_shards, "doc_id", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * F.size(shards)).alias("taken"),
            "source",
            F.size(shards).alias("copies"),
            shards.alias("shards"),
        )

    def apply_to(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of ``docs``, including repeats, in shuffled order with one partition per shard."""
        keyed_docs = docs.select(
            F.col("doc_id").cast("long"), F.struct("*").alias("row")
        )
        sampled = join_by_id(
            keyed_docs, settle(self.draws.select("doc_id", "shard", "position"))
        )
        sharded = sampled.repartitionById(self.shards, F.col("shard").cast("int"))
        return sharded.sortWithinPartitions("position").select("row.*")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    corpus_fraction: float = 1.0,
    max_epochs: float = 3,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
    seed: int = SEED,
) -> MixPlan:
    """Plan a mix of ``corpus_fraction`` times the corpus word count, capping each ``source`` at ``max_epochs``.

    ``weights`` maps sources to weights, and missing sources default to 0. It can also be a function that takes
    the sources in code-point order, null last, and returns their weights. Null is treated as a regular source.

    Documents are never split, so a source misses its target by at most half of its longest document. The plan
    depends only on the rows and the seed. Null or empty text has size 0, and a source with no words contributes
    nothing. Rows with the same id are treated as one document, with their summed size and minimum source. Rows
    with a null id are dropped, and an empty input produces an empty mix.
    """
    spark = docs.sparkSession
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
    doc_sizes = settle(
        select_docs_with_id(docs, "source")
        .select("doc_id", "source", word_count.alias("size"))
        .groupBy("doc_id")
        .agg(F.min("source").alias("source"), F.sum("size").alias("size"))
    )
    source_sizes = dict(
        collect_bounded(
            doc_sizes.groupBy("source").agg(F.sum("size")), MAX_SOURCES, "sources"
        )
    )
    source_names = sorted(source_sizes, key=lambda name: (name is None, name))
    source_weights = (
        weights(source_names)
        if callable(weights)
        else [weights.get(name, 0) for name in source_names]
    )
    targets = capped_targets(
        [source_sizes[name] for name in source_names],
        source_weights,
        corpus_fraction,
        max_epochs,
    )
    block_words = max(block_words, math.ceil(sum(targets) / MAX_BLOCKS))
    quotas = [math.ceil(target / block_words) for target in targets]
    num_shards = max(math.ceil(sum(targets) / shard_words), 1)

    records = [
        {
            "name": name,
            "source_no": i,
            "source_size": source_sizes[name],
            "target": float(target),
            "quota": quota,
        }
        for i, (name, target, quota) in enumerate(zip(source_names, targets, quotas))
    ]
    sources = create_small_df(
        spark,
        records,
        "name string, source_no long, source_size long, target double, quota long",
    )
    doc_sizes = doc_sizes.join(
        F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))
    )
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(seeded_hash("doc_id", "shuffle", seed), "epoch"), "doc_id"
    )
    draws = (
        _stream_blocks(doc_sizes, seed)
        .join(
            assign_blocks_to_shards(spark, quotas, num_shards, seed),
            ["source_no", "block"],
        )
        .select(
            "doc_id",
            "epoch",
            "shard",
            (F.row_number().over(shard_window) - 1).alias("position"),
        )
    )
    return MixPlan(
        doc_sizes.select("doc_id", "source", "size", "source_size", "target"),
        draws,
        num_shards,
    )


def capped_targets(
    sizes: Sequence[int],
    weights: Sequence[float],
    corpus_fraction: float,
    max_epochs: float,
) -> list[Fraction]:
    """Allocate word targets by weight, capping each source at ``max_epochs`` and redistributing the excess."""
    if len(weights) != len(sizes) or min([*weights, corpus_fraction, max_epochs]) < 0:
        raise ValueError(
            "Give one weight per source; weights, share and max_epochs must not be negative"
        )
    weights = [Fraction(weight) for weight in weights]
    remaining_words = Fraction(corpus_fraction) * sum(sizes)
    remaining_weight = sum(weights)
    targets = [Fraction(0)] * len(sizes)
    active_sources = (source for source, weight in enumerate(weights) if weight)
    for source in sorted(
        active_sources, key=lambda source: sizes[source] / weights[source]
    ):
        targets[source] = min(
            Fraction(max_epochs) * sizes[source],
            remaining_words * weights[source] / remaining_weight,
        )
        remaining_words -= targets[source]
        remaining_weight -= weights[source]
    return targets


def assign_blocks_to_shards(
    spark: SparkSession, quotas: Sequence[int], num_shards: int, seed: int = SEED
) -> DataFrame:
    """Return one row per ``source_no`` and ``block`` below its quota, with the assigned ``shard``."""
    quotas = np.array(quotas, np.int64)

    def assign_blocks(batches: Batches) -> Batches:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                offsets, counts = shard_quota(quotas, shard, num_shards, seed)
                for source in np.flatnonzero(counts):
                    ranks = offsets[source] + np.arange(counts[source])
                    blocks = permute_ranks(ranks, int(quotas[source]), [seed, source])
                    columns = [
                        np.full(len(blocks), source),
                        blocks,
                        np.full(len(blocks), shard),
                    ]
                    yield pa.record_batch(columns, ["source_no", "block", "shard"])

    num_tasks = min(
        task_count_for_rows(spark, int(quotas.sum()), BLOCKS_PER_TASK), num_shards
    )
    return spark.range(num_shards, numPartitions=num_tasks).mapInArrow(
        assign_blocks, "source_no long, block long, shard long"
    )


def shard_quota(
    quotas: np.ndarray, shard: int, num_shards: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source block counts assigned to earlier shards and to this shard.

    Traverses the splitting tree from the root to one leaf. Each node's draw is seeded by its shard range, so all
    shards below it compute the same split.
    """
    offsets = np.zeros_like(quotas)
    counts = quotas
    total_blocks = int(quotas.sum())
    low, high = 0, num_shards
    while high - low > 1:
        mid = (low + high) // 2
        num_left_blocks = (
            total_blocks * mid // num_shards - total_blocks * low // num_shards
        )
        left_counts = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(counts, num_left_blocks)
        if shard < mid:
            counts, high = left_counts, mid
        else:
            offsets = offsets + left_counts
            counts = counts - left_counts
            low = mid
    return offsets, counts


def permute_ranks(ranks: np.ndarray, size: int, seed: Sequence[int]) -> np.ndarray:
    """Map ``ranks`` through a seeded permutation of ``range(size)``, using a Feistel network with cycle walking."""
    half_bits = (max(size - 1, 1).bit_length() + 1) // 2
    round_keys = np.random.SeedSequence(seed).generate_state(FEISTEL_ROUNDS, np.uint64)
    values = ranks.astype(np.uint64)
    pending = np.arange(len(ranks))
    while len(pending):
        left, right = np.divmod(values[pending], 2**half_bits)
        for key in round_keys:
            left, right = right, left ^ (mix64(right + key) % 2**half_bits)
        values[pending] = left * 2**half_bits + right
        pending = pending[values[pending] >= size]
    return values.astype(np.int64)


def _stream_blocks(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Assign a block to each (document, epoch) pair whose midpoint falls within its source's target."""
    hashed_docs = doc_sizes.filter("quota > 0").select(
        "doc_id",
        "source_no",
        "size",
        "source_size",
        "target",
        "quota",
        seeded_hash("doc_id", "mix", seed).alias("ticket"),
    )
    doc_epochs = running_totals(
        hashed_docs, ["source_no"], "ticket", ["size"]
    ).withColumn(
        "epoch",
        F.explode(
            F.sequence(
                F.lit(0), F.ceil(F.col("target") / F.col("source_size")).cast("int") - 1
            )
        ),
    )
    midpoint = (
        F.col("epoch") * F.col("source_size")
        + F.col("running_size")
        - F.col("size") / 2
    )
    block = F.least(
        F.floor(midpoint / F.col("target") * F.col("quota")), F.col("quota") - 1
    )
    return doc_epochs.filter(midpoint < F.col("target")).select(
        "doc_id", "epoch", "source_no", block.alias("block")
    )
