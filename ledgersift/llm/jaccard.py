"""Exact near-duplicate clustering using a size-aware heavy-light set similarity join (Deng, Tao and Li, 2018).

Similar sets must share two shingles in their *prefixes* (their rarest shingles). This overlap join is split by size.

- A *light* set has a short prefix and enumerates its two-shingle subsets. Light sets are joined on these subsets.
- A *heavy* set probes the inverted lists of its prefix shingles. Any set found twice is a candidate.

The heavy-light boundary is chosen to minimise the estimated cost. Candidate pairs are verified on all their shingles.

A large cluster of near duplicates can dominate entire lists and has too many pairs to enumerate. Initially only one
leader probes each list, which connects such a cluster in linear time. Then every set outside a list's largest
component probes that list for matches in other components. No edge that could merge two components is missed.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.llm.components import connected_components
from ledgersift.llm.frames import (
    select_docs_with_id,
    join_by_id,
    join_aggregate,
    settle,
)
from ledgersift.llm.shingles import build_shingle_sets
from ledgersift.runtime import materialize_and_cleanup, create_small_df

# Approximate cost of shuffling one index entry, relative to scanning one.
ENTRY_COST = 8
# Candidate boundaries are evaluated on a log-scale grid with this many points per doubling of the prefix length.
BOUNDARIES_PER_DOUBLING = 8


def near_duplicate_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, boundary: int | None = None
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in its connected component.

    Two documents are connected when the Jaccard similarity of their ``width``-word shingle sets is at least
    ``threshold``, checked with integer arithmetic. Shingles are compared by 64-bit hash. ``boundary`` overrides the
    maximum prefix length of a light set; it affects performance but never the result.

    A text shorter than ``width`` words is a single shingle. Null or blank texts have no shingles and never match.
    Each id is assumed to identify one text, so duplicate rows produce one output row. Rows with a null id are
    dropped, and empty input produces an empty result.
    """
    min_similarity = Fraction(str(threshold))
    if width < 1 or not Fraction(1, 2) < min_similarity <= 1:
        raise ValueError(
            "width must be positive, and threshold above 0.5 and at most 1"
        )

    def compute_groups() -> DataFrame:
        shingles = build_shingle_sets(select_docs_with_id(docs), width, min_similarity)
        duplicates = settle(_find_duplicate_sets(shingles.sets))
        prefixes = settle(
            _build_prefixes(shingles.sets, min_similarity).join(
                duplicates, "id", "left_anti"
            )
        )
        entries = settle(
            _build_index_entries(
                prefixes,
                choose_prefix_boundary(prefixes) if boundary is None else boundary,
            )
        )
        roots = _find_components(entries, shingles.sets, min_similarity)
        duplicate_roots = duplicates.join(
            roots.toDF("original", "root"), "original", "left"
        )
        roots = roots.union(
            duplicate_roots.select("id", F.coalesce("root", "original"))
        )
        sizes = shingles.sizes.groupBy("doc_id").agg(
            F.max("n_shingles").alias("n_shingles")
        )
        return sizes.join(roots.toDF("doc_id", "root"), "doc_id", "left").select(
            "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")
        )

    return materialize_and_cleanup(compute_groups)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each near-duplicate group, preserving all columns.

    Rows with no words or a null id are always kept. Rows that share an id are kept or dropped together.
    """
    groups = near_duplicate_groups(docs, width, threshold)
    return join_by_id(
        docs, groups.filter("component_id != doc_id").select("doc_id"), "left_anti"
    )


def choose_prefix_boundary(prefixes: DataFrame) -> int:
    """Return the prefix length up to which enumerating subsets is cheaper overall than probing inverted lists.

    A light set's cost depends on its subset count; a heavy set's on its entry count and the lengths of their lists.
    Near duplicates connect through their leader and never probe each other, so list length is estimated as the
    number of distinct min-hashes (``family``).
    """
    entries = prefixes.select(
        "family", F.size("prefix").alias("length"), F.explode("prefix").alias("key")
    )
    key_stats = entries.groupBy("key").agg(F.count_distinct("family").alias("families"))
    saving = ENTRY_COST + F.col("families") - ENTRY_COST * (F.col("length") - 1) / 2
    buckets = join_aggregate(entries, key_stats, "key").groupBy(
        F.ceil(F.log2("length") * BOUNDARIES_PER_DOUBLING)
    )
    bucket_savings = sorted(
        (length, total)
        for _, length, total in buckets.agg(F.max("length"), F.sum(saving)).collect()
    )
    lengths, savings = zip((0, 0.0), *bucket_savings)
    return lengths[np.argmax(np.cumsum(savings))]


def _find_duplicate_sets(sets: DataFrame) -> DataFrame:
    """Map each duplicate set's ``id`` to its ``original``, the smallest id with an identical set."""
    digest = F.struct(
        "size", F.xxhash64("shared"), F.xxhash64(F.lit(0), "shared")
    ).alias("digest")
    fully_shared = sets.filter("size = size(shared)").select("id", digest)
    originals = fully_shared.groupBy("digest").agg(F.min("id").alias("original"))
    return (
        join_aggregate(fully_shared, originals, "digest")
        .filter("id != original")
        .select("id", "original")
    )


def _build_prefixes(sets: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Select enough of each set's rarest shingles that any similar set must contain two of them."""
    min_overlap = f"(size * {min_similarity.numerator} + {min_similarity.denominator - 1}) DIV {min_similarity.denominator}"
    return sets.filter("size(shared) > 1").selectExpr(
        "id",
        "size",
        "size(shared) AS n_shared",
        "array_min(shared) AS family",
        f"slice(shared, 1, int(size(shared) - {min_overlap} + 2)) AS prefix",
    )


def _build_index_entries(prefixes: DataFrame, boundary: int) -> DataFrame:
    """Build the inverted index entries for single shingles and two-shingle subsets.

    ``hits`` is the number of shingles that ``key`` represents. ``reach`` is an upper bound on the overlap with a
    set whose first or second common shingle is the key's last shingle.
    """
    exploded = prefixes.select(
        "*", (F.size("prefix") > boundary).alias("heavy"), F.posexplode("prefix")
    )
    max_overlap = F.least(F.col("n_shared") - F.col("pos") + 1, "n_shared").alias(
        "reach"
    )
    singletons = exploded.select(
        F.col("col").alias("key"),
        "id",
        "size",
        max_overlap,
        "heavy",
        F.lit(1).alias("hits"),
    )
    subsets = (
        exploded.filter("NOT heavy")
        .withColumn("earlier", F.explode(F.slice("prefix", 1, F.col("pos"))))
        .select(
            F.xxhash64("earlier", "col"), "id", "size", max_overlap, "heavy", F.lit(2)
        )
    )
    heavy_entries = singletons.filter("heavy")
    light_entries = join_aggregate(
        singletons.filter("NOT heavy"),
        heavy_entries.select("key").distinct(),
        "key",
        "left_semi",
    )
    return heavy_entries.union(light_entries).union(subsets)


def _find_components(
    entries: DataFrame, sets: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Find connected components, probing with leaders only until they find no new edges or a full scan is cheap."""
    index = probes = entries.withColumn("root", F.col("id"))
    roots = create_small_df(entries.sparkSession, [], "id long, root long")
    scan_budget = ENTRY_COST * entries.count()
    exhaustive = False
    while True:
        pairs = _find_candidate_pairs(
            probes if exhaustive else settle(_select_leaders(probes)),
            index,
            min_similarity,
        )
        edges = settle(_verify_pairs(pairs, sets, min_similarity))
        stalled = edges.count() == 0
        if not stalled:
            roots = connected_components(roots.union(edges))
        if exhaustive:
            return roots
        index = settle(
            _filter_cross_component_entries(
                index.select(entries.columns), roots, min_similarity
            )
        )
        probes = index.filter("root != main_root")
        scan_cost = probes.agg(F.sum(F.col("list_length").cast("double"))).first()[0]
        if not scan_cost:
            return roots
        exhaustive = stalled or scan_cost <= scan_budget


def _select_leaders(probes: DataFrame) -> DataFrame:
    """Select one entry per inverted list, preferring heavy sets and then the highest possible overlap ratio."""
    sort_key = F.struct(
        "heavy",
        (F.col("reach") / F.col("size")).alias("share"),
        "id",
        "size",
        "reach",
        "hits",
        "root",
    )
    return (
        probes.groupBy("key")
        .agg(F.max(sort_key).alias("leader"))
        .select("key", "leader.*")
    )


def _filter_cross_component_entries(
    entries: DataFrame, roots: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Keep entries that could still connect two components, adding their ``root`` and their list's ``main_root``."""
    with_roots = entries.join(roots, "id", "left").withColumn(
        "root", F.coalesce("root", "id")
    )
    key_stats = (
        with_roots.groupBy("key", "root")
        .agg(F.count("*").alias("members"), F.min("size").alias("smallest"))
        .groupBy("key")
        .agg(
            F.count("*").alias("roots"),
            F.max(F.struct("members", "root"))["root"].alias("main_root"),
            F.sum("members").alias("list_length"),
            F.min("smallest").alias("smallest"),
        )
    )
    can_match = _meets_threshold(
        F.col("reach"), F.col("size"), F.col("smallest"), min_similarity
    )
    return (
        join_aggregate(with_roots, key_stats.filter("roots > 1"), "key")
        .filter(can_match)
        .drop("roots", "smallest")
    )


def _find_candidate_pairs(
    probes: DataFrame, index: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Find pairs of sets in different components that share a subset, or two shingles if either set is heavy.

    Either set can be the probe side for each of their two shared keys, so pairs are aggregated as unordered.
    """
    columns = ("id", "size", "reach", "heavy", "root")
    other_entries = index.select(
        "key", *(F.col(name).alias(f"other_{name}") for name in columns)
    )
    return (
        probes.join(other_entries, "key")
        .filter("root != other_root AND (hits = 2 OR heavy OR other_heavy)")
        .filter(
            _meets_threshold(
                F.least("reach", "other_reach"),
                F.col("size"),
                F.col("other_size"),
                min_similarity,
            )
        )
        .select(
            F.greatest("id", "other_id").alias("id"),
            F.least("id", "other_id").alias("other_id"),
            "key",
            "hits",
        )
        .groupBy("id", "other_id")
        .agg(((F.max("hits") == 2) | (F.min("key") < F.max("key"))).alias("met"))
        .filter("met")
        .drop("met")
    )


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Keep pairs whose exact similarity meets the threshold. Only ``shared`` shingles can be in an intersection."""
    joined = pairs.join(sets, "id").join(
        sets.toDF("other_id", "other_size", "other_shared"), "other_id"
    )
    overlap = F.size(F.array_intersect("shared", "other_shared"))
    return joined.filter(
        _meets_threshold(overlap, F.col("size"), F.col("other_size"), min_similarity)
    ).select("id", "other_id")


def _meets_threshold(
    overlap: Column, size: Column, other_size: Column, min_similarity: Fraction
) -> Column:
    """Check whether sets with the given sizes and overlap meet the Jaccard similarity threshold."""
    return (
        overlap.cast("long") * min_similarity.denominator
        >= (size + other_size - overlap) * min_similarity.numerator
    )
