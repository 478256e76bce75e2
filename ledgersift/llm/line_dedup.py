"""Deduplicate lines within one edit of an earlier line, using a deletion-neighbourhood join and no Python UDFs.

A line of ``n`` characters is placed in two *frames*: one of ``n`` positions, and one of ``n + 1`` with a single gap.
Two lines are within one edit if and only if deleting the same position of a common frame produces the same variant.
All lines sharing a variant are therefore near duplicates, so only the earliest is needed rather than every pair.

Generating a variant for every position of every line would be many times the size of the corpus. Instead, whole
blocks are deleted first: lines that differ outside a block cannot share a variant inside it. Blocks with a shared
variant are split recursively down to single positions. This only prunes variants that cannot have a match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.llm.frames import select_docs_with_id, join_by_id, settle
from ledgersift.runtime import materialize_and_cleanup

BLOCKS_PER_SPLIT = 12


def dedup_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove duplicate lines from ``text`` and report ``n_lines``, ``exact_repeats`` and ``near_repeats`` per row.

    Lines are split on line feeds and ordered by ``doc_id``, then line number. A line is removed if any earlier
    line, even a removed one, is within ``max_edits`` (0 or 1) character insertions, deletions or substitutions.
    Exact duplicates are detected using 128 bits of hash.

    Blank lines are always kept. A null text stays null and has no lines. Each id is assumed to identify one text, so
    duplicate rows get the same output. Rows with a null id are dropped, and empty input produces an empty result.
    """
    docs = select_docs_with_id(docs)
    duplicates = find_duplicate_lines(docs, max_edits).groupBy("doc_id")
    removals = settle(
        duplicates.agg(
            F.collect_list("line_no").alias("removed"),
            F.count_if("exact").alias("exact"),
        )
    )
    split_docs = join_by_id(docs, removals, "left").withColumn(
        "lines", F.split("text", "\n")
    )
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed"
    )
    deduped_text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.get("lines", line_no)), "\n"
    )
    return split_docs.select(
        "doc_id",
        F.when(F.col("removed").isNull(), F.col("text"))
        .otherwise(deduped_text)
        .alias("text"),
        F.array_size("lines").cast("long").alias("n_lines"),
        F.col("exact").alias("exact_repeats"),
        (F.array_size("removed") - F.col("exact")).alias("near_repeats"),
    ).fillna(0)


def find_duplicate_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Return the ``doc_id``, zero-based ``line_no`` and ``exact`` flag of each line that ``dedup_lines`` removes."""
    if max_edits not in (0, 1):
        raise ValueError("max_edits must be 0 or 1")
    docs = select_docs_with_id(docs)

    def compute_duplicates() -> DataFrame:
        length = F.length("line").cast("long")
        half_keys = [
            _variant_key(F.col("line"), frame_width, frame_width, F.lit(half), F.lit(2))
            for frame_width in (length, length + 1)
            for half in (0, 1)
        ]
        lines = docs.select(
            "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
        )
        lines = settle(
            lines.filter(F.col("line").rlike(r"\S"))
            .withColumn("keys", F.array(*half_keys))
            .drop("line")
        )
        earliest = F.min(F.struct("doc_id", "line_no")).alias("at")
        distinct_lines = settle(
            lines.groupBy("keys").agg(earliest).select("at.*", "keys")
        )
        exact_duplicates = (
            lines.join(distinct_lines, ["doc_id", "line_no"], "left_anti")
            .select("doc_id", "line_no")
            .distinct()
        )
        exact_duplicates = exact_duplicates.withColumn("exact", F.lit(True))
        if not max_edits:
            return exact_duplicates
        return exact_duplicates.union(
            _find_near_duplicates(
                settle(_find_candidate_lines(docs, distinct_lines))
            ).withColumn("exact", F.lit(False))
        )

    return materialize_and_cleanup(compute_duplicates)


def _margins(width: Column, block: Column, n_blocks: Column) -> tuple[Column, Column]:
    """Return the number of positions before and after ``block`` when ``width`` is split evenly into ``n_blocks``."""
    return F.floor(width * block / n_blocks).cast("int"), (
        width - F.floor(width * (block + 1) / n_blocks)
    ).cast("int")


def _variant_key(
    segment: Column, context: Column, width: Column, block: Column, n_blocks: Column
) -> Column:
    """Hash a line with one block of ``segment`` deleted. ``context`` identifies everything outside the segment."""
    prefix_len, suffix_len = _margins(width, block, n_blocks)
    return F.xxhash64(
        context, block, F.left(segment, prefix_len), F.right(segment, suffix_len)
    )


def _filter_shared_variants(variants: DataFrame) -> DataFrame:
    """Keep variants shared by multiple lines where at least one ``fills`` the frame. Others match in the smaller frame."""
    key_stats = variants.groupBy("key").agg(
        F.count("*").alias("lines"), F.max("fills").alias("filled")
    )
    shared_keys = settle(key_stats.filter("lines > 1 AND filled").select("key"))
    return variants.join(shared_keys.hint("shuffle_hash"), "key", "left_semi")


def _find_candidate_lines(docs: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Find distinct lines that share a variant with one half deleted. Only their text is shuffled line by line."""
    half_keys = distinct_lines.select(
        "doc_id", "line_no", F.posexplode("keys").alias("slot", "key")
    )
    candidates_by_doc = _filter_shared_variants(
        half_keys.withColumn("fills", F.col("slot") < 2)
    ).groupBy("doc_id")
    candidate_docs = join_by_id(
        docs, settle(candidates_by_doc.agg(F.collect_set("line_no").alias("wanted")))
    )
    split_docs = candidate_docs.select(
        "doc_id", "wanted", F.split("text", "\n").alias("lines")
    )
    valid_line_nos = F.filter("wanted", lambda line_no: line_no < F.size("lines"))
    line_structs = F.transform(
        valid_line_nos,
        lambda line_no: F.struct(
            line_no.alias("line_no"), F.get("lines", line_no).alias("line")
        ),
    )
    return (
        split_docs.select("doc_id", F.inline(line_structs))
        .select(F.struct("doc_id", "line_no").alias("at"), "line")
        .distinct()
    )


def _find_near_duplicates(candidates: DataFrame) -> DataFrame:
    """Find lines that share a single-deletion variant with an earlier line, and verify each match by edit distance."""
    frames = candidates.selectExpr(
        "*", "explode(array(bigint(length(line)), length(line) + 1)) AS width"
    )
    segments = frames.selectExpr(
        "at", "line AS piece", "width AS key", "width", "0 AS before", "0 AS after"
    )
    max_width = (candidates.agg(F.max(F.length("line"))).first()[0] or 0) + 1
    while max_width > 1:
        segments = settle(
            _filter_shared_variants(_split_segments(segments)).drop("fills")
        )
        max_width = -(-max_width // BLOCKS_PER_SPLIT)

    earliest = settle(segments.groupBy("key").agg(F.min("at").alias("earlier_at")))
    pairs = (
        segments.join(earliest, "key")
        .filter("earlier_at < at")
        .groupBy("at", "earlier_at")
    )
    pairs = pairs.agg(F.min(F.struct("before", "after")).alias("margins")).select(
        "at", "earlier_at", "margins.*"
    )
    joined = pairs.join(candidates, "at").join(
        candidates.toDF("earlier_at", "earlier"), "earlier_at"
    )
    # A common prefix and suffix do not affect edit distance, and trimming them keeps it linear for very long lines.
    same_margins = "left(line, before) = left(earlier, before) AND right(line, after) = right(earlier, after)"
    trimmed = (
        _trim_margins(F.col(name), F.col("before"), F.col("after"))
        for name in ("line", "earlier")
    )
    return (
        joined.filter(same_margins)
        .filter(F.levenshtein(*trimmed) <= 1)
        .select("at.*")
        .distinct()
    )


def _split_segments(segments: DataFrame) -> DataFrame:
    """Split each segment into smaller segments, each keyed by the variant produced by deleting it."""
    segment = F.col("piece")
    width = F.col("width")
    block = F.col("block")
    n_blocks = F.least(width, F.lit(BLOCKS_PER_SPLIT))
    prefix_len, suffix_len = _margins(width, block, n_blocks)
    flagged = segments.withColumn("fills", F.length(segment) == width)
    return flagged.withColumn(
        "block", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    ).select(
        "at",
        "fills",
        _trim_margins(segment, prefix_len, suffix_len).alias("piece"),
        _variant_key(segment, F.col("key"), width, block, n_blocks).alias("key"),
        (width - prefix_len - suffix_len).alias("width"),
        (F.col("before") + prefix_len).alias("before"),
        (F.col("after") + suffix_len).alias("after"),
    )


def _trim_margins(text: Column, prefix_len: Column, suffix_len: Column) -> Column:
    return F.substring(text, prefix_len + 1, F.length(text) - prefix_len - suffix_len)
