"""Detect benchmark items in a corpus, including copies with different numbers, names and units.

Items and documents are canonicalised, and their sliding windows are joined by hash. Windows that match at the same
offset form an *alignment*, which maps the item's slot values to the document's. It is *consistent* if equal
values stay equal and distinct names stay distinct, meaning the document asks the same question with different
parameters. Windows of the literal words are also joined, to catch copies with different capitalisation.

A size-bounded Bloom filter drops nearly all corpus windows inside each task, before the join.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.arrays import Batches, to_arrays
from ledgersift.llm.bloom import SlicedBloomFilter, build_filter
from ledgersift.llm.frames import select_docs_with_id, join_by_id, settle
from ledgersift.llm.templates import FIXED, NAME, NUMBER, Template, read_templates
from ledgersift.llm.texts import map_texts
from ledgersift.runtime import materialize_and_cleanup, lookup_join

MIN_ITEM_WORDS = 4
SLOTS_PER_WINDOW = 256
# A single alignment covering this fraction of an item counts as a leak, however short the item is.
FULL_MATCH_COVERAGE = 0.8
# Minimum combined coverage when insertions and deletions split a match into several alignments.
SCATTERED_MATCH_COVERAGE = 0.5


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    width: int = 8,
    min_words: int = 13,
    tolerance: float = 0.25,
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) leaked in it.

    A leak covers at least ``min_words`` of the item's words, or nearly all of them, with consistent alignments of
    ``width``-word windows. An alignment may have up to ``tolerance`` conflicts per slot value. Each row has the
    item's ``coverage``, the ``start`` and exclusive ``end`` of the longest alignment, and whether that alignment
    is ``reparameterised``.

    Null or blank texts and items shorter than four words never match. Each id is assumed to identify one text, so
    duplicate rows count once. Documents with a null id are dropped. If either input is empty, so is the result.
    """
    if width < MIN_ITEM_WORDS:
        raise ValueError(f"width must be at least {MIN_ITEM_WORDS}")

    def compute_leaks() -> DataFrame:
        item_windows = settle(_item_windows(items, width))
        count, widths = item_windows.agg(
            F.count("*"), F.collect_set(F.size("kinds"))
        ).first()
        bloom_filter = build_filter(
            item_windows.withColumn("member", F.lit(0)), 1, SLOTS_PER_WINDOW * count
        )
        matches = lookup_join(
            _document_windows(docs, sorted(widths), bloom_filter),
            item_windows,
            "key",
            "inner",
        )
        return _select_leaks(_consistent_alignments(matches, tolerance), min_words)

    return materialize_and_cleanup(compute_leaks)


def flag_contamination(
    docs: DataFrame, items: DataFrame, **options: float
) -> DataFrame:
    """Return each document's ``contaminated`` flag, ``n_items`` and highest-coverage match from ``find_leaks``."""
    sort_key = F.struct(-F.col("coverage"), "reparameterised", "item_id", "start")
    best = F.min_by(
        F.struct("item_id", "coverage", "reparameterised", "start", "end"), sort_key
    ).alias("best")
    leaks = (
        find_leaks(docs, items, **options)
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_items"), best)
    )
    flagged = (
        select_docs_with_id(docs)
        .select("doc_id")
        .distinct()
        .join(leaks, "doc_id", "left")
        .fillna(0, "n_items")
    )
    return flagged.select(
        "doc_id", (F.col("n_items") > 0).alias("contaminated"), "n_items", "best.*"
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, **options: float) -> DataFrame:
    """Drop the rows of ``docs`` in which ``find_leaks`` detects a benchmark item, preserving all columns."""
    return join_by_id(
        docs, find_leaks(docs, items, **options).select("doc_id"), "left_anti"
    )


def _window_columns(
    template: Template, window_starts: np.ndarray, keys: np.ndarray, width: int
) -> dict:
    return {
        "key": keys.view(np.int64),
        "place": window_starts - template.bounds[template.owners[window_starts]],
        "words": to_arrays(
            template.words.view(np.int64)[window_starts[:, None] + np.arange(width)]
        ),
    }


def _item_windows(items: DataFrame, width: int) -> DataFrame:
    """Extract item windows. A short item is a single window; a canonical window must be at least half fixed words."""

    def extract_windows(batches: Batches) -> Batches:
        for batch, template in read_templates(batches):
            lengths = np.diff(template.bounds)
            widths = np.minimum(lengths, width)
            for item_width in np.unique(widths[widths >= MIN_ITEM_WORDS]).tolist():
                for literal in (False, True):
                    starts, keys = template.windows(item_width, literal)
                    row_indices = template.owners[starts]
                    kinds = template.kinds[starts[:, None] + np.arange(item_width)]
                    columns = {
                        **_window_columns(template, starts, keys, item_width),
                        "kinds": to_arrays(kinds.view(np.int8)),
                        "literal": np.full(len(keys), literal),
                        "item_id": batch["item_id"].take(row_indices),
                        "digest": batch["digest"].take(row_indices),
                        "length": lengths[row_indices],
                    }
                    is_selective = literal | (2 * (kinds == FIXED).sum(1) >= item_width)
                    yield pa.record_batch(columns).filter(
                        is_selective & (widths[row_indices] == item_width)
                    )

    schema = """
        key long, place long, words array<long>, kinds array<byte>, literal boolean,
        item_id long, digest long, length long"""
    hashed_items = items.select(
        F.col("item_id").cast("long"), F.xxhash64("text").alias("digest"), "text"
    )
    return (
        map_texts(hashed_items, extract_windows, schema)
        .withColumnsRenamed({"place": "item_place", "words": "item_words"})
        .distinct()
    )


def _document_windows(
    docs: DataFrame, widths: Sequence[int], bloom_filter: SlicedBloomFilter
) -> DataFrame:
    """Extract the document windows that pass the Bloom filter."""
    broadcast_planes = docs.sparkSession.sparkContext.broadcast(bloom_filter.planes)

    def extract_windows(batches: Batches) -> Batches:
        for batch, template in read_templates(batches):
            for width in widths:
                for literal in (False, True):
                    window_starts, keys = template.windows(width, literal)
                    hit_indices = np.flatnonzero(
                        SlicedBloomFilter(broadcast_planes.value, 1).masks(keys)[0]
                    )
                    window_starts = window_starts[hit_indices]
                    columns = {
                        **_window_columns(
                            template, window_starts, keys[hit_indices], width
                        ),
                        "doc_id": batch["doc_id"].take(template.owners[window_starts]),
                        "start": template.starts[window_starts],
                        "end": template.ends[window_starts + width - 1],
                    }
                    yield pa.record_batch(columns)

    schema = (
        "key long, place long, words array<long>, doc_id long, start long, end long"
    )
    return map_texts(select_docs_with_id(docs), extract_windows, schema)


def _consistent_alignments(matches: DataFrame, tolerance: float) -> DataFrame:
    """Return consistent alignments and the item positions (``places``) they cover. Item length bounds each set."""

    def count_distinct_slots(values: Column) -> Column:
        return F.size(F.collect_set(F.when(F.col("kind") >= NUMBER, values)))

    word_pairs = matches.select(
        "*", F.posexplode("kinds").alias("step", "kind")
    ).selectExpr(
        "doc_id",
        "item_id",
        "digest",
        "length",
        "literal",
        "start",
        "end",
        "kind",
        "place - item_place AS shift",
        "item_place + step AS item_place",
        "item_words[step] AS was",
        "words[step] AS now",
    )
    mapping_hash = F.xxhash64("was", "now")
    alignments = word_pairs.groupBy(
        "doc_id", "item_id", "digest", "length", "literal", "shift"
    ).agg(
        F.sort_array(F.collect_set("item_place")).alias("places"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.max(F.col("was") != F.col("now")).alias("reparameterised"),
        count_distinct_slots(mapping_hash).alias("mappings"),
        count_distinct_slots(F.col("was")).alias("sources"),
        count_distinct_slots(
            F.when(F.col("kind") == NAME, F.col("now")).otherwise(mapping_hash)
        ).alias("targets"),
    )
    return alignments.filter(
        2 * F.col("mappings") - F.col("sources") - F.col("targets")
        <= tolerance * F.col("sources")
    )


def _select_leaks(alignments: DataFrame, min_words: int) -> DataFrame:
    sort_key = F.struct(
        (-F.size("places")).alias("shortness"), "reparameterised", "start", "end"
    )
    leaks = alignments.groupBy("doc_id", "item_id", "digest", "length").agg(
        F.min(sort_key).alias("best"),
        F.size(F.array_distinct(F.flatten(F.collect_set("places")))).alias("covered"),
    )
    is_single_match = -F.col("best.shortness") >= F.least(
        F.lit(min_words), FULL_MATCH_COVERAGE * F.col("length")
    )
    is_scattered_match = F.col("covered") >= F.greatest(
        F.lit(min_words), SCATTERED_MATCH_COVERAGE * F.col("length")
    )
    return leaks.filter(is_single_match | is_scattered_match).selectExpr(
        "doc_id",
        "item_id",
        "covered / length AS coverage",
        "best.reparameterised",
        "best.start",
        "best.end",
    )
