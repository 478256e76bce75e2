"""Tag toxic spans and score documents with a linear-chain conditional random field (CRF).

One false positive among thousands of tokens flags the whole document, so the model must see the rare non-toxic words
that resemble toxic ones. Training therefore uses hard example mining: in each sweep, Spark tags all examples with
the current model and samples the passages it gets wrong, and the model is refitted on everything sampled so far.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.arrays import Batches, logistic
from ledgersift.llm.crf import MAX_LOG_ODDS, CRFModel, TokenFeatures, fit_crf, minimize
from ledgersift.llm.frames import select_docs_with_id, join_by_id, settle
from ledgersift.llm.ragged import (
    HashPowers,
    lengths_to_offsets,
    mix64,
    parent_indices,
    concat_ranges,
    to_lists,
)
from ledgersift.llm.texts import CodePointTable, TextBatch, map_texts, read_texts
from ledgersift.llm.weak_labels import label_cue_spans
from ledgersift.runtime import summary_task_count, working_tables

PASSAGE_TOKENS, PASSAGE_CHARACTERS = 8, 1000
# The untrained model assumes that about one token in a thousand is toxic.
UNTRAINED_LOG_ODDS = -7.0
# Hold out one in this many non-toxic texts from CRF training to estimate the false positive rate on unseen text.
HOLDOUT_MODULUS = 4
# Calibration prior (intercept, slope): a document with a single token at probability 0.5 scores 0.5.
PRIOR_AGGREGATION = np.array([-6.0, 12.0])
SPAN_CUTOFF = 0.5

TAGGING_SCHEMA = (
    "evidence double, spans array<struct<start: long, end: long, chance: double>>"
)


@dataclass(frozen=True)
class ToxicityTagger:
    """A fitted CRF, whose size is bounded by the training sample, and the coefficients that calibrate its scores.

    A document's ``evidence`` is the L2 norm of its token marginals: it grows with each likely toxic token but is
    insensitive to the small marginals of a long non-toxic text. ``aggregation`` holds the intercept and slope that
    map evidence to document log-odds.
    """

    field: CRFModel
    aggregation: np.ndarray

    def tag(self, docs: DataFrame, span_cutoff: float = SPAN_CUTOFF) -> DataFrame:
        """Return the document-level ``score``, ``evidence`` and toxic ``spans`` of each row.

        A span is a run of tokens with marginals of at least ``span_cutoff``. It has a ``start`` and exclusive
        ``end`` in code points, and its maximum marginal as ``chance``.

        Text that is null or has no words scores 0. Duplicate rows get identical results, rows with a null id are
        dropped, and empty input returns no rows.
        """
        (intercept, slope), evidence = self.aggregation.tolist(), F.col("evidence")
        score = F.when(
            evidence > 0, 1 / (1 + F.exp(-intercept - slope * evidence))
        ).otherwise(0.0)
        tagged = _tag_documents(select_docs_with_id(docs), self.field, span_cutoff)
        return tagged.select("doc_id", score.alias("score"), evidence, "spans")

    def drop_toxic(self, docs: DataFrame, cutoff: float = 0.3) -> DataFrame:
        """Filter out documents that score at least ``cutoff``, preserving all columns of ``docs``."""
        return join_by_id(
            docs,
            settle(self.tag(docs).where(F.col("score") >= cutoff).select("doc_id")),
            "left_anti",
        )


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, **fit_kwargs: float
) -> ToxicityTagger:
    """Fit a tagger from document-level ``labels`` (``doc_id``, ``label``), passing ``fit_kwargs`` to ``fit_tagger``.

    Null labels are ignored. If no features distinguish the toxic documents, the tagger flags nothing.
    """
    with working_tables():
        return fit_tagger(label_cue_spans(docs, labels), **fit_kwargs)


def fit_tagger(
    examples: DataFrame, passages: int = 4096, sweeps: int = 3, penalty: float = 0.1
) -> ToxicityTagger:
    """Fit a tagger on ``text`` and toxic ``spans``, each with a ``start`` and exclusive ``end`` in code points.

    Runs ``sweeps`` passes over the examples, each adding at most ``passages`` eight-token passages to the CRF's
    training sample. Annotations may be incomplete, so a text with spans contributes only passages that overlap one.
    Document scores are then calibrated on the texts with spans and the held-out non-toxic texts.
    """
    is_toxic = F.coalesce(F.array_size("spans") > 0, F.lit(False))
    is_holdout = ~is_toxic & (F.xxhash64("text") % HOLDOUT_MODULUS == 0)
    train_df = (
        examples.where(~is_holdout)
        .select("text", "spans")
        .coalesce(summary_task_count(examples.sparkSession))
    )
    crf, sample, code_table = _constant_crf(UNTRAINED_LOG_ODDS), set(), CodePointTable()
    for sweep in range(sweeps):
        sample.update(
            (text, tuple(tags))
            for text, tags in _sample_hard_passages(
                train_df, crf, passages, sweep
            ).collect()
        )
        if not any(any(tags) for _, tags in sample):
            return ToxicityTagger(_constant_crf(-MAX_LOG_ODDS), PRIOR_AGGREGATION)
        texts, tags = zip(*sorted(sample))
        crf = fit_crf(
            TokenFeatures(TextBatch(list(texts), code_table, HashPowers())),
            np.concatenate(tags),
            penalty,
        )

    calibration_df = examples.where(is_toxic | is_holdout).select(
        is_toxic.alias("label"), "text"
    )
    return ToxicityTagger(
        crf, _fit_aggregation(_tag_documents(calibration_df, crf, SPAN_CUTOFF), penalty)
    )


def _tag_documents(df: DataFrame, crf: CRFModel, span_cutoff: float) -> DataFrame:
    """Tag each row with the CRF, replacing ``text`` with the ``TAGGING_SCHEMA`` columns."""
    crf_broadcast = df.sparkSession.sparkContext.broadcast((crf.features, crf.weights))
    passthrough_schema = df.drop("text").schema

    def tag(batches: Batches) -> Batches:
        for batch, texts in read_texts(batches):
            tokens = TokenFeatures(texts)
            results = _summarize_marginals(
                CRFModel(*crf_broadcast.value).marginals(tokens),
                tokens,
                texts,
                span_cutoff,
            )
            yield pa.record_batch(
                {name: batch[name] for name in passthrough_schema.names} | results
            )

    return map_texts(df, tag, f"{passthrough_schema.toDDL()}, {TAGGING_SCHEMA}")


def _constant_crf(log_odds: float) -> CRFModel:
    return CRFModel(pd.Index([], np.uint64), np.array([0.0, log_odds]))


def _fit_aggregation(tagged: DataFrame, penalty: float) -> np.ndarray:
    """Fit a logistic regression on a log-binned evidence histogram, whose size does not grow with the row count."""
    bins = tagged.groupBy("label", F.expm1(F.round(F.log1p("evidence"), 2))).count()
    labels, evidence, counts = np.array(sorted(bins.collect()), float).T
    design = np.column_stack([np.ones(len(labels)), evidence])
    weights = counts * np.where(labels, 1, HOLDOUT_MODULUS)

    def loss_and_gradient(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = design @ coefficients
        delta = coefficients - PRIOR_AGGREGATION
        loss = (
            weights @ (np.logaddexp(0, log_odds) - labels * log_odds)
            + penalty / 2 * delta @ delta
        )
        return loss, weights * (logistic(log_odds) - labels) @ design + penalty * delta

    return minimize(loss_and_gradient, PRIOR_AGGREGATION)


def _sample_hard_passages(
    examples: DataFrame, crf: CRFModel, n_buckets: int, seed: int
) -> DataFrame:
    """Sample at most ``n_buckets`` distinct passages with their tags, weighted by the CRF's error on each.

    Uses weighted reservoir sampling: a passage's hash determines its bucket and an exponentially distributed key,
    which is divided by its error. Each bucket keeps the passage with the smallest key.
    """
    crf_broadcast = examples.sparkSession.sparkContext.broadcast(
        (crf.features, crf.weights)
    )

    def sample_partition(batches: Batches) -> Batches:
        min_keys = np.full(n_buckets, np.inf)
        reservoir = {}
        for batch, texts in read_texts(batches):
            tokens = TokenFeatures(texts)
            tags = _spans_to_tags(batch["spans"], tokens, texts)
            starts, ends = _passage_bounds(tokens, tags)
            cum_errors = np.append(
                0,
                np.cumsum(
                    np.abs(CRFModel(*crf_broadcast.value).marginals(tokens) - tags)
                ),
            )
            hashes = mix64(
                texts.hasher(texts.codes)(tokens.starts[starts], tokens.ends[ends - 1])
                + seed
            )
            keys = -np.log((mix64(hashes) + 0.5) / 2.0**64) / (
                cum_errors[ends] - cum_errors[starts] + 1e-12
            )
            for passage in np.flatnonzero(keys < min_keys[hashes % n_buckets]):
                bucket = int(hashes[passage] % n_buckets)
                start = starts[passage]
                end = ends[passage]
                if keys[passage] < min_keys[bucket]:
                    min_keys[bucket] = keys[passage]
                    text = (
                        texts.codes[tokens.starts[start] : tokens.ends[end - 1]]
                        .tobytes()
                        .decode("utf-32-le")
                    )
                    reservoir[bucket] = (
                        bucket,
                        min_keys[bucket],
                        text,
                        tags[start:end].tolist(),
                    )
        if reservoir:
            yield pa.record_batch(
                [*zip(*reservoir.values())], ["lane", "wait", "text", "tags"]
            )

    candidates = map_texts(
        examples,
        sample_partition,
        "lane long, wait double, text string, tags array<boolean>",
    )
    min_key_passage = F.min(F.struct("wait", "text", "tags")).alias("winner")
    return (
        candidates.groupBy("lane")
        .agg(min_key_passage)
        .select("winner.text", "winner.tags")
    )


def _spans_to_tags(
    spans: pa.ListArray, tokens: TokenFeatures, texts: TextBatch
) -> np.ndarray:
    """Return a mask of the tokens that overlap a span in their text."""
    text_idx = parent_indices(
        lengths_to_offsets(spans.value_lengths().fill_null(0).to_numpy())
    )
    text_starts = texts.bounds[text_idx]
    lengths = np.diff(texts.bounds)[text_idx]
    starts, ends = (
        text_starts + spans.flatten().field(name).to_numpy().clip(0, lengths)
        for name in ("start", "end")
    )
    first_idx = np.searchsorted(tokens.ends, starts, side="right")
    tags = np.zeros(len(tokens), bool)
    tags[
        concat_ranges(
            first_idx, np.maximum(np.searchsorted(tokens.starts, ends) - first_idx, 0)
        )
    ] = True
    return tags


def _passage_bounds(
    tokens: TokenFeatures, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end token index of each passage eligible for sampling."""
    counts = -(-np.diff(tokens.bounds) // PASSAGE_TOKENS)
    text_starts = np.repeat(tokens.bounds[:-1], counts)
    text_ends = np.repeat(tokens.bounds[1:], counts)
    starts = text_starts + PASSAGE_TOKENS * concat_ranges(np.zeros_like(counts), counts)
    ends = np.minimum(starts + PASSAGE_TOKENS, text_ends)
    cum_tags = lengths_to_offsets(tags)
    has_reliable_tags = (cum_tags[ends] > cum_tags[starts]) | (
        cum_tags[text_ends] == cum_tags[text_starts]
    )
    is_eligible = has_reliable_tags & (
        tokens.ends[ends - 1] - tokens.starts[starts] <= PASSAGE_CHARACTERS
    )
    return starts[is_eligible], ends[is_eligible]


def _summarize_marginals(
    marginals: np.ndarray, tokens: TokenFeatures, texts: TextBatch, cutoff: float
) -> dict:
    """Compute each text's evidence and toxic spans from its token marginals."""
    is_toxic = marginals >= cutoff
    text_idx = parent_indices(tokens.bounds)
    extends_span = is_toxic & np.roll(is_toxic, 1) & tokens.continues
    first_idx = np.flatnonzero(is_toxic & ~extends_span)
    last_idx = np.flatnonzero(is_toxic & ~np.roll(extends_span, -1))
    text_starts = texts.bounds[text_idx[first_idx]]
    columns = [
        tokens.starts[first_idx] - text_starts,
        tokens.ends[last_idx] - text_starts,
        np.maximum.reduceat(marginals, first_idx),
    ]
    spans = pa.StructArray.from_arrays(columns, ["start", "end", "chance"])
    return {
        "evidence": np.sqrt(np.bincount(text_idx, marginals**2, len(texts))),
        "spans": to_lists(spans, np.searchsorted(first_idx, tokens.bounds)),
    }
