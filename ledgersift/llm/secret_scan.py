"""Detect secrets with regex rules and a token randomness score. A single projection with no shuffle or Python UDFs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.llm.frames import select_docs_with_id
from ledgersift.llm.markov import RandomnessModel

RANDOM_KIND = "random"
TOKEN_PATTERN = r"[A-Za-z0-9+/_-]{16,}"


@dataclass(frozen=True)
class SecretRule:
    """A rule that flags the leftmost non-overlapping matches of ``pattern`` whose ``group`` passes ``accepts``."""

    kind: str
    pattern: str
    group: int = 0
    accepts: Callable[[Column], Column] = F.isnotnull


# Credential assignments, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        accepts=lambda value: F.length(value) >= 12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)


def scan_secrets(
    docs: DataFrame, model: RandomnessModel, min_log_ratio: float = 10.0
) -> DataFrame:
    """Return the ``secrets`` in each row as spans with a ``kind``, ``start`` and exclusive ``end`` in code points.

    Spans from ``BASE_RULES`` cover the full match. A token of 16 or more characters is also reported, as ``random``,
    if its log-likelihood ratio is at least ``min_log_ratio``. Spans of different kinds may overlap, and are sorted
    by start and then by rule order, with ``random`` last.

    Null or empty text has no secrets. Duplicate rows get identical results, rows with a null id are dropped, and
    empty input returns no rows.
    """

    def is_random(token: Column) -> Column:
        return model.log_likelihood_ratio(docs.sparkSession, token) >= min_log_ratio

    rules = [*BASE_RULES, SecretRule(RANDOM_KIND, TOKEN_PATTERN, accepts=is_random)]
    texts = select_docs_with_id(docs).fillna("", "text")
    matched = texts.withColumns(
        {
            rule.kind: F.regexp_extract_all("text", F.lit(rule.pattern), 0)
            for rule in rules
        }
    )
    sorted_spans = F.sort_array(
        F.concat(*(_spans(rule, rank) for rank, rule in enumerate(rules)))
    )
    return matched.select(
        "doc_id",
        F.transform(sorted_spans, lambda span: span.dropFields("rank")).alias(
            "secrets"
        ),
    )


def summarize_secrets(scanned: DataFrame) -> DataFrame:
    """Return each row's counts per kind, a SHA-256 of its base-rule ``kind:start:end`` list, and all its ``spans``."""

    def filter_by_kind(predicate: Callable[[Column], Column]) -> Column:
        return F.filter("secrets", lambda span: predicate(span.kind))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_kind(name: str) -> Column:
        return (
            F.size(filter_by_kind(lambda kind: kind == name))
            .cast("long")
            .alias(f"n_{name}")
        )

    return scanned.select(
        "doc_id",
        *(count_kind(rule.kind) for rule in BASE_RULES),
        F.sha2(
            format_spans(filter_by_kind(lambda kind: kind != RANDOM_KIND)), 256
        ).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_kind(RANDOM_KIND),
    )


def _spans(rule: SecretRule, rank: int) -> Column:
    """Build spans from the matches in column ``rule.kind``. Offsets are derived from the gap and match lengths."""
    matches = F.col(rule.kind)
    values = (
        F.regexp_extract_all("text", F.lit(rule.pattern), rule.group)
        if rule.group
        else matches
    )
    gaps = F.slice(F.split("text", rule.pattern), 1, F.size(matches))
    ends = _prefix_sums(
        F.zip_with(gaps, matches, lambda gap, match: F.length(gap) + F.length(match)),
        F.size(matches),
    )
    candidates = F.arrays_zip(
        matches.alias("match"), values.alias("value"), ends.alias("end")
    )

    def to_span(item: Column) -> Column:
        start = item.end - F.length(item.match)
        return F.struct(
            start.alias("start"),
            F.lit(rank).alias("rank"),
            item.end.alias("end"),
            F.lit(rule.kind).alias("kind"),
        )

    accepted = F.transform(
        F.filter(candidates, lambda item: rule.accepts(item.value)), to_span
    )
    return F.when(F.size(matches) > 0, accepted).otherwise(F.array())


def _prefix_sums(values: Column, count: Column) -> Column:
    """Compute prefix sums of a non-empty array with a Hillis-Steele scan. Appending one by one would be quadratic."""

    def add_stride(sums: Column, step: Column) -> Column:
        stride = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            sums,
            lambda total, index: total
            + F.coalesce(F.get(sums, index - stride), F.lit(0)),
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(count).cast("int")), values, add_stride
    )
