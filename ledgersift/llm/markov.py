"""Distinguish random strings from identifiers with two character-level Markov models, without Python UDFs."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.functions.draws import seeded_hash
from ledgersift.functions.literals import double_array_literal
from ledgersift.llm.frames import select_docs_with_id

# Characters used in keys and identifiers, by class. State 0 represents the start of a string and any other character.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
ALPHABET = "".join(CHARACTER_CLASSES)
NUM_STATES = len(ALPHABET) + 1
# Interpolation weight of the class-level probabilities, which smooth unseen character bigrams.
CLASS_BLEND_WEIGHT = 0.5

PHRASE_PATTERN = r"\b[A-Za-z]{1,20}(?: [A-Za-z]{1,20}){2}\b"


@dataclass(frozen=True)
class RandomnessModel:
    """Randomness scorer. ``log_ratios[a, b]`` is the log ratio of ``P(b | a)`` in random strings vs. identifiers."""

    log_ratios: np.ndarray

    def log_likelihood_ratio(self, spark: SparkSession, token: Column) -> Column:
        """Return the natural log of the token's likelihood ratio, random string vs. identifier."""
        lookup = double_array_literal(spark, self.log_ratios.ravel())

        def add_transition(acc: Column, state: Column) -> Column:
            return F.struct(
                state.alias("state"),
                (acc.total + F.get(lookup, acc.state * NUM_STATES + state)).alias(
                    "total"
                ),
            )

        initial = F.struct(F.lit(0).alias("state"), F.lit(0.0).alias("total")).cast(
            "struct<state: int, total: double>"
        )
        return F.aggregate(_encode_states(token), initial, add_transition).total


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov models on ``sample`` strings labelled by ``is_random``.

    Rows with nulls are ignored. If either class is missing, all log ratios are 0 and no token scores as random.
    """
    sequences = samples.select(
        "is_random", F.array_prepend(_encode_states(F.col("sample")), 0).alias("states")
    ).dropna()
    bigrams = sequences.selectExpr(
        "is_random", "inline(arrays_zip(states, slice(states, 2, size(states))))"
    ).dropna()
    counts = np.zeros((2, NUM_STATES, NUM_STATES))
    for is_random, state, next_state, count in (
        bigrams.groupBy(bigrams.columns).count().collect()
    ):
        counts[int(is_random), state, next_state] = count
    if not counts.any(axis=(1, 2)).all():
        return RandomnessModel(np.zeros((NUM_STATES, NUM_STATES)))
    return RandomnessModel(
        np.log(
            _transition_probabilities(counts[1]) / _transition_probabilities(counts[0])
        )
    )


def build_training_samples(docs: DataFrame, max_documents: int = 2000) -> DataFrame:
    """Generate synthetic training data for an unlabelled corpus from up to ``max_documents`` sampled by id hash.

    Each distinct three-word phrase yields an identifier in a common naming style and a random string, which is the
    phrase's digest in a common key encoding.
    """
    docs = select_docs_with_id(docs).withColumn(
        "ticket", seeded_hash("doc_id", "secret samples")
    )
    max_hash = (
        docs.select("ticket")
        .orderBy("ticket")
        .limit(max_documents)
        .agg(F.max("ticket"))
        .first()[0]
    )
    sampled = docs.filter(F.col("ticket") <= max_hash)
    phrases = sampled.select(
        F.explode(F.regexp_extract_all("text", F.lit(PHRASE_PATTERN), 0)).alias(
            "phrase"
        )
    ).distinct()

    def choose_by_hash(exprs: list[str], salt: int) -> Column:
        return F.expr(
            f"elt(int(pmod(xxhash64({salt}, phrase), {len(exprs)})) + 1, {', '.join(exprs)})"
        )

    pascal_case = "replace(initcap(phrase), ' ')"
    digest = "left(base64(unhex(sha2(phrase, 384))), 40)"
    identifier_exprs = [
        pascal_case,
        f"lower(left(phrase, 1)) || substr({pascal_case}, 2)",
        f"{pascal_case} || pmod(hash(phrase), 300)",
        "replace(lower(phrase), ' ')",
        "replace(lower(phrase), ' ', '_')",
        "replace(upper(phrase), ' ', '_')",
        "replace(lower(phrase), ' ', '/')",
        "replace(lower(phrase), ' ', '-') || '-' || pmod(hash(phrase), 1000000)",
        "replace(lower(phrase), ' ', repeat(substr('+/_-', pmod(hash(phrase), 4) + 1, 1), 2))",
    ]
    key_exprs = [
        "md5(phrase)",
        "upper(md5(phrase))",
        digest,
        f"translate({digest}, '+/', '-_')",
        f"translate({digest}, '+/', '')",
        f"upper(translate({digest}, '+/', ''))",
        f"lower(translate({digest}, '+/', ''))",
    ]
    samples = F.stack(
        F.lit(2),
        choose_by_hash(identifier_exprs, 0),
        F.lit(False),
        choose_by_hash(key_exprs, 1),
        F.lit(True),
    )
    return phrases.select(samples.alias("sample", "is_random"))


def _encode_states(token: Column) -> Column:
    return F.transform(
        F.split(token, ""), lambda character: F.instr(F.lit(ALPHABET), character)
    )


def _transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Estimate transition probabilities by interpolating character-level and class-level estimates."""
    class_sizes = np.array([1, *map(len, CHARACTER_CLASSES)])
    membership = np.repeat(np.eye(len(class_sizes)), class_sizes, axis=0)
    class_counts = membership.T @ counts @ membership + 1
    class_probs = (
        membership
        @ (class_counts / class_counts.sum(1, keepdims=True) / class_sizes)
        @ membership.T
    )
    char_probs = (counts + class_probs) / (counts.sum(1, keepdims=True) + 1)
    return CLASS_BLEND_WEIGHT * class_probs + (1 - CLASS_BLEND_WEIGHT) * char_probs
