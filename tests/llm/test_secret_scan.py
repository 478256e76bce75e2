"""All keys, passwords and tokens in this file are synthetic test data."""

import hashlib
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgersift.llm import queries
from ledgersift.llm.markov import ALPHABET, fit_randomness_model, build_training_samples
from ledgersift.llm.secret_scan import scan_secrets, summarize_secrets
from ledgersift.llm.tables import read_table
from ledgersift.runtime import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    make_corpus,
    uses_python_workers,
)
from tests.support import read_records

RULES = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def assert_base_spans(row, text):
    spans_by_kind = {
        kind: [
            match.span()
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        ]
        for kind, (pattern, group, min_length) in RULES.items()
    }
    spans = sorted(
        ((kind, *span) for kind in RULES for span in spans_by_kind[kind]),
        key=lambda span: span[1],
    )
    expected = [f"{kind}:{start}:{end}" for kind, start, end in spans]
    assert row[1:5] == (
        *map(len, spans_by_kind.values()),
        hashlib.sha256(",".join(expected).encode()).hexdigest(),
    )
    assert [
        span for span in row.spans.split(",") if span.startswith((*RULES,))
    ] == expected


@pytest.fixture(scope="module")
def model(spark, tiny_dir):
    return fit_randomness_model(
        build_training_samples(read_table(spark, tiny_dir, "documents"))
    )


def test_base_spans_match_reference_regexes(spark, model):
    generator = TextGenerator(1)
    fragments = [
        "token",
        "API_KEY",
        "Secret",
        "ſecret",
        "toKen",
        "=",
        " : ",
        "'",
        '"',
        "\n",
        "𝒜",
        " ",
        "AKIA",
    ]
    fragments += [
        "passwd=",
        "apikey: '",
        "0123456",
        "deadbeef",
        "ABCDEFG",
        "x.y-z",
        "1",
    ]
    texts = ["".join(generator.choices(fragments, k=60)) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=secret = abcdefghijklmnop",
        "é0123456789abcdef " * 20_000,
        "f" * 300_000,
    ]
    result = summarize_secrets(
        scan_secrets(
            make_corpus(
                spark, [*texts, texts[0], "no id"], [*range(len(texts)), 0, None]
            ),
            model,
        )
    )
    rows = result.collect()
    assert len(rows) == len(texts) + 1 and not uses_python_workers(result)
    assert all(any(row[f"n_{kind}"] for row in rows) for kind in RULES)
    for row in rows:
        assert_base_spans(row, texts[row.doc_id])


def test_flags_unseen_keys_but_not_identifiers(spark, model):
    generator = TextGenerator(2)
    alphabets = [ALPHABET, string.ascii_letters + string.digits, "0123456789ABCDEF"]
    keys = [
        "".join(generator.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(100)
    ]
    identifiers = """
        getUserAccountBalance AbstractSingletonProxyFactoryBean MAX_CONNECTION_POOL_SIZE read_parquet_metadata
        usr/local/share/applications internationalization Donaudampfschifffahrtsgesellschaft XMLHttpRequestUpload
        state-of-the-art-results-2024 convertUtf8ToBase64 0000000000000000000 --------------------""".split()
    actual = collect_by_id(
        scan_secrets(
            make_corpus(spark, [f"𝒜 {token}." for token in [*keys, *identifiers]]),
            model,
        )
    )
    detections = [
        [span[:2] for span in actual[doc_id].secrets if span.kind == "random"]
        for doc_id in sorted(actual)
    ]
    assert np.mean([spans == [(2, 34)] for spans in detections[: len(keys)]]) >= 0.97
    assert [
        token for token, spans in zip(identifiers, detections[len(keys) :]) if spans
    ] == []


def test_log_likelihood_ratio_sums_learned_transitions(spark):
    pairs = [
        ("ababab", True),
        ("aaabbb", False),
        (None, True),
        ("zz", None),
        ("", False),
    ]
    samples = create_small_df(
        spark,
        [dict(zip(["sample", "is_random"], pair)) for pair in pairs],
        "sample string, is_random boolean",
    )
    fitted_model = fit_randomness_model(samples)
    abab_score, aabb_score = (
        spark.range(1)
        .select(
            *(
                fitted_model.log_likelihood_ratio(spark, F.lit(token))
                for token in ("abab", "aabb")
            )
        )
        .first()
    )
    assert abab_score == pytest.approx(
        fitted_model.log_ratios[[0, 1, 2, 1], [1, 2, 1, 2]].sum()
    )
    assert abab_score > 0 > aabb_score


def test_empty_input_returns_zero_log_ratios_and_no_rows(spark):
    fitted_model = fit_randomness_model(build_training_samples(make_corpus(spark, [])))
    assert not fitted_model.log_ratios.any()
    assert scan_secrets(make_corpus(spark, []), fitted_model).count() == 0


def test_query_finds_base_spans_in_sample_corpus(spark, small_dir):
    actual = collect_by_id(queries.secret_spans(spark, small_dir))
    for row in read_records(small_dir, "documents"):
        assert_base_spans(actual[row["doc_id"]], row["text"])
