import math
import zlib

import numpy as np
import pytest

from ledgersift.llm import queries
from ledgersift.llm.quality import FourierMap, fit_isotonic, score_quality, solve_ridge
from ledgersift.llm.statistics import STATISTICS, document_statistics
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    make_corpus,
    make_labels,
)
from tests.support import read_records


def test_computes_statistics_for_short_text(spark):
    text = "Go go 42 ##\n\nIt is so.\nit is so."
    stats = collect_by_id(
        document_statistics(
            make_corpus(spark, ["so.", text, None, " \n", "go"]).coalesce(1)
        )
    )
    assert stats[1].asDict() == pytest.approx(
        {
            "doc_id": 1,
            "log_words": math.log(11),
            "log_word_length": math.log1p(2.2),
            "log_line_words": math.log1p(10 / 3),
            "letter_share": 16 / 22,
            "capital_share": 2 / 16,
            "digit_share": 2 / 22,
            "symbol_share": 2 / 22,
            "doubled_mark_share": 1 / 22,
            "sentence_end_share": 0.2,
            "letterless_word_share": 0.2,
            "echoed_word_share": 0.1,
            "vocabulary_growth": math.log(7) / math.log(11),
            "repeated_phrase_share": 1 / 8,
            "repeated_line_share": 1 / 3,
            "finished_line_share": 2 / 3,
        }
    )
    assert {stats[doc_id][name] for doc_id in (2, 3) for name in STATISTICS} == {0}


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(0).normal(5, 2, (40, 6))
    features = FourierMap.drawn(np.full(6, 5), np.full(6, 2), 20_000, 0.1, 1)(points)
    exact_kernel = np.exp(-0.1 * np.square((points[:, None] - points) / 2).sum(2))
    assert np.abs(features @ features.T - exact_kernel).max() < 0.04


def test_summed_normal_equations_recover_linear_coefficients():
    design = np.column_stack(
        [np.random.default_rng(1).normal(size=(400, 3)), np.ones(400)]
    )
    folds = np.split(np.column_stack([design, design @ [1, -2, 0, 3]]), 4)
    weights, fold_weights = solve_ridge(np.array([fold.T @ fold for fold in folds]))
    assert np.allclose([weights, *fold_weights], [1, -2, 0, 3], atol=1e-4)


def test_isotonic_rates_match_max_min_formula():
    rng = np.random.default_rng(2)
    counts = rng.integers(1, 9, 25)
    positives = rng.binomial(counts, np.linspace(0.1, 0.9, 25))
    expected = [
        max(
            min(
                positives[low:high].sum() / counts[low:high].sum()
                for high in range(i + 1, 26)
            )
            for low in range(i + 1)
        )
        for i in range(25)
    ]
    assert np.allclose(fit_isotonic(positives, counts), expected)


def test_handles_edge_case_rows_and_trailing_junk_in_long_text(spark):
    generator = TextGenerator(1)
    clean = [generator.prose(int(10 ** generator.uniform(1, 4.3))) for _ in range(120)]
    junk = [text.upper().replace(" ", "!! ") for text in clean[:60]]
    texts = [
        *clean,
        *junk,
        generator.prose(30_000),
        generator.prose(2000) + " " + max(junk, key=len),
        *EDGE_CASE_TEXTS,
    ]
    docs = make_corpus(
        spark, [*texts, texts[0], "no id"], [*range(len(texts)), 0, None]
    )
    labels = make_labels(
        spark,
        [
            *((doc_id, int(doc_id < 120)) for doc_id in range(180)),
            (0, 1),
            (182, None),
            (None, 1),
            (999, 0),
        ],
    )
    scored_rows = score_quality(docs, labels).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == len(texts) + 1
    assert all(
        0 <= row.score <= 1 and row.score == pytest.approx(scores[row.doc_id])
        for row in scored_rows
    )
    assert scores[180] > 0.7 > scores[181]


@pytest.mark.parametrize(
    ("labels", "score"), [({}, 0.5), ({3: 1}, 1), ({0: 0, 3: 0}, 0)]
)
def test_scores_are_constant_without_two_classes(spark, labels, score):
    assert {
        row.score
        for row in score_quality(
            make_corpus(spark, EDGE_CASE_TEXTS), make_labels(spark, labels)
        ).collect()
    } == {score}


def test_empty_input_returns_no_scores(spark):
    assert (
        score_quality(make_corpus(spark, []), make_labels(spark, {1: 1})).count() == 0
    )


def test_query_is_accurate_on_held_out_documents(spark, small_dir):
    predictions = collect_by_id(queries.quality_scores(spark, small_dir))
    assert len(predictions) == len(read_records(small_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        for row in predictions.values()
    )
    held_out = [
        row
        for row in read_records(small_dir, "labels")
        if predictions[row["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [predictions[row["doc_id"]].predicted == row["quality"] for row in held_out]
        )
        >= 0.97
    )
