import itertools
import re

import numpy as np
import pytest

from ledgersift.llm import queries
from ledgersift.llm.crf import forward_backward
from ledgersift.llm.toxicity import fit_tagger, learn_toxicity
from ledgersift.llm.weak_labels import SPANS_TYPE, label_cue_spans
from ledgersift.runtime import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    make_corpus,
    make_labels,
)
from tests.support import read_records

# Synthetic insults for testing: a whole word and a stem that accepts any suffix.
INSULT, STEM = "zorgwit", "grumph"


def make_text_with_words(generator, extra_words, length=60):
    words = generator.words(length)
    for word in extra_words:
        words.insert(generator.randint(0, len(words)), word)
    return " ".join(words)


@pytest.fixture(scope="module")
def judged_corpus(spark):
    generator = TextGenerator(1)
    toxic = [
        make_text_with_words(
            generator, [generator.choice([INSULT, STEM + generator.words(1)[0]])]
        )
        for _ in range(50)
    ]
    near_duplicates = [f"{i} {toxic[0]} bystander" for i in range(80)]
    texts = [
        *toxic,
        *near_duplicates,
        *(generator.prose(60) for _ in range(400)),
        *EDGE_CASE_TEXTS,
    ]
    labels = [
        *((doc_id, int(doc_id < 130)) for doc_id in range(len(texts))),
        (3, 1),
        (140, None),
        (None, 1),
    ]
    return make_corpus(spark, texts), make_labels(spark, labels)


@pytest.fixture(scope="module")
def tagger(judged_corpus):
    return learn_toxicity(*judged_corpus)


@pytest.mark.parametrize("length", [1, 2, 3, 8, 11])
def test_forward_backward_matches_sum_over_all_tag_sequences(length):
    rng = np.random.default_rng(length)
    emissions = rng.normal(0, 4, length)
    transitions = np.append(0, rng.choice([0, 2.5, -1], length - 1))
    tags = np.array([*itertools.product([0, 1], repeat=length)])
    tag_pairs = tags * np.pad(tags, ((0, 0), (1, 0)))[:, :-1]
    weights = np.exp(tags @ emissions + tag_pairs @ transitions)
    unary, pairwise, log_partition = forward_backward(emissions, transitions)
    assert np.allclose(
        [unary, pairwise],
        [weights @ tags / weights.sum(), weights @ tag_pairs / weights.sum()],
    )
    assert log_partition == pytest.approx(np.log(weights.sum()))


def test_benign_words_in_toxic_near_duplicates_are_not_labelled(judged_corpus):
    cues = {
        row.text[span.start : span.end]
        for row in label_cue_spans(*judged_corpus).collect()
        for span in row.spans
    }
    assert {word for word in cues if not word.startswith(STEM)} == {INSULT}
    assert len(cues) > 10


def test_spans_use_code_point_offsets_and_cover_end_of_long_texts(spark, tagger):
    long_text = TextGenerator(2).prose(50_000)
    texts = [
        f"𝒜é İ {INSULT.upper()}, ba {STEM}ology.",
        long_text,
        f"{long_text} {INSULT} ba {INSULT}",
    ]
    tagged = collect_by_id(tagger.tag(make_corpus(spark, texts)))
    assert [
        [text[span.start : span.end] for span in tagged[doc_id].spans]
        for doc_id, text in enumerate(texts)
    ] == [
        [INSULT.upper(), f"{STEM}ology"],
        [],
        [INSULT, INSULT],
    ]
    assert tagged[1].score < 0.3 <= min(tagged[0].score, tagged[2].score)


def test_handles_edge_case_rows(spark, tagger):
    docs = make_corpus(
        spark, [*EDGE_CASE_TEXTS, INSULT, INSULT, INSULT], [*range(8), 8, 8, None]
    )
    tagged = sorted(tagger.tag(docs).collect())
    assert [row.score >= 0.3 for row in tagged] == [False] * 8 + [True] * 2
    assert [row.score for row in tagged[:3]] == [0, 0, 0]
    filtered_df = tagger.drop_toxic(docs)
    assert (
        filtered_df.columns == docs.columns
        and filtered_df.filter("doc_id IS NOT NULL").count() == 8
    )
    assert tagger.tag(make_corpus(spark, [])).count() == 0
    assert tagger.tag(make_corpus(spark, [None])).collect() == [(0, 0, 0, [])]


def test_tags_labelled_phrases_but_not_their_individual_words(spark):
    generator, rows = TextGenerator(3), []
    for i in range(300):
        text = make_text_with_words(
            generator,
            ["soggy old turnip"] if i % 3 == 0 else ["soggy", "turnip", "old"],
            30,
        )
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer("soggy old turnip", text)
        ]
        rows.append({"text": text, "spans": spans or None})
    phrase_tagger = fit_tagger(
        create_small_df(spark, rows, f"text string, spans {SPANS_TYPE}")
    )
    tagged = collect_by_id(
        phrase_tagger.tag(
            make_corpus(spark, ["ba soggy old turnip ke", "old ba turnip li soggy"])
        )
    )
    assert [span[:2] for span in tagged[0].spans] == [(3, 19)] and not tagged[1].spans


@pytest.mark.parametrize(
    ("texts", "labels"),
    [([], {}), (EDGE_CASE_TEXTS, {}), (EDGE_CASE_TEXTS, {0: 1, 3: 1, 4: 0})],
)
def test_predicts_non_toxic_without_training_signal(spark, texts, labels):
    untrained_tagger = learn_toxicity(
        make_corpus(spark, texts), make_labels(spark, labels)
    )
    tagged = untrained_tagger.tag(
        make_corpus(spark, [TextGenerator(4).prose(20_000)])
    ).first()
    assert tagged.evidence == pytest.approx(0) and tagged.score < 0.01


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    predictions = collect_by_id(queries.toxicity_scores(spark, medium_dir))
    held_out = [
        row
        for row in read_records(medium_dir, "labels")
        if predictions[row["doc_id"]].held_out
    ]
    positive_rates = {
        label: np.mean(
            [
                predictions[row["doc_id"]].predicted
                for row in held_out
                if row["toxic"] == label
            ]
        )
        for label in (0, 1)
    }
    assert positive_rates[0] <= 0.01 and positive_rates[1] >= 0.9
