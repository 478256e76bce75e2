import re
import string
from collections import Counter, defaultdict

import pytest

from ledgersift.llm import parcels, queries, shingles
from ledgersift.llm.components import connected_components
from ledgersift.llm.jaccard import (
    choose_prefix_boundary,
    drop_near_duplicates,
    near_duplicate_groups,
)
from ledgersift.runtime import create_small_df
from tests.llm.support import EDGE_CASE_TEXTS, TextGenerator, collect_by_id, make_corpus
from tests.support import read_records

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force(texts, width=5, threshold_pct=80):
    shingle_sets, postings = {}, defaultdict(list)
    parents = {doc_id: doc_id for doc_id in texts}

    def find_root(doc_id):
        while parents[doc_id] != doc_id:
            doc_id = parents[doc_id]
        return doc_id

    for doc_id, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
        shingle_sets[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for other, overlap in Counter(
            other for shingle in shingle_sets[doc_id] for other in postings[shingle]
        ).items():
            if 100 * overlap >= threshold_pct * (
                len(shingle_sets[doc_id]) + len(shingle_sets[other]) - overlap
            ):
                low, high = sorted([find_root(doc_id), find_root(other)])
                parents[high] = low
        for shingle in shingle_sets[doc_id]:
            postings[shingle].append(doc_id)
    return {
        doc_id: (doc_id, len(shingle_sets[doc_id]), find_root(doc_id))
        for doc_id in texts
    }


def make_near_duplicate_clusters(seed):
    """Generate chain- and star-shaped clusters of edited copies, with many pairs on either side of the threshold."""
    generator, texts = TextGenerator(seed), []
    for length in (3, 5, 6, 8, 9, 13, 20, 45, 60, 150, 400):
        cluster = [generator.words(length)]
        for _ in range(14):
            parent = generator.choice(cluster)
            extended = parent + generator.words(generator.randint(0, 1 + length // 5))
            cluster.append(
                generator.choice([extended, generator.edited(parent, 1 + length // 60)])
            )
        texts += map(" ".join, cluster)
    generator.shuffle(texts)
    return texts


@pytest.mark.parametrize("boundary", [None, 0, 6, 1000])
def test_groups_match_brute_force_for_any_prefix_boundary(spark, boundary):
    texts = make_near_duplicate_clusters(boundary or 1)
    actual = collect_by_id(
        near_duplicate_groups(make_corpus(spark, texts), boundary=boundary)
    )
    assert actual == brute_force(dict(enumerate(texts)))


def test_custom_width_and_threshold_with_many_buckets_and_low_fan_out(
    spark, monkeypatch
):
    monkeypatch.setattr(shingles, "POSTINGS_PER_BUCKET", 500)
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", 3)
    monkeypatch.setattr(shingles, "HOT_REPEATS", 3)
    monkeypatch.setattr(shingles, "HOT_SHINGLES", 200)
    texts = make_near_duplicate_clusters(5)
    actual = collect_by_id(
        near_duplicate_groups(make_corpus(spark, texts), width=2, threshold=0.9)
    )
    assert actual == brute_force(dict(enumerate(texts)), 2, 90)


def test_handles_edge_case_texts_duplicate_rows_and_exact_threshold(spark):
    words = TextGenerator(2).words(60_000)
    threshold_pair = ["a b c d e f g h", "A B C D E F G H i"]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        *threshold_pair,
        " ".join(words),
        " ".join(words[500:]),
    ]
    ids = list(range(-3, len(texts) - 3))
    docs = make_corpus(spark, [*texts, *texts[3:6], "one"], [*ids, *ids[3:6], None])
    actual = collect_by_id(near_duplicate_groups(docs))
    assert actual == brute_force(dict(zip(ids, texts)))
    assert actual[ids[-3]].component_id == ids[-4]


def test_large_near_duplicate_cluster_keeps_one_document(spark):
    generator = TextGenerator(3)
    original = generator.words(200)
    texts = [
        generator.prose(50),
        *(" ".join(generator.edited(original, 1)) for _ in range(1500)),
        generator.prose(50),
    ]
    docs = make_corpus(spark, texts)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(collect_by_id(deduplicated_df)) == [0, 1, 1501]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_corpus(spark, [])).count() == 0


def test_long_posting_lists_raise_prefix_boundary(spark):
    def get_boundary(prefix_fn):
        rows = [{"family": i, "prefix": prefix_fn(i)} for i in range(200)]
        rows.append({"family": -1, "prefix": list(range(-300, 0))})
        return choose_prefix_boundary(
            create_small_df(spark, rows, "family long, prefix array<long>")
        )

    assert (
        get_boundary(
            lambda i: [10 * position + (i >> position) % 2 for position in range(6)]
        )
        == 6
    )
    assert get_boundary(lambda i: [6 * i + position for position in range(6)]) == 0


def test_long_shuffled_chain_forms_one_component(spark):
    nodes = TextGenerator(4).sample(range(1, 65), 64)
    edges = create_small_df(
        spark,
        [{"a": a, "b": b} for a, b in [*zip(nodes, nodes[1:]), (70, 71)]],
        "a long, b long",
    )
    assert dict(connected_components(edges).collect()) == {
        **dict.fromkeys(range(2, 65), 1),
        71: 70,
    }


def test_query_matches_brute_force_on_sample_corpus(spark, small_dir):
    texts = {row["doc_id"]: row["text"] for row in read_records(small_dir, "documents")}
    assert collect_by_id(queries.near_duplicates(spark, small_dir)) == brute_force(
        texts
    )
