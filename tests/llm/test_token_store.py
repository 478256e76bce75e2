import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgersift.llm import encoding, queries, recipe, wavelet
from ledgersift.llm.encoding import Encoder
from ledgersift.llm.token_store import write_token_store
from tests.llm.support import EDGE_CASE_TEXTS, TextGenerator, make_corpus
from tests.support import read_records


def reference_token_ids(texts, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def reference_manifest(doc_ids, texts, tokenizer_file):
    encoded = reference_token_ids(texts, tokenizer_file)
    starts = np.cumsum([0, *map(len, encoded)]).tolist()
    checksums = (zlib.crc32(np.array(ids, "<u4").tobytes()) for ids in encoded)
    return list(zip(doc_ids, starts, map(len, encoded), checksums))


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.integers(0, 20) | st.integers(0, 2**17 - 1), max_size=1500),
    st.integers(-1, 21),
)
def test_wavelet_matrix_queries_match_plain_sequence(ids, token):
    planes = wavelet.encode_bit_planes(np.array(ids, np.uint32), 17)
    matrix = wavelet.WaveletMatrix(planes, len(ids))
    assert (
        wavelet.decode(planes, len(ids)).tolist()
        == matrix.access(np.arange(len(ids))).tolist()
        == ids
    )
    assert matrix.locate(token).tolist() == [
        i for i, token_id in enumerate(ids) if token_id == token
    ]
    assert matrix.count(token, len(ids) // 3, len(ids) // 2) == ids[
        len(ids) // 3 : len(ids) // 2
    ].count(token)


def test_rank_and_select_work_across_blocks_and_chunks():
    ids = (
        np.random.default_rng(0)
        .zipf(1.3, 3 * wavelet.CHUNK_SIZE + 5)
        .clip(max=2**16 - 1)
        .astype(np.uint16)
    )
    planes = wavelet.encode_bit_planes(ids, 16)
    assert (wavelet.decode(planes, len(ids)) == ids).all()
    assert (
        wavelet.WaveletMatrix(planes, len(ids)).locate(9) == np.flatnonzero(ids == 9)
    ).all()


def test_cached_word_level_encoding_matches_full_text_tokenization(monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED_WORDS", 50)
    tokenizer = Tokenizer.from_file(recipe.tokenizer_file())
    encoder = Encoder(tokenizer.to_str())
    assert encoder.by_word and encoder.by_letter
    fragments = st.sampled_from(
        [" ", "\n", "^", "'s", "Σ", "́", " ", "\x1c", "<|endoftext|>"]
    ) | st.text(max_size=5)
    fragments |= st.text(encoding.LETTERS).map(" {}".format) | st.text(
        encoding.PUNCTUATION
    ).map("{} ".format)

    @settings(deadline=None, max_examples=500)
    @given(st.lists(st.lists(fragments).map("".join), min_size=1, max_size=4))
    def assert_matches_tokenizer(texts):
        ids, offsets = encoder.encode(pa.array(["cut off", *texts])[1:])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_matches_tokenizer()


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_documents_are_stored_in_id_order(spark, tmp_path, vocabulary):
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    texts = [
        *EDGE_CASE_TEXTS,
        TextGenerator(1).prose(40_000),
        "same id",
        "same id",
        "same id, later text",
    ]
    ids = [*range(-4, len(texts) - 7), 2**62, 2**62, 2**62]
    docs = make_corpus(spark, ["no id", *reversed(texts)], [None, *reversed(ids)])
    store = write_token_store(docs, str(tmp_path), tokenizer_file, 2, shard_tokens=5)
    assert store.manifest().orderBy("start").collect() == reference_manifest(
        ids, texts, tokenizer_file
    )


def test_store_supports_range_occurrence_and_count_queries(spark, tmp_path):
    generator = TextGenerator(2)
    texts = [generator.prose(generator.randint(1, 80)) for _ in range(60)]
    store = write_token_store(
        make_corpus(spark, texts),
        str(tmp_path),
        recipe.tokenizer_file(),
        2,
        shard_tokens=400,
    )
    encoded = reference_token_ids(texts, recipe.tokenizer_file())
    token_rows = [
        (doc_id, offset, token)
        for doc_id, ids in enumerate(encoded)
        for offset, token in enumerate(ids)
    ]
    token_rows = [(position, *fields) for position, fields in enumerate(token_rows)]
    token = encoded[0][0]
    occurrences = [row for row in token_rows if row[-1] == token]

    assert len(list(tmp_path.glob("shards/*.parquet"))) == store.shards().count() > 10
    assert sorted(store.tokens_between(390, 1300).collect()) == token_rows[390:1300]
    assert store.tokens_between(10**9, 10**9 + 5).count() == 0
    assert sorted(store.occurrences(token).collect()) == occurrences
    assert dict(store.counts([token, 2, 10**6]).collect()) == {
        token: len(occurrences),
        2: 60,
        10**6: 0,
    }


def test_empty_input_produces_empty_store(spark, tmp_path):
    assert (
        write_token_store(
            make_corpus(spark, []), str(tmp_path), recipe.tokenizer_file(), 2
        )
        .manifest()
        .count()
        == 0
    )


def test_query_matches_reference_tokenizer(spark, small_dir):
    doc_ids, texts = zip(
        *sorted(
            (row["doc_id"], row["text"]) for row in read_records(small_dir, "documents")
        )
    )
    assert sorted(queries.token_ids(spark, small_dir).collect()) == reference_manifest(
        doc_ids, texts, recipe.tokenizer_file()
    )
