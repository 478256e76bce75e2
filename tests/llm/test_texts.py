import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ledgersift.llm import frames
from ledgersift.llm.frames import aggregate_arrays, count_keys
from ledgersift.llm.ragged import HashPowers, SpanHasher
from ledgersift.llm.texts import BATCH_BYTES, map_texts, read_texts


def test_map_texts_limits_batch_size_for_long_texts(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    df = spark.range(3000, numPartitions=1).select(
        F.repeat(F.lit("word "), 2000).alias("text")
    )
    sizes = [
        row.bytes for row in map_texts(df, get_batch_sizes, "bytes long").collect()
    ]
    assert sum(sizes) > 5 * BATCH_BYTES and max(sizes) < 1.1 * BATCH_BYTES


def test_invalid_utf8_decodes_to_replacement_characters():
    # The input is deliberately invalid UTF-8.
    column = pa.array([b"a\xffb", None]).view(pa.string())
    ((_, texts),) = read_texts([pa.record_batch({"text": column})])
    assert "".join(map(chr, texts.codes)) == "a�b\n\n"


def test_span_hashes_depend_only_on_content_and_avoid_thue_morse_collisions():
    thue_morse = np.bitwise_count(np.arange(8192)).astype(np.uint32) % 2
    for length in (64, 2048):
        first, second, third, fourth = SpanHasher(thue_morse, HashPowers())(
            *np.array([range(4), range(1, 5)]) * length
        )
        assert first == fourth != second == third


def test_partial_key_counts_sum_correctly_across_flushes(monkeypatch):
    monkeypatch.setattr(frames, "TALLY_KEYS", 50)
    key_batches = np.random.default_rng(0).integers(0, 80, (40, 30), np.uint64)
    counts = np.zeros((2, 80), int)
    for batch in count_keys((i % 2, keys) for i, keys in enumerate(key_batches)):
        counts[batch["member"], batch["key"]] += batch["count"]
    assert counts.tolist() == [
        np.bincount(key_batches[member::2].ravel().view(int)).tolist()
        for member in (0, 1)
    ]


def test_multi_chunk_arrays_are_aggregated_across_partitions(spark):
    def accumulate(batches, totals):
        for batch in batches:
            np.add.at(totals, batch["id"].to_numpy() % len(totals), 1)

    assert (
        aggregate_arrays(spark.range(60_000, numPartitions=7), accumulate, (20_000,))
        == 3
    ).all()
