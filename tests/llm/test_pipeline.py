from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import corpus_pipeline
from ledgersift.llm.tables import SCHEMAS, read_table
from ledgersift.llm.token_store import TokenStore
from ledgersift.runtime import materialize
from tests.llm.support import EDGE_CASE_TEXTS, TextGenerator
from tests.support import inject_task_failures


def write_tables(data_dir, **tables):
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in rows], schema
            ),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.fixture
def planted(spark, tmp_path):
    """Write a corpus containing a synthetic insult, near-duplicates and benchmark contamination.

    Return the data directory and the document IDs by category: clean, or the filter that should remove them.
    """
    generator = TextGenerator(1)
    benchmark_text = generator.prose(25)
    clean = [
        *(generator.prose(120) for _ in range(200)),
        *EDGE_CASE_TEXTS,
        generator.prose(30_000),
    ]
    groups = {
        "clean": clean,
        "toxicity": [
            f"{generator.prose(40)} zorgwit {generator.prose(40)}" for _ in range(30)
        ],
        "near_duplicates": [
            clean[0],
            clean[0].upper(),
            clean[1] + " more",
            clean[-1][50:],
        ],
        "decontamination": [
            f"{generator.prose(60)} {benchmark_text}",
            benchmark_text.upper(),
        ],
    }
    kinds, texts = zip(
        *((kind, text) for kind, texts in groups.items() for text in texts)
    )
    data_dir = write_tables(
        tmp_path,
        documents=[
            (doc_id, text, None, [None, "a", "a", "b"][doc_id % 4])
            for doc_id, text in enumerate(texts)
        ],
        labels=[
            (doc_id, None, int(kind == "toxicity")) for doc_id, kind in enumerate(kinds)
        ],
        benchmark=[(0, benchmark_text), (1, None)],
    )
    return data_dir, {
        kind: {doc_id for doc_id, doc_kind in enumerate(kinds) if doc_kind == kind}
        for kind in groups
    }


def test_filters_remove_expected_documents_and_output_is_stable_under_retries(
    spark, planted, tmp_path, monkeypatch
):
    data_dir, ids_by_kind = planted
    docs = read_table(spark, data_dir, "documents")
    for name, stage in corpus_pipeline.STAGES[:3]:
        input_rows, docs = set(docs.collect()), materialize(
            stage(spark, docs, data_dir)
        )
        assert set(docs.collect()) == {
            row for row in input_rows if row.doc_id not in ids_by_kind[name]
        }
    mixed = corpus_pipeline.mix_sources(spark, docs, data_dir).collect()
    copy_counts = Counter(row.doc_id for row in mixed)
    assert set(mixed) < set(docs.collect()) and 1 < max(copy_counts.values()) <= 3

    retries = inject_task_failures(spark, monkeypatch)
    manifest = corpus_pipeline.run(spark, data_dir, str(tmp_path / "tokens")).collect()
    assert Counter(row.doc_id for row in manifest) == copy_counts and retries.value > 10
    assert sorted(
        TokenStore(spark, str(tmp_path / "tokens")).manifest().collect()
    ) == sorted(manifest)


def test_empty_tables_produce_empty_store(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_tables(tmp_path, documents=[], labels=[], benchmark=[])
        ).count()
        == 0
    )
