"""Synthetic corpora and helpers for testing the corpus operators."""

import random

import duckdb
from pyspark.sql import functions as F

from ledgersift.llm.tables import SCHEMAS
from ledgersift.runtime import create_small_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "id",
    "key",
    "size",
    "label",
    "score",
    "count",
    "root",
    "shard",
    "start",
    "line",
    "pos",
    "col",
    "row",
    "spans",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "İstanbul ǅ ß 𝒜 世界 \x00 é",
    "a b c\x85d\x1ce",
    "12 345",
    "!?",
]


def make_corpus(spark, texts, ids=None, **columns):
    """Build a multi-partition DataFrame of documents, with extra columns that test for name collisions."""
    ids = range(len(texts)) if ids is None else ids
    rows = [
        dict(zip(["doc_id", "text", *columns], values))
        for values in zip(ids, texts, *columns.values())
    ]
    schema = ", ".join(
        ["doc_id long", "text string", *(f"{name} string" for name in columns)]
    )
    return (
        create_small_df(spark, rows, schema)
        .withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})
        .repartition(3)
    )


def make_labels(spark, labels):
    """Build a DataFrame of labels from a dict or from (doc_id, label) pairs."""
    pairs = labels.items() if isinstance(labels, dict) else labels
    return create_small_df(
        spark,
        [{"doc_id": doc_id, "label": label} for doc_id, label in pairs],
        "doc_id long, label int",
    )


def collect_by_id(df):
    """Collect rows into a dict keyed by ``doc_id``, asserting that the IDs are unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def run_sql(sql, data_dir):
    """Run a DuckDB query against the corpus tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def uses_python_workers(df):
    """Return whether the physical plan sends rows to Python workers."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "InArrow", "InPandas"))


class TextGenerator(random.Random):
    """A seeded generator of text in a synthetic language."""

    def __init__(self, seed, syllables="ba ke li mo nu pa re si to vu an el"):
        super().__init__(seed)
        self.syllables = syllables.split()

    def words(self, count):
        return [
            "".join(self.choices(self.syllables, k=self.randint(1, 4)))
            for _ in range(count)
        ]

    def prose(self, word_count):
        words, sentences = self.words(word_count), []
        for start in range(0, word_count, 11):
            sentences.append(
                " ".join(words[start : start + 11]).capitalize()
                + self.choice([". ", ". ", ".\n"])
            )
        return "".join(sentences).strip()

    def edited(self, words, edit_count):
        words = list(words)
        for _ in range(edit_count):
            index = self.randrange(len(words))
            words[index : index + self.randint(0, 1)] = (
                self.words(self.randint(0, 1)) or words[:1]
            )
        return words
