"""Build token shards from raw documents: toxicity filtering, deduplication, decontamination, mixing and tokenization.

Each stage takes the previous stage's output and the directory containing the ``labels`` and ``benchmark`` tables.
Stage outputs are materialized to shared storage, so losing an executor recomputes at most one stage.

Null and empty texts pass all three filters and are encoded as a single EOS token. Empty input yields empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.llm import recipe
from ledgersift.llm.decontamination import drop_contaminated
from ledgersift.llm.jaccard import drop_near_duplicates
from ledgersift.llm.mixing import plan_mix
from ledgersift.llm.tables import read_table
from ledgersift.llm.token_store import write_token_store
from ledgersift.llm.toxicity import learn_toxicity
from ledgersift.runtime import materialize_and_cleanup, new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity tagger on the labelled documents and drop documents that score 0.3 or higher."""
    tagger = learn_toxicity(docs, recipe.read_training_labels(spark, sf_dir, "toxic"))
    return tagger.drop_toxic(docs, recipe.TOXICITY_CUTOFF)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match each source's target share of the word count."""
    return plan_mix(docs, recipe.source_weights).apply_to(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write a token store and read back its manifest. ``folder`` defaults to a shared scratch path."""
    folder = folder or new_scratch_path(spark, "tokens")
    return write_token_store(
        docs, folder, recipe.tokenizer_file(), recipe.END_ID
    ).manifest()


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_ids", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the manifest of the token store in ``folder``.

    Each intermediate table is cleaned up as soon as the next one is written.
    """

    def run_stages(stages: list[tuple], **stage_kwargs: str | None) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        *upstream_stages, (_, stage) = stages
        return materialize_and_cleanup(
            lambda: stage(spark, run_stages(upstream_stages), sf_dir, **stage_kwargs)
        )

    return run_stages(STAGES, folder=folder)
