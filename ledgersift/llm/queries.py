"""Predefined queries that apply each corpus operator to a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.llm import recipe
from ledgersift.llm.decontamination import flag_contamination
from ledgersift.llm.jaccard import near_duplicate_groups
from ledgersift.llm.language import fit_language_model
from ledgersift.llm.line_dedup import dedup_lines
from ledgersift.llm.markov import fit_randomness_model, build_training_samples
from ledgersift.llm.maxscore import quantize_embeddings, top_k
from ledgersift.llm.mixing import plan_mix
from ledgersift.llm.quality import score_quality
from ledgersift.llm.secret_scan import scan_secrets, summarize_secrets
from ledgersift.llm.tables import read_table
from ledgersift.llm.token_store import write_token_store
from ledgersift.llm.toxicity import learn_toxicity
from ledgersift.runtime import materialize, new_scratch_path


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's probability of being high quality, and flag scores of at least 0.7."""
    scored = score_quality(
        read_table(spark, sf_dir, "documents"),
        recipe.read_training_labels(spark, sf_dir, "quality"),
    )
    return _with_prediction(scored, recipe.QUALITY_CUTOFF)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate group (Jaccard similarity >= 0.8)."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th vector, with components quantized to 1/64."""
    vectors = materialize(
        quantize_embeddings(read_table(spark, sf_dir, "embeddings"), 64)
    )
    return top_k(vectors.filter("vec_id % 20 = 0"), vectors, 20)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, flag scores of at least 0.3, and report the toxic spans."""
    docs = read_table(spark, sf_dir, "documents")
    tagger = learn_toxicity(docs, recipe.read_training_labels(spark, sf_dir, "toxic"))
    return _with_prediction(tagger.tag(docs), recipe.TOXICITY_CUTOFF)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents containing a benchmark item, verbatim or with changed parameters, with the item and location."""
    return flag_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove each document's lines that are within edit distance 1 of an earlier line in the corpus."""
    return dedup_lines(read_table(spark, sf_dir, "documents"))


def token_ids(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as token ids, and return each one's location and checksum as read back from the files."""
    docs = read_table(spark, sf_dir, "documents")
    output_dir = output_dir or new_scratch_path(spark, "tokens")
    return write_token_store(
        docs, output_dir, recipe.tokenizer_file(), recipe.END_ID
    ).manifest()


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mix, with each source capped at three epochs."""
    mix_summary = plan_mix(
        read_table(spark, sf_dir, "documents"), recipe.source_weights
    ).accounts()
    return mix_summary.drop("shards")


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the counts and spans of credentials and random-looking tokens in each document."""
    docs = read_table(spark, sf_dir, "documents")
    return summarize_secrets(
        scan_secrets(docs, fit_randomness_model(build_training_samples(docs)))
    )


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the two thirds of documents not held out."""
    docs = read_table(spark, sf_dir, "documents")
    is_holdout = recipe.is_language_holdout()
    predictions = fit_language_model(docs.filter(~is_holdout)).predict(docs)
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def _with_prediction(scored: DataFrame, cutoff: float) -> DataFrame:
    prediction = (F.col("score") >= cutoff).cast("int").alias("predicted")
    extra_cols = scored.drop("doc_id", "score").columns
    return scored.select(
        "doc_id",
        recipe.is_label_holdout().alias("held_out"),
        "score",
        prediction,
        *extra_cols,
    )
