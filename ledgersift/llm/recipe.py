"""Configuration shared by the predefined corpus queries and the corpus pipeline."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.llm.tables import read_table

QUALITY_CUTOFF = 0.7
TOXICITY_CUTOFF = 0.3
END_ID = 2
TOKENIZER_NAME = "word_bpe_49k.json"


def is_label_holdout() -> Column:
    """Return a predicate for the quarter of documents whose labels must be held out from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def is_language_holdout() -> Column:
    """Return a predicate for the third of documents whose language labels must be held out from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (as ``label``) from the ``labels`` table, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_label_holdout())
    return labels.select("doc_id", F.col(label_col).alias("label"))


def source_weights(sources: Sequence[str | None]) -> list[int]:
    """Return one weight per source, cycling through 1, 2 and 3."""
    return [i % 3 + 1 for i in range(len(sources))]


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the vocabulary path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
