"""Scoring jobs that write scores to a table and backfill predictions missing after an interrupted run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.functions.grid import CONFIG_COLUMNS, config_name
from ledgersift.functions.literals import collection_literal
from ledgersift.models import Bundle
from ledgersift.operators.evaluation import deduplicate_predictions
from ledgersift.operators.scoring import SCORE_COLUMNS, score_payments
from ledgersift.runtime import materialize
from ledgersift.sources.store import StoredTable
from ledgersift.sources.tables import SCHEMAS


def store_scores(
    payments: DataFrame, bundle: Bundle, keys: Sequence[str], path: str
) -> DataFrame:
    """Score every payment, overwrite the table at ``path``, and return the stored result."""
    scores = score_payments(payments, [bundle], keys)
    table = StoredTable(payments.sparkSession, path, scores.schema.toDDL())
    table.replace(scores)
    return table.read()


class PredictionArchive:
    """Each model's predictions for the held-out payments. ``origin`` distinguishes imported from backfilled rows."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._table = StoredTable(
            spark, root, f"{SCHEMAS['stored_predictions']}, origin string"
        )

    def adopt(self, predictions: DataFrame) -> None:
        """Initialise an empty archive with deduplicated predictions from earlier runs. NaN probabilities become null."""
        if not self._table.is_stored():
            updates = {
                "probability": F.expr("nanvl(probability, NULL)"),
                "origin": F.lit("stored"),
            }
            self._table.replace(
                deduplicate_predictions(
                    predictions, "label", *SCORE_COLUMNS
                ).withColumns(updates)
            )

    def backfill(self, payments: DataFrame, bundles: Sequence[Bundle]) -> None:
        """Score each archived payment with only the bundles that have no prediction for it, and append the results."""
        configs = {bundle.name: bundle.config for bundle in bundles}
        existing_models = F.collect_set(
            F.when(config_name().isin(*configs), config_name())
        )
        missing_models = F.array_except(
            collection_literal(list(configs), "array<string>"), existing_models
        )
        missing_df = self.read().groupBy("txn_id").agg(missing_models.alias("missing"))
        pending_df = materialize(
            payments.join(missing_df.filter("size(missing) > 0"), "txn_id")
        )
        keep_columns = ["txn_id", F.col("isfraud").alias("label"), "missing"]
        scored_df = score_payments(
            pending_df, bundles, keep_columns, wanted=F.col("missing")
        )
        config = collection_literal(configs, "map<string, array<string>>")[
            F.col("model_name")
        ]
        backfill_df = scored_df.withColumns(
            {name: config[index] for index, name in enumerate(CONFIG_COLUMNS)}
        )
        self._table.append(backfill_df.withColumn("origin", F.lit("added")))

    def read(self) -> DataFrame:
        """Return all predictions, one per configuration and payment."""
        return self._table.read().select(
            *CONFIG_COLUMNS, "txn_id", "label", *SCORE_COLUMNS, "origin"
        )
