"""Tables that training runs persist under a single root directory."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ledgersift.functions.grid import CONFIG_COLUMNS
from ledgersift.plans.ingestion import PaymentLog
from ledgersift.runtime import VECTOR_COMPRESSION
from ledgersift.sources.bundles import BundleStore
from ledgersift.sources.store import StampedTable, StoredTable

_PREPROCESSING_SCHEMA = """
    resampling string, type_names array<string>, type_table string, large_amount double,
    feature_columns array<string>, scaler_mean array<double>, scaler_scale array<double>"""
_PREPARED_SETS_SCHEMA = "resampling string, split string, synthetic boolean, row_id bigint, label int, features array<double>"
_MODELS_SCHEMA = """
    resampling string, kernel string, gamma double, intercept double, prob_slope double, prob_intercept double,
    degree int, class_weight string, vectors array<array<double>>, coefs array<double>,
    objective double, finished_at timestamp_ntz, training_time double, training_samples bigint"""
_PREDICTIONS_SCHEMA = """
    resampling string, kernel string, row_id bigint, label int, margin double, prediction int, probability double"""


class Workspace:
    """Storage for ingested payments, prepared datasets, fitted models, test predictions, bundles and reports."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.log = PaymentLog(spark, f"{root}/log")
        self.preprocessing = StoredTable(
            spark, f"{root}/preprocessing", _PREPROCESSING_SCHEMA, key=["resampling"]
        )
        self.sets = StoredTable(
            spark,
            f"{root}/sets",
            _PREPARED_SETS_SCHEMA,
            key=["resampling"],
            split_by=["split"],
            compression=VECTOR_COMPRESSION,
            vectors=["features"],
        )
        self.models = StampedTable(
            spark, f"{root}/models", _MODELS_SCHEMA, key=CONFIG_COLUMNS
        )
        self.predictions = StampedTable(
            spark, f"{root}/predictions", _PREDICTIONS_SCHEMA, key=CONFIG_COLUMNS
        )
        self.bundles = BundleStore(spark, f"{root}/bundles")
        self.reports = f"{root}/reports"
        self.scores = f"{root}/scores"
        self.dictionaries = f"{root}/dictionaries"

    def prepared(self, stamp: str) -> set[str]:
        """Return the resampling strategies that have both their current dataset and a scaler stored under ``stamp``."""
        return {
            strategy
            for (strategy,) in self.sets.keys(stamp)
            & set(self.preprocessing.parts(stamp))
        }

    def preprocessing_of(self, strategies: Iterable[str], stamp: str) -> DataFrame:
        """Read each strategy's type dictionary, threshold and scaler for ``stamp``, ignoring other runs' later writes."""
        parts = self.preprocessing.parts(stamp)
        requested_keys = {(strategy,) for strategy in strategies}
        if missing := sorted(strategy for (strategy,) in requested_keys - set(parts)):
            raise LookupError(
                f"No scaler is stored under the stamp {stamp} for {', '.join(missing)}"
            )
        return self.preprocessing.read_parts(
            [part for key in requested_keys for part in parts[key]]
        )
