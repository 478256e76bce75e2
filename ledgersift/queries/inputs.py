"""Input helpers shared by the query modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.models import Bundle
from ledgersift.operators.evaluation import deduplicate_predictions
from ledgersift.plans.reports import stored_results
from ledgersift.plans.workspace import Workspace
from ledgersift.runtime import new_scratch_path
from ledgersift.sources.bundles import BundleTables
from ledgersift.sources.tables import read_table

# The published model that scores live payments, and the linear model used to explain alerts.
LIVE_MODEL = "smote_rbf"
EXPLANATION_MODEL = "smote_linear"


def read_unbalanced_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the prepared train and test rows that were not resampled."""
    return read_table(spark, sf_dir, "prepared_rows").filter("resampling = 'none'")


def read_unbalanced_train(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the training split of the dataset that was not resampled."""
    return (
        read_unbalanced_set(spark, sf_dir)
        .filter("split = 'train'")
        .select("row_id", "label", "features")
    )


def predictions(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    """Return the label and the given columns of the deduplicated stored predictions."""
    return deduplicate_predictions(
        read_table(spark, sf_dir, "stored_predictions"), "label", *columns
    )


def load_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each configuration's metrics from its stored predictions, joined to its latest logged fit."""
    return stored_results(
        read_table(spark, sf_dir, "stored_predictions"),
        read_table(spark, sf_dir, "fit_log"),
    )


def load_live_bundle(spark: SparkSession, sf_dir: str) -> Bundle:
    """Load the published model bundle that scores live payments."""
    return BundleTables.read(spark, sf_dir).load(LIVE_MODEL)


def workspace(spark: SparkSession, output: str | None) -> Workspace:
    """Return the workspace at ``output``, or a new, empty scratch workspace if no path is given."""
    return Workspace(spark, output or new_scratch_path(spark, "workspace"))
