import json
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgersift.operators.scoring import score_payments
from ledgersift.plans.workspace import Workspace
from ledgersift.queries import serving
from ledgersift.sources.bundles import (
    OPTIONAL_COLUMNS,
    BundleStore,
    BundleTables,
    ModelNotFoundError,
)
from ledgersift.sources.store import StoredTable
from ledgersift.sources.tables import read_table
from tests.support import assert_same_rows

SCHEMA = "name string, value int"


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "a table"), SCHEMA, key=["name"])


def test_replace_overwrites_only_matching_partitions(spark, table):
    assert table.keys() == set() and table.read().collect() == []
    table.replace(spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA), "first")
    snapshot_df = table.read()
    table.append(spark.createDataFrame([("a", 3), ("b", 4)], SCHEMA))
    table.replace(spark.createDataFrame([("a", 5)], SCHEMA), "second")
    assert sorted(table.read().collect()) == [("a", 5), ("b", 2), ("b", 4)]
    assert table.read([("a",), ("absent",)]).collect() == [("a", 5)]
    assert (table.keys("first"), table.keys("second")) == ({("b",)}, {("a",)})
    assert sorted(snapshot_df.collect()) == [("a", 1), ("b", 2)]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.createDataFrame([("a", 1)], SCHEMA))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).selectExpr(
                "'a' AS name", "IF(id < 99, 2, raise_error('lost')) AS value"
            )
        )
    assert table.read().collect() == [("a", 1)]


def test_ignores_writes_without_success_marker(spark, table):
    uncommitted_df = spark.createDataFrame([(1,)], "value int")
    uncommitted_df.write.parquet(f"{table.root}/write=00000001-replace--0/name=a")
    assert table.keys() == set()
    table.replace(spark.createDataFrame([("a", 2)], SCHEMA))
    assert table.read().collect() == [("a", 2)]


def test_unused_writes_lists_only_fully_superseded_writes(spark, table):
    table.replace(spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA), "first")
    table.replace(spark.createDataFrame([("a", 3)], SCHEMA))
    assert table.unused_writes() == []
    table.replace(spark.createDataFrame([("b", 4)], SCHEMA))
    (unused_write,) = table.unused_writes()
    assert "-first-" in unused_write


def test_bundle_round_trip_preserves_scores(spark, tiny_dir, tmp_path):
    bundles = BundleTables.read(spark, tiny_dir)
    store = BundleStore(spark, str(tmp_path))
    store.publish(bundles)
    payments_df = read_table(spark, tiny_dir, "payments")
    names = ["none_linear", "smote_rbf", "undersample_poly"]
    expected_df = score_payments(payments_df, bundles.load_all(names), ["txn_id"])
    actual_df = score_payments(
        payments_df, [store.load(name) for name in names], ["txn_id"]
    )
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_unknown_name_raises_model_not_found(spark, tiny_dir, tmp_path):
    store = BundleStore(spark, str(tmp_path))
    for load in (
        BundleTables.read(spark, tiny_dir).load,
        store.load,
        lambda name: store.tables([name]),
    ):
        with pytest.raises(ModelNotFoundError, match="adasyn_rbf"):
            load("adasyn_rbf")


def test_rejects_bundle_with_mismatched_feature_order(spark, tiny_dir):
    bundles = BundleTables.read(spark, tiny_dir)
    reordered = replace(
        bundles,
        models=bundles.models.withColumn(
            "feature_columns", F.reverse("feature_columns")
        ),
    )
    with pytest.raises(ValueError, match="another order"):
        reordered.load("smote_rbf")


def test_republishing_writes_nested_metadata_and_preserves_other_columns(
    spark, tiny_dir, tmp_path
):
    listing = serving.publish_model_bundles(spark, tiny_dir, str(tmp_path)).collect()
    before = {
        row.model_name: row.asDict()
        for row in read_table(spark, tiny_dir, "model_bundles").collect()
    }
    stored_rows = Workspace(spark, str(tmp_path)).bundles.tables().models.collect()
    after = {row.model_name: row.asDict() for row in stored_rows}
    assert {row.republished for row in listing} == {True, False}
    for row in listing:
        if row.republished:
            metadata = json.loads(after[row.model_name].pop("metadata_json"))
            assert metadata["metrics"]["f1_score"] == row.f1_score
            assert (
                sum(metadata["confusion_matrix"].values()) == metadata["test_samples"]
            )
            del before[row.model_name]["metadata_json"]
    assert after == {
        name: row | dict.fromkeys(OPTIONAL_COLUMNS) for name, row in before.items()
    }


@pytest.mark.parametrize(
    "job",
    [
        serving.publish_model_bundles,
        serving.backfill_predictions,
        serving.score_payments,
    ],
    ids=lambda job: job.__name__,
)
def test_job_is_idempotent(spark, tiny_dir, tmp_path, job):
    first_result = job(spark, tiny_dir, str(tmp_path)).toArrow()
    assert_same_rows(job(spark, tiny_dir, str(tmp_path)).toArrow(), first_result)


def test_stored_test_predictions_are_not_recomputed(spark, tiny_dir, tmp_path):
    first_files = serving.store_test_predictions(
        spark, tiny_dir, str(tmp_path)
    ).inputFiles()
    assert sorted(
        serving.store_test_predictions(spark, tiny_dir, str(tmp_path)).inputFiles()
    ) == sorted(first_files)
