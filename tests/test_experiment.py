import csv
import json
import logging
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from ledgersift.functions.grid import KERNELS, RESAMPLING_STRATEGIES
from ledgersift.operators.sampling import train_quotas
from ledgersift.operators.scoring import score_payments
from ledgersift.plans.workspace import Workspace
from ledgersift.queries import ingestion_sql, preparation, training
from ledgersift.sources.tables import read_table
from tests import brute_force
from tests.support import read_records, run_sql

MIN_AUC = {"linear": 0.85, "rbf": 0.85, "poly": 0.8, "sigmoid": 0.7}


@pytest.fixture(scope="module")
def grid_folder(tmp_path_factory):
    return tmp_path_factory.mktemp("grid")


@pytest.fixture(scope="module")
def grid(spark, small_dir, grid_folder):
    results = training.train_experiment_grid(
        spark, small_dir, str(grid_folder)
    ).collect()
    return {row[:2]: row for row in results}, Workspace(spark, str(grid_folder))


def test_grid_trains_all_models_with_exact_quotas_and_minimum_auc(grid, small_dir):
    results, workspace = grid
    label_counts = Counter(
        run_sql(ingestion_sql.ACCEPTED_LINES, small_dir)["isfraud"].to_pylist()
    )
    quotas = train_quotas(label_counts[0], label_counts[1])
    sizes = {
        "none": quotas[0] + quotas[1],
        "smote": 2 * quotas[0],
        "undersample": 2 * quotas[1],
    }
    oversampled = (
        workspace.sets.read([("smote",)])
        .where("split = 'train'")
        .orderBy("synthetic", "row_id")
        .toPandas()
    )
    links = brute_force.tomek_links(
        oversampled.index, np.stack(oversampled.features), oversampled.label
    )
    sizes["smotetomek"] = sizes["smote"] - 2 * len(links)
    assert set(results) == {
        (strategy, kernel) for strategy in RESAMPLING_STRATEGIES for kernel in KERNELS
    }
    for (strategy, kernel), row in results.items():
        assert (row.test_frauds, row.tn + row.fp) == (
            label_counts[1] - quotas[1],
            label_counts[0] - quotas[0],
        )
        assert row.training_samples == sizes[strategy]
        assert row.roc_auc >= MIN_AUC[kernel] and row.training_time > 0


def test_strategies_share_test_set_without_leakage(grid):
    datasets = grid[1].sets.read().toPandas()
    train = datasets[datasets.split == "train"]
    test = datasets[datasets.split == "test"]
    assert set(test.groupby("row_id").size()) == {4}
    assert not set(test.row_id) & set(train[~train.synthetic].row_id)
    vectors = np.stack(train[train.resampling == "none"].features)
    assert vectors.mean(axis=0) == pytest.approx(0, abs=1e-9)
    assert set(vectors.std(axis=0).round(9)) <= {0, 1}


def test_published_bundles_reproduce_stored_predictions_from_raw_payments(grid):
    results, workspace = grid
    bundles = workspace.bundles.tables().load_all()
    assert {
        bundle.config: json.loads(bundle.metadata_json)["metrics"]["f1_score"]
        for bundle in bundles
    } == {config: row.f1 for config, row in results.items()}
    rescored = {
        row[:2]: row
        for row in score_payments(
            workspace.log.payments(), bundles, ["txn_id"]
        ).collect()
    }
    stored = workspace.predictions.read().collect()
    for row in stored:
        actual = rescored[row.row_id, f"{row.resampling}_{row.kernel}"]
        assert (actual.margin, actual.probability) == pytest.approx(
            (row.margin, row.probability), abs=1e-6
        )
    labels, scores = zip(
        *((row.label, row.probability) for row in stored if row[:2] == ("smote", "rbf"))
    )
    assert results["smote", "rbf"].roc_auc == pytest.approx(
        brute_force.roc_auc(labels, scores)
    )


def test_grid_writes_reports_and_quarantine(grid, grid_folder):
    def read_report(name):
        return list(
            csv.DictReader(
                min(grid_folder.glob(f"reports/{name}/*/*.csv"))
                .read_text()
                .splitlines()
            )
        )

    assert len(read_report("results")) == 16
    assert [row["resampling"] for row in read_report("class_balance")] == [
        "original",
        *RESAMPLING_STRATEGIES,
    ]
    assert not grid[1].log.quarantine().isEmpty()


def assert_bundles_reproduce_the_stored_margins(workspace, payments):
    bundles = workspace.bundles.tables().load_all()
    rescored = {
        row[:2]: row.margin
        for row in score_payments(payments, bundles, ["txn_id"]).collect()
    }
    stored = {
        (row.row_id, "_".join(row[:2])): row.margin
        for row in workspace.predictions.read().collect()
    }
    assert stored and stored == pytest.approx(
        {key: rescored[key] for key in stored}, abs=1e-6
    )
    return stored


def test_retraining_rebuilds_only_stale_artifacts(spark, tiny_dir):
    rows = {
        row[:3]: row for row in training.retrain_after_change(spark, tiny_dir).collect()
    }
    accepted = run_sql(ingestion_sql.ACCEPTED_LINES, tiny_dir).to_pylist()
    rows_per_file = Counter(
        row["file_name"] for row in accepted if row["isfraud"] in (0, 1)
    )
    assert len(rows) == 40
    for (run_no, strategy, kernel), row in rows.items():
        is_linear = kernel == "linear"
        is_shifted = (strategy, kernel) == ("none", "linear")
        expected_reuse = {
            3: (True, True, True),
            4: (True, is_linear, is_linear),
            5: (True, True, not is_shifted),
        }
        assert row[3:6] == expected_reuse.get(run_no, (False, False, False))
        assert row.labelled_rows == rows_per_file.total() - (run_no == 1) * min(
            rows_per_file.values()
        )
        assert row.test_samples == -(-row.labelled_rows // 5)
        if row.predictions_reused:
            assert row[6:] == pytest.approx(rows[run_no - 1, strategy, kernel][6:])
    assert rows[5, "none", "linear"].mean_margin == pytest.approx(
        rows[4, "none", "linear"].mean_margin + 1
    )


def test_prepared_sets_meet_quotas_and_are_reused(spark, small_dir, tmp_path):
    label_counts = Counter(
        row["isfraud"] for row in read_records(small_dir, "payments")
    )
    legit, fraud = train_quotas(label_counts[0], label_counts[1]).values()
    summary = preparation.prepare_training_sets(spark, small_dir, str(tmp_path))
    rows = {row.resampling: row for row in summary.collect()}
    link_count = rows["smotetomek"].links_removed
    assert {name: row[1:5] for name, row in rows.items()} == {
        "none": (legit, fraud, 0, legit + fraud),
        "undersample": (fraud, fraud, 0, 2 * fraud),
        "smote": (legit, legit, 0, 2 * legit),
        "smotetomek": (legit, legit, link_count, 2 * legit - 2 * link_count),
    }
    assert {row[5:] for row in rows.values()} == {
        (label_counts[0] - legit, label_counts[1] - fraud, 27)
    }
    rerun_summary = preparation.prepare_training_sets(spark, small_dir, str(tmp_path))
    assert sorted(rerun_summary.inputFiles()) == sorted(summary.inputFiles())


def test_class_report_warns_for_each_missing_training_set(spark, tiny_dir, caplog):
    with caplog.at_level(logging.WARNING, "ledgersift"):
        preparation.class_distribution_report(spark, tiny_dir)
    assert caplog.messages == ["No training set is stored for the strategy smotetomek"]
