from collections import Counter

import numpy as np
import pytest

from ledgersift.operators.features import filter_labelled
from ledgersift.operators.importance import permutation_importance
from ledgersift.operators.sampling import stratified_folds
from ledgersift.queries import ingestion_sql, inputs, serving, training
from ledgersift.sources.tables import read_table
from tests import brute_force
from tests.support import prepared_arrays, read_records, run_sql


def test_grid_search_evaluates_nine_models_and_flags_best(spark, small_dir):
    rows = training.tune_c_and_gamma(spark, small_dir).collect()
    _, vectors, _ = prepared_arrays(small_dir, "train")
    *_, test_labels = prepared_arrays(small_dir, "test")
    gammas = {"scale": 1 / (27 * vectors.var()), "auto": 1 / 27, "0.001": 0.001}
    assert sorted(row[:2] for row in rows) == sorted(
        (c, gamma) for c in (0.1, 1, 10) for gamma in gammas
    )
    for row in rows:
        assert row.gamma == pytest.approx(gammas[row.gamma_setting])
        assert (row.test_samples, row.test_frauds) == (
            len(test_labels),
            test_labels.sum(),
        )
        assert row.roc_auc >= 0.8
    best = min(
        rows,
        key=lambda row: (-row.f1, row.c_value, list(gammas).index(row.gamma_setting)),
    )
    assert [row for row in rows if row.is_best] == [best]


def test_sweep_uses_exact_sample_sizes(spark, small_dir):
    labelled_count = sum(
        row["isfraud"] in (0, 1) for row in read_records(small_dir, "payments")
    )
    rows = training.sample_size_sweep(spark, small_dir).collect()
    assert dict(row[:2] for row in rows) == {
        "10000": 10_000,
        "100000": labelled_count,
        "all": labelled_count,
    }
    for row in rows:
        assert (
            row.test_samples
            == -(-row.sample_rows // 5)
            == row.tp + row.fp + row.tn + row.fn
        )
        assert row.roc_auc >= 0.85 and row.training_time > 0


def test_out_of_time_validation_fits_only_on_rows_up_to_cutoff(spark, small_dir):
    txns = [
        row
        for row in read_records(small_dir, "payments")
        if row["isfraud"] in (0, 1) and row["step"] is not None
    ]
    cutoff = np.quantile([row["step"] for row in txns], 0.8, method="inverted_cdf")
    train_amounts = np.array(
        [row["amount"] for row in txns if row["step"] <= cutoff], dtype=float
    )
    test_labels = [row["isfraud"] for row in txns if row["step"] > cutoff]
    (row,) = training.out_of_time_validation(spark, small_dir).collect()
    assert row[:2] == pytest.approx(
        (cutoff, np.nanquantile(train_amounts, 0.95)), rel=1e-12
    )
    assert row[2:5] == (len(train_amounts), len(test_labels), sum(test_labels))
    assert row.roc_auc >= 0.85


def test_each_poly_degree_approximates_exact_svm(spark, small_dir):
    _, vectors, labels = prepared_arrays(small_dir, "train")
    test_ids, test_vectors, test_labels = prepared_arrays(small_dir, "test")
    gamma = 1 / (27 * vectors.var())
    results = (
        training.compare_poly_degrees(spark, small_dir).orderBy("row_id").toPandas()
    )
    assert set(results.degree) == {2, 3, 4}
    for degree, group in results.groupby("degree"):
        coefs, intercept, _ = brute_force.exact_svm(
            (gamma * vectors @ vectors.T) ** degree, labels
        )
        exact_margins = (gamma * test_vectors @ vectors.T) ** degree @ coefs + intercept
        assert group.row_id.tolist() == test_ids.tolist()
        assert (group.prediction == (exact_margins > 0)).mean() >= 0.95
        assert degree != 2 or np.median(np.abs(group.margin - exact_margins)) <= 0.1
        assert group.roc_auc.unique() == pytest.approx(
            [brute_force.roc_auc(test_labels, group.margin)]
        )
        assert (
            min(group.roc_auc.min(), brute_force.roc_auc(test_labels, group.prediction))
            >= 0.8
        )


def test_weighting_changes_optimum_and_calibration_only_adds_probabilities(
    spark, small_dir
):
    _, vectors, labels = prepared_arrays(small_dir, "train")
    _, test_vectors, test_labels = prepared_arrays(small_dir, "test")
    rows = {
        row[:2]: row
        for row in training.compare_weighting_and_calibration(
            spark, small_dir
        ).collect()
    }
    assert len(rows) == 4
    for class_weight in ("balanced", "none"):
        baseline = rows[class_weight, False]
        calibrated = rows[class_weight, True]
        *_, min_objective = brute_force.exact_svm(
            vectors @ vectors.T, labels, balanced=class_weight == "balanced"
        )
        margins = test_vectors @ baseline.coefficients + baseline.intercept
        probabilities = (
            1
            + np.tanh((calibrated.prob_slope * margins + calibrated.prob_intercept) / 2)
        ) / 2
        assert min_objective <= baseline.objective <= 1.01 * min_objective
        assert (baseline.tp, baseline.tp + baseline.fp) == (
            test_labels[margins > 0].sum(),
            (margins > 0).sum(),
        )
        assert [*calibrated.coefficients, *calibrated[3:13]] == pytest.approx(
            [*baseline.coefficients, *baseline[3:13]], abs=1e-9
        )
        assert baseline[13:16] == (None, None, None)
        assert calibrated.brier == pytest.approx(
            np.mean((probabilities - test_labels) ** 2)
        )
        assert calibrated.brier <= 0.03 and baseline.roc_auc >= 0.85


def test_stratified_folds_have_exact_sizes_regardless_of_partitioning(spark):
    df = spark.range(110).selectExpr("id AS txn_id", "int(id < 7) AS label")
    assignments = sorted(stratified_folds(df, 5).collect())
    sizes = Counter((row.label, row.fold) for row in assignments)
    assert [[sizes[label, fold] for fold in range(5)] for label in (0, 1)] == [
        [21, 21, 21, 20, 20],
        [2, 2, 1, 1, 1],
    ]
    assert assignments == sorted(stratified_folds(df.repartition(7), 5).collect())


def test_cross_validation_resamples_only_training_folds(spark, small_dir):
    label_counts = Counter(
        run_sql(ingestion_sql.ACCEPTED_LINES, small_dir)["isfraud"].to_pylist()
    )
    test_legit, test_fraud = (
        label_counts[label] // 5 + (np.arange(5) < label_counts[label] % 5)
        for label in (0, 1)
    )
    train_sizes = {
        "none": label_counts[0] + label_counts[1] - test_legit - test_fraud,
        "undersample": 2 * (label_counts[1] - test_fraud),
        "smote": 2 * (label_counts[0] - test_legit),
    }
    results = training.cross_validate_grid(spark, small_dir).orderBy("fold").toPandas()
    assert len(results) == 80
    for (strategy, kernel), group in results.groupby(["resampling", "kernel"]):
        assert (group.test_frauds == test_fraud).all() and (
            group.test_samples == test_legit + test_fraud
        ).all()
        removed_counts = (
            train_sizes.get(strategy, train_sizes["smote"]) - group.training_samples
        )
        assert removed_counts.isin(
            range(0, 100 if strategy == "smotetomek" else 1, 2)
        ).all()
        assert np.allclose(
            group[["mean_f1", "std_f1"]], [group.f1.mean(), group.f1.std(ddof=0)]
        )
        assert group.roc_auc.mean() >= {"poly": 0.8, "sigmoid": 0.7}.get(kernel, 0.85)


def test_permutation_importance_matches_numpy_reference(spark, tiny_dir):
    payments_df = read_table(spark, tiny_dir, "payments")
    bundle = inputs.load_live_bundle(spark, tiny_dir)
    pdf = bundle.preprocessing.feature_state.vectors(
        filter_labelled(payments_df), "label"
    ).toPandas()
    vectors = bundle.preprocessing.scaler.transform_block(np.stack(pdf.features))
    is_fraud = pdf.label.to_numpy() == 1
    rng = np.random.default_rng(0)

    def count_tp_fp(feature_index=None):
        shuffled = np.where(
            np.arange(27) == feature_index, rng.permutation(vectors), vectors
        )
        is_flagged = bundle.classifier.margins(shuffled) > 0
        return (is_flagged & is_fraud).sum(), (is_flagged & ~is_fraud).sum()

    rows = sorted(serving.permutation_importance(spark, tiny_dir).collect())
    assert rows == sorted(
        permutation_importance(payments_df.repartition(5), bundle).collect()
    )
    assert [row.position for row in rows] == list(range(27)) and max(
        row.importance for row in rows
    ) > 0.02
    for row in rows:
        trials = np.array([count_tp_fp(row.position) for _ in range(30)])
        assert (
            np.abs(trials.mean(0) - (row.tp, row.fp)) <= 5 * trials.std(0) + 1
        ).all()
        assert (row.row_count, row.tp + row.fn) == (len(pdf), is_fraud.sum())
        assert row.base_f1 == pytest.approx(
            2 * count_tp_fp()[0] / (sum(count_tp_fp()) + is_fraud.sum())
        )
    assert {
        row.importance
        for row in permutation_importance(payments_df.limit(0), bundle).collect()
    } == {0}
