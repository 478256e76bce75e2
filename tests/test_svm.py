import numpy as np
import pytest

from ledgersift.functions.kernels import Kernel
from ledgersift.models import ConvergenceError
from ledgersift.operators import blocks, hinge, svm
from ledgersift.operators.calibration import fit_calibrations_by_key
from ledgersift.operators.feature_maps import FeatureMap, compute_gammas, identity_map
from ledgersift.operators.svm import SvmSpec, Trainer
from ledgersift.queries import inputs, training
from tests import brute_force
from tests.support import assert_near_expectation, prepared_arrays, make_train_df


def objective(vectors, labels, weights, intercept):
    hinge_losses = np.maximum(0, 1 - (2 * labels - 1) * (vectors @ weights + intercept))
    return weights @ weights / 2 + brute_force.balanced_costs(labels) @ hinge_losses


def make_concentric_circles(num_rows=600):
    angles = np.linspace(0, 2 * np.pi, num_rows)
    labels = (np.arange(num_rows) % 6 == 0).astype(int)
    return (
        np.column_stack([np.cos(angles), np.sin(angles)])
        * np.where(labels, 1, 3)[:, None],
        labels,
    )


@pytest.mark.parametrize("c, weight", [(0.1, 0.4), (1.0, 1.0)])
def test_linear_fit_finds_known_optimum(spark, c, weight):
    (fit,) = Trainer(make_train_df(spark, [[1], [-1], [-1], [-1]], [1, 0, 0, 0])).fit(
        [SvmSpec("linear", c)]
    )
    assert fit.classifier.weights == pytest.approx([weight], abs=0.01)


def test_linear_objective_is_within_one_percent_of_minimum(spark, small_dir):
    _, vectors, labels = prepared_arrays(small_dir, "train")
    rows = sorted(training.svm_linear(spark, small_dir).collect())
    fitted_objective = objective(
        vectors, labels, np.array([row.coefficient for row in rows]), rows[0].intercept
    )
    *_, min_objective = brute_force.exact_svm(vectors @ vectors.T, labels)
    assert rows[0].training_samples == len(labels)
    assert rows[0].objective == pytest.approx(fitted_objective, rel=1e-9)
    assert min_objective <= fitted_objective <= 1.01 * min_objective


def test_linear_objective_is_near_minimum_on_separable_data(spark):
    labels = (np.arange(2000) % 25 == 0).astype(int)
    vectors = np.random.default_rng(11).normal(size=(2000, 27))
    vectors[:, 0] += 8 * labels
    (fit,) = Trainer(make_train_df(spark, vectors, labels)).fit([SvmSpec()])
    *_, min_objective = brute_force.exact_svm(vectors @ vectors.T, labels)
    assert min_objective <= fit.objective <= 1.01 * min_objective


@pytest.mark.parametrize(
    "kernel, query", [("rbf", training.svm_rbf), ("poly", training.svm_poly)]
)
def test_kernel_fit_approximates_exact_svm(spark, small_dir, kernel, query):
    _, vectors, labels = prepared_arrays(small_dir, "train")
    test_ids, test_vectors, test_labels = prepared_arrays(small_dir, "test")
    gamma = 1 / (27 * vectors.var())
    coefs, intercept, _ = brute_force.exact_svm(
        brute_force.kernel_matrix(kernel, gamma, vectors, vectors), labels
    )
    exact_margins = (
        brute_force.kernel_matrix(kernel, gamma, test_vectors, vectors) @ coefs
        + intercept
    )

    results = query(spark, small_dir).orderBy("row_id").toPandas()
    assert results.row_id.tolist() == test_ids.tolist()
    assert results.gamma[0] == pytest.approx(gamma)
    assert (results.prediction == (results.margin > 0)).all()
    assert (results.prediction == (exact_margins > 0)).mean() >= 0.98
    assert brute_force.roc_auc(test_labels, results.margin) >= 0.85
    assert brute_force.roc_auc(test_labels, results.prediction) >= 0.8


def test_sigmoid_fit_meets_holdout_auc_threshold(spark, small_dir):
    results = training.svm_sigmoid(spark, small_dir).toPandas()
    assert brute_force.roc_auc(results.label, results.margin) >= 0.85


def test_rbf_separates_concentric_circles_but_linear_does_not(spark):
    vectors, labels = make_concentric_circles()
    linear_fit, rbf_fit = Trainer(make_train_df(spark, vectors, labels)).fit(
        [SvmSpec("linear"), SvmSpec("rbf")]
    )
    assert ((rbf_fit.classifier.margins(vectors) > 0) == labels).all()
    assert brute_force.roc_auc(labels, linear_fit.classifier.margins(vectors)) < 0.6


def test_tree_aggregation_produces_same_model(spark, monkeypatch):
    vectors, labels = make_concentric_circles()
    trainer = Trainer(make_train_df(spark, vectors, labels))
    (direct_fit,) = trainer.fit([SvmSpec("rbf")])
    monkeypatch.setattr(svm, "MIN_ROWS_PER_TASK", 80)
    monkeypatch.setattr(hinge, "SUMS_PER_TASK", 2)
    monkeypatch.setattr(hinge, "MAX_COLLECTED_SUMS", 0)
    (tree_agg_fit,) = trainer.fit([SvmSpec("rbf")])
    assert tree_agg_fit.classifier.margins(vectors) == pytest.approx(
        direct_fit.classifier.margins(vectors), abs=1e-6
    )


def test_warm_start_on_sample_reaches_same_objective(spark, small_dir, monkeypatch):
    df = inputs.read_unbalanced_train(spark, small_dir)
    specs = [SvmSpec(kernel) for kernel in ("linear", "rbf", "poly")]
    expected = [fit.objective for fit in Trainer(df).fit(specs)]
    monkeypatch.setattr(svm, "MAX_ROWS_PER_TASK", 1)
    assert [
        fit.objective for fit in Trainer(df, rehearsal_rows=300).fit(specs)
    ] == pytest.approx(expected, rel=0.01)


def test_large_dataset_skips_warm_start_by_default(spark, monkeypatch):
    monkeypatch.delattr(hinge, "_thin")
    train_df = spark.range(400_000).selectExpr(
        "id AS row_id", "int(id % 2) AS label", "array(id % 2 * 2D - 1) AS features"
    )
    (fit,) = Trainer(train_df).fit([SvmSpec()])
    assert fit.classifier.weights == pytest.approx([1], abs=0.01)


def test_objective_includes_all_rows_but_few_are_remapped_after_first_scan(
    spark, monkeypatch
):
    mapped_row_count = spark.sparkContext.accumulator(0)

    class CountingFeatureMap(FeatureMap):
        def transform_block(self, block, out=None):
            mapped_row_count.add(len(block))
            return FeatureMap.transform_block(self, block, out)

    monkeypatch.setattr(
        svm,
        "identity_map",
        lambda width: CountingFeatureMap(**vars(identity_map(width))),
    )
    labels = np.arange(40_000) % 2
    vectors = np.random.default_rng(12).normal(size=(len(labels), 2)) + labels[:, None]
    (fit,) = Trainer(make_train_df(spark, vectors, labels)).fit([SvmSpec()])
    fitted_objective = objective(
        vectors, labels, fit.classifier.weights, fit.classifier.intercept
    )
    assert fit.objective == pytest.approx(fitted_objective, rel=1e-9)
    assert len(labels) <= mapped_row_count.value < 1.5 * len(labels)


def test_each_scan_evaluates_kernel_once_per_row(monkeypatch):
    vectors, labels = make_concentric_circles(3000)
    draws = np.random.default_rng(13).random(len(labels))
    masks = enumerate([labels == 0, labels == 1])
    packed = list(
        blocks.pack(
            blocks.Block(y, 0, vectors[mask], draws[mask], np.ones(mask.sum()))
            for y, mask in masks
        )
    )
    feature_map = FeatureMap(
        Kernel("rbf", 0.5), vectors[::11], np.eye(len(vectors[::11]))
    )
    mapped = feature_map.transform_block(vectors)
    problem = hinge.Problem(feature_map, SvmSpec().costs(*np.bincount(labels)))
    state = hinge._DescentState(problem, [np.zeros(feature_map.width + 1)])
    row_counts = []
    factors_fn = Kernel._factors

    def factors_spy(kernel, rows, landmarks):
        row_counts.append(len(rows))
        return factors_fn(kernel, rows, landmarks)

    monkeypatch.setattr(Kernel, "_factors", factors_spy)
    for scan_count in range(1, 5):
        (sums,) = hinge._compute_partition_sums({0: state}, packed)
        state.advance(state.solve(np.frombuffer(sums["sums"][0].as_py())))
        assert sum(row_counts) == scan_count * len(labels)
    assert state.objective == pytest.approx(
        objective(mapped, labels, state.best[:-1], state.best[-1]), rel=1e-9
    )


def test_block_packing_round_trip_preserves_rows(spark):
    df = spark.range(5 * blocks.ROWS_PER_BLOCK, numPartitions=1).selectExpr(
        "int(id % 50 = 0) AS label",
        "int(id % 3) AS fold",
        "array(id / 7, -1D) AS features",
        "id / 1e5 AS draw",
    )
    unpacked = list(blocks.unpack_blocks(blocks.pack_blocks(df).toArrow().to_batches()))
    actual_rows = [
        (*block[:2], *row)
        for block in unpacked
        for row in zip(block.features.tolist(), block.draws)
    ]
    assert sorted(actual_rows) == sorted(map(tuple, df.collect()))
    assert max(len(block.draws) for block in unpacked) == blocks.ROWS_PER_BLOCK


def test_unconverged_fit_raises_convergence_error(spark, monkeypatch):
    monkeypatch.setattr(hinge, "MAX_SCANS", 2)
    with pytest.raises(ConvergenceError):
        Trainer(make_train_df(spark, *make_concentric_circles())).fit([SvmSpec("rbf")])


@pytest.mark.parametrize(
    "vectors, labels",
    [
        ([[1, 0], [0, 1]], [0, 1]),
        ([[0, 0]] * 30, [0] * 25 + [1] * 5),
        ([[i / 10, 1] for i in range(40)] + [[1e6, -1e6]], [0] * 40 + [1]),
    ],
    ids=["two rows", "all zero", "one distant fraud"],
)
def test_degenerate_datasets_produce_finite_calibrated_models(spark, vectors, labels):
    specs = [SvmSpec(kernel) for kernel in ("linear", "rbf", "poly", "sigmoid")]
    for fit in Trainer(make_train_df(spark, vectors, labels)).fit(
        specs, calibrate=True
    ):
        margins = fit.classifier.margins(np.array(vectors, dtype=float))
        assert np.isfinite([*margins, *fit.classifier.calibration]).all()
        assert fit.seconds > 0


def test_rejects_invalid_training_data_and_hyperparameters(spark):
    with pytest.raises(ValueError, match="both classes"):
        Trainer(make_train_df(spark, [[1], [2]], [0, 0])).fit([SvmSpec()])
    with pytest.raises(ValueError, match="finite"):
        Trainer(make_train_df(spark, [[1], [np.nan]], [0, 1])).fit([SvmSpec()])
    with pytest.raises(ValueError, match="equally long"):
        Trainer(make_train_df(spark, [[1], [2, 3]], [0, 1])).fit([SvmSpec("rbf")])
    for invalid_params in (
        {"kernel": "laplace"},
        {"c": 0},
        {"gamma": "big"},
        {"gamma": -1.0},
        {"degree": 0},
        {"class_weight": ""},
    ):
        with pytest.raises(ValueError):
            SvmSpec(**invalid_params)


def test_gamma_heuristics_use_variance_of_all_feature_values(spark):
    gammas = compute_gammas(make_train_df(spark, [[1, 2], [3, -1]], [0, 1])).first()
    assert (gammas.gamma_scale, gammas.gamma_auto) == pytest.approx((0.2285714, 0.5))


def test_calibration_uses_out_of_fold_margins(spark, small_dir):
    results = training.svm_calibrated(spark, small_dir).orderBy("row_id").toPandas()
    train = results[results.split == "train"]
    test = results[results.split == "test"]
    ids, vectors, labels = prepared_arrays(small_dir, "train")
    assert test.fold.isna().all()
    assert_near_expectation(np.bincount(train.fold.astype(int)), [len(train) / 5] * 5)

    holdout = (train.fold == 3).to_numpy()
    (fold_fit,) = Trainer(
        make_train_df(spark, vectors[~holdout], labels[~holdout], ids[~holdout])
    ).fit([SvmSpec()])
    assert train.margin[holdout].to_numpy() == pytest.approx(
        fold_fit.classifier.margins(vectors[holdout]), abs=1e-6
    )

    slope = results.slope[0]
    intercept = results.intercept[0]
    _, gradient = brute_force.platt_gradient(labels, train.margin, slope, intercept)
    assert gradient == pytest.approx([0, 0], abs=1e-9)
    assert results.probability.to_numpy() == pytest.approx(
        1 / (1 + np.exp(-(slope * results.margin + intercept)))
    )
    assert slope > 0 and brute_force.roc_auc(test.label, test.probability) >= 0.85


def test_blockwise_calibration_matches_rowwise_scoring(spark, monkeypatch):
    trainer = Trainer(make_train_df(spark, *make_concentric_circles()))
    with monkeypatch.context() as patch:
        patch.delattr(svm, "score_vectors")
        fits = trainer.fit([SvmSpec("rbf"), SvmSpec("poly", degree=2)], calibrate=True)
    expected = fit_calibrations_by_key(
        svm.out_of_fold_margins(trainer.rows, fits), "fit_no"
    )
    for fit_index, fit in enumerate(fits):
        assert fit.classifier.calibration == pytest.approx(
            expected[fit_index], rel=1e-7
        )


def test_feature_map_approximates_rbf_kernel(spark, small_dir):
    results = (
        training.rbf_feature_map(spark, small_dir)
        .where("split = 'test'")
        .orderBy("row_id")
        .toPandas()
    )
    _, vectors, _ = prepared_arrays(small_dir, "test")
    mapped = np.stack(results.mapped)
    errors = mapped @ mapped.T - brute_force.kernel_matrix(
        "rbf", results.gamma[0], vectors, vectors
    )
    assert mapped.shape[1] <= 512
    assert np.sqrt((errors**2).mean()) < 0.02
