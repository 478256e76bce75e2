"""Training queries: individual classifiers, the full experiment grid, and hyperparameter studies."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.functions.features import FEATURE_NAMES
from ledgersift.functions.grid import CONFIG_COLUMNS
from ledgersift.functions.metrics import CONFUSION_CELLS
from ledgersift.operators import svm
from ledgersift.operators.calibration import fit_calibrations
from ledgersift.operators.feature_maps import compute_gammas
from ledgersift.operators.features import filter_labelled
from ledgersift.operators.scoring import score_vectors
from ledgersift.operators.svm import SvmSpec, Trainer
from ledgersift.plans import studies, training
from ledgersift.plans.cross_validation import cross_validate
from ledgersift.plans.experiment import Step, train_from_csv
from ledgersift.plans.reports import RESULT_COLUMNS
from ledgersift.plans.settings import Settings
from ledgersift.plans.workspace import Workspace
from ledgersift.queries import inputs
from ledgersift.runtime import new_scratch_path, create_small_df, union_all
from ledgersift.sources.payment_csv import validate_lines, file_headers
from ledgersift.sources.tables import read_table

_REUSE_COLUMNS = ("data_reused", "model_reused", "predictions_reused")
_METRIC_COLUMNS = ("test_samples", "test_frauds", *CONFUSION_CELLS, "f1", "roc_auc")


def train_experiment_grid(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Train, evaluate and publish models for four kernels and four resampling strategies from raw CSV lines."""
    results = train_from_csv(
        read_table(spark, sf_dir, "csv_lines"), inputs.workspace(spark, output)
    )
    return results.select(
        *RESULT_COLUMNS, "training_samples", "test_samples", "test_frauds", "n_features"
    )


def resume_experiment_grid(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Interrupt a two-kernel run, resume it, and report which artifacts were reused."""
    lines = read_table(spark, sf_dir, "csv_lines")
    root = output or new_scratch_path(spark, "workspace")
    settings = Settings(kernels=("linear", "rbf"))
    train_from_csv(
        lines,
        Workspace(spark, root),
        settings,
        stop_after=Step("model", "smote", "linear"),
    )
    return train_from_csv(lines, Workspace(spark, root), settings).select(
        *CONFIG_COLUMNS, *_REUSE_COLUMNS, *_METRIC_COLUMNS, "training_time"
    )


def retrain_after_change(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run the training pipeline five times in one workspace to show that only stale artifacts are rebuilt.

    Run 1 omits the smallest labelled file, run 2 ingests it as late-arriving data, and run 3 replays it.
    Run 4 changes gamma. Before run 5, one stored model's intercept is increased.
    """
    lines = read_table(spark, sf_dir, "csv_lines")
    workspace = inputs.workspace(spark, output)
    accepted = validate_lines(lines.distinct(), file_headers(lines)).filter(
        "status = 'accepted'"
    )
    smallest_file = (
        filter_labelled(accepted)
        .groupBy("file_name")
        .count()
        .orderBy("count", "file_name")
        .take(1)
    )
    is_late = F.col("file_name").isin([row.file_name for row in smallest_file])

    def run(run_no: int, batch_df: DataFrame, settings: Settings) -> DataFrame:
        results = train_from_csv(batch_df, workspace, settings)
        margins = (
            workspace.predictions.read()
            .groupBy(*CONFIG_COLUMNS)
            .agg(F.avg("margin").alias("mean_margin"))
        )
        return results.join(margins, list(CONFIG_COLUMNS)).selectExpr(
            f"{run_no} AS run_no",
            *CONFIG_COLUMNS,
            *_REUSE_COLUMNS,
            f"{filter_labelled(workspace.log.payments()).count()}L AS labelled_rows",
            *_METRIC_COLUMNS,
            "mean_margin",
        )

    baseline = Settings(kernels=("linear", "rbf"))
    late_df = lines.filter(is_late)
    low_gamma = replace(baseline, gamma=0.001)
    runs = [
        run(1, lines.filter(~is_late), baseline),
        run(2, late_df, baseline),
        run(3, late_df, baseline),
        run(4, late_df, low_gamma),
    ]
    training.shift_intercept(("none", "linear"), 1.0, workspace)
    return union_all([*runs, run(5, late_df, low_gamma)])


def cross_validate_grid(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run stratified five-fold cross-validation for all sixteen configurations from raw CSV lines."""
    payment_log = inputs.workspace(spark, output).log
    payment_log.ingest(read_table(spark, sf_dir, "csv_lines"))
    return cross_validate(payment_log.payments())


def train_from_prepared(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Fit, store and evaluate all four kernels on each stored prepared dataset."""
    return training.train_from_prepared(
        read_table(spark, sf_dir, "prepared_rows"), inputs.workspace(spark, output)
    )


def class_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute balanced class weights for each stored training set."""
    return svm.class_weights(
        read_table(spark, sf_dir, "prepared_rows").filter("split = 'train'"),
        ["resampling"],
    )


def kernel_gamma(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the ``scale`` and ``auto`` gamma values for each stored training set."""
    return compute_gammas(
        read_table(spark, sf_dir, "prepared_rows").filter("split = 'train'"),
        ["resampling"],
    )


def svm_linear(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a class-weighted linear SVM on the unbalanced training set and return its coefficients."""
    trainer = Trainer(inputs.read_unbalanced_train(spark, sf_dir))
    (fit,) = trainer.fit([SvmSpec("linear")])
    summary = {
        "intercept": fit.classifier.intercept,
        "training_samples": trainer.row_count,
        "objective": fit.objective,
    }
    coefficients = [
        {"position": position, "feature": name, "coefficient": weight, **summary}
        for position, (name, weight) in enumerate(
            zip(FEATURE_NAMES, fit.classifier.weights)
        )
    ]
    schema = """position int, feature string, coefficient double,
        intercept double, training_samples bigint, objective double"""
    return create_small_df(spark, coefficients, schema)


def svm_rbf(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a class-weighted SVM with an RBF kernel and return its test margins."""
    return _test_margins(spark, sf_dir, "rbf")


def svm_poly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a class-weighted SVM with a cubic polynomial kernel and return its test margins."""
    return _test_margins(spark, sf_dir, "poly")


def svm_sigmoid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a class-weighted SVM with a sigmoid kernel and return its test margins."""
    return _test_margins(spark, sf_dir, "sigmoid")


def svm_calibrated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return fraud probabilities from a linear SVM calibrated on its out-of-fold margins."""
    df = inputs.read_unbalanced_set(spark, sf_dir).select(
        "row_id", "split", "label", "features"
    )
    trainer = Trainer(df.filter("split = 'train'"))
    fits = trainer.fit([SvmSpec("linear")], calibrate=True)
    slope, intercept = fits[0].classifier.calibration
    with_folds = trainer.rows.unionByName(
        df.filter("split = 'test'"), allowMissingColumns=True
    )
    return svm.out_of_fold_margins(with_folds, fits).select(
        "row_id",
        "split",
        "label",
        "fold",
        "margin",
        F.lit(slope).alias("slope"),
        F.lit(intercept).alias("intercept"),
        (1 / (1 + F.exp(-(slope * F.col("margin") + intercept)))).alias("probability"),
        "prediction",
    )


def calibrate_platt(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit Platt scaling for each stored model to map its margins to fraud probabilities."""
    return fit_calibrations(inputs.predictions(spark, sf_dir, "margin"), CONFIG_COLUMNS)


def rbf_feature_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each row to a low-dimensional vector whose dot products approximate the RBF kernel."""
    feature_map = Trainer(inputs.read_unbalanced_train(spark, sf_dir)).feature_map(
        SvmSpec("rbf")
    )
    gamma = F.lit(feature_map.kernel.gamma).alias("gamma")
    mapped = feature_map.column().alias("mapped")
    return inputs.read_unbalanced_set(spark, sf_dir).select(
        "row_id", "split", "label", gamma, mapped
    )


def tune_c_and_gamma(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a 3x3 grid search over C and gamma for the RBF kernel, evaluated on a single test set."""
    return studies.tune_c_and_gamma(inputs.read_unbalanced_set(spark, sf_dir))


def compare_poly_degrees(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Compare test margins and metrics for polynomial kernels of degree 2, 3 and 4."""
    return studies.compare_degrees(
        inputs.read_unbalanced_set(spark, sf_dir),
        output or new_scratch_path(spark, "degrees"),
    )


def compare_weighting_and_calibration(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Compare linear models with and without class weights, each with and without probability calibration."""
    output_dir = output or new_scratch_path(spark, "weighting")
    return studies.compare_weighting_and_calibration(
        inputs.read_unbalanced_set(spark, sf_dir), output_dir
    )


def sample_size_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare linear model performance on 10,000 payments, 100,000 payments and the full dataset."""
    return studies.sample_size_sweep(read_table(spark, sf_dir, "payments"))


def out_of_time_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a linear model on the earliest 80% of the payment log and evaluate it on the remainder."""
    return studies.out_of_time_validation(read_table(spark, sf_dir, "payments"))


def _test_margins(spark: SparkSession, sf_dir: str, kernel: str) -> DataFrame:
    (fit,) = Trainer(inputs.read_unbalanced_train(spark, sf_dir)).fit([SvmSpec(kernel)])
    test_df = (
        inputs.read_unbalanced_set(spark, sf_dir)
        .filter("split = 'test'")
        .select("row_id", "label", "features")
    )
    gamma = F.lit(fit.classifier.kernel.gamma).alias("gamma")
    return score_vectors(test_df, {kernel: fit.classifier}).select(
        "row_id", "label", gamma, "margin", "prediction"
    )
