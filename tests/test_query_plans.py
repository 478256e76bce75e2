"""Check the physical plan properties that the library relies on to scale."""

import re

import pytest
from ledgersift.operators.scoring import score_payments
from ledgersift.queries import (
    evaluation,
    features,
    ingestion,
    inputs,
    preparation,
    rebalancing,
    training,
)
from ledgersift.sources.payment_csv import (
    Delivery,
    validate_lines,
    number_lines,
    read_text_splits,
)
from ledgersift.sources.tables import read_table
from tests.awkward_tables import HEADER

# The JVM interprets larger methods instead of JIT-compiling them, which makes a stage several times slower.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def live_scores(spark, folder):
    return score_payments(
        read_table(spark, folder, "payments"),
        [inputs.load_live_bundle(spark, folder)],
        ["txn_id"],
    )


@pytest.mark.parametrize(
    "query",
    [
        features.feature_matrix,
        preparation.sample_exact,
        rebalancing.undersample,
        live_scores,
    ],
)
def test_row_level_transforms_do_not_shuffle(spark, tiny_dir, plan_of, query):
    plan = plan_of(query(spark, tiny_dir))
    assert "Exchange" not in plan and "from_json" not in plan


def test_scans_use_column_pruning_and_predicate_pushdown(spark, tiny_dir, plan_of):
    assert "struct<txn_id:bigint,step:int>" in plan_of(
        features.time_features(spark, tiny_dir), "formatted"
    )
    plan = plan_of(training.class_weights(spark, tiny_dir), "formatted")
    assert "EqualTo(split,train)" in plan and "features" not in plan


def test_score_windows_are_partitioned_by_range(spark, tiny_dir, plan_of):
    plan = plan_of(evaluation.threshold_curve(spark, tiny_dir))
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    score_windows = [window for window in windows if "threshold" in window]
    assert score_windows and all("range_no" in window for window in score_windows)


@pytest.mark.parametrize(
    "query",
    [preparation.scaler_fit, features.feature_drift, ingestion.csv_validation_report],
)
def test_generated_methods_stay_under_jit_size_limit(spark, tiny_dir, plan_of, query):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", plan_of(query(spark, tiny_dir), "codegen")
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert max(map(int, sizes)) < MAX_JIT_METHOD_BYTES


def test_csv_parsing_uses_whole_stage_codegen_without_shuffle(spark, tmp_path, plan_of):
    (tmp_path / "export.csv").write_text(f"{HEADER}\n")
    batch = number_lines(read_text_splits(spark.read, str(tmp_path)))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(validate_lines(*batch))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert "FileScan text" in plan and " Exchange" not in plan
    assert len(re.findall(r"\*\(\d+\) Project", plan)) == plan.count("Project")


def test_filtering_validated_lines_does_not_repeat_parsing(spark, tiny_dir, plan_of):
    validated_df = validate_lines(
        *Delivery.of(read_table(spark, tiny_dir, "csv_lines"))
    )
    filtered_df = validated_df.filter("status = 'accepted' AND isfraud = 1")
    assert plan_of(filtered_df, "formatted").count("split(") == plan_of(
        validated_df, "formatted"
    ).count("split(")
