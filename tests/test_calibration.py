from collections import defaultdict

import numpy as np
import pytest

from ledgersift.models import ConvergenceError
from ledgersift.operators import calibration
from ledgersift.operators.calibration import fit_calibrations_by_key, fit_calibrations
from ledgersift.queries.training import calibrate_platt
from ledgersift.runtime import create_small_df
from tests.brute_force import platt_gradient
from tests.support import read_records


def scores(spark, cases):
    rows = [
        {"model": model, "label": int(label), "margin": margin}
        for model, (labels, margins) in cases.items()
        for label, margin in zip(labels, margins)
    ]
    return create_small_df(spark, rows, "model string, label int, margin double")


def calibrate(spark, cases):
    return {
        row.model: row
        for row in fit_calibrations(scores(spark, cases), ["model"]).collect()
    }


def test_calibrates_small_and_degenerate_inputs(spark):
    fitted = calibrate(
        spark,
        {
            "separable": ([0, 0, 0, 1, 1, 1], [-2.0, -1.0, -0.5, 1.0, 2.0, None]),
            "one label": ([0, 0], [1.0, 2.0]),
            "one margin": ([0, 0, 1], [0.1] * 3),
            "no margins": ([0, 1], [None, None]),
        },
    )
    assert {model: (row.slope, row.intercept) for model, row in fitted.items()} == {
        "separable": pytest.approx((0.8208, -0.3229), abs=1e-4),
        "one label": pytest.approx((0, np.log(1 / 3))),
        "one margin": pytest.approx((0, np.log(7 / 11))),
    }


def test_converges_at_any_margin_scale(spark):
    rng = np.random.default_rng(8)
    labels = (rng.random(3000) < 0.05).astype(int)
    margins = rng.normal(3 * labels - 2)
    cases = {
        "plain": margins,
        "tiny": margins * 1e-7,
        "shifted": margins + 1e6,
        "reversed": -margins,
    }
    fitted = calibrate(
        spark,
        {
            name: (labels, values)
            for name, values in (cases | {"wild": margins**9}).items()
        },
    )
    slope = fitted["plain"].slope
    assert [fitted[name].slope for name in cases] == pytest.approx(
        [slope, slope * 1e7, slope, -slope], rel=1e-7
    )
    _, gradient = platt_gradient(
        labels, margins**9, fitted["wild"].slope, fitted["wild"].intercept
    )
    assert gradient == pytest.approx([0, 0], abs=1e-7)


def test_margin_limit_only_changes_fit_for_models_with_outliers(spark):
    labels = [0] * 90 + [1] * 10
    margins = [-1.0] * 90 + [1.0] * 10
    cases = {
        "good": (labels, margins),
        "outlier": ([*labels, 0], [*margins, 1e5]),
        "bad": (labels, margins[::-1]),
    }
    optimum = {
        model: pytest.approx((row.slope, row.intercept))
        for model, row in calibrate(spark, cases).items()
    }
    exact, limited = (
        fit_calibrations_by_key(scores(spark, cases), "model", limit)
        for limit in (None, 3)
    )
    assert exact == optimum
    assert exact["outlier"].slope < 0 < limited["outlier"].slope
    assert (
        limited["good"] == optimum["good"]
        and limited["bad"] == optimum["bad"]
        and limited["bad"].slope < 0
    )


def test_raises_when_calibration_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(calibration, "MAX_STEPS", 1)
    with pytest.raises(ConvergenceError):
        calibrate(spark, {"hurried": ([0, 0, 1, 0, 1], [-2.0, -1.0, 0.0, 0.5, 3.0])})


def test_query_finds_optimum_for_every_stored_model(spark, small_dir):
    predictions_by_model = defaultdict(dict)
    for row in read_records(small_dir, "stored_predictions"):
        if row["margin"] is not None:
            predictions_by_model[row["resampling"], row["kernel"]][row["txn_id"]] = (
                row["label"],
                row["margin"],
            )
    fitted = calibrate_platt(spark, small_dir).collect()
    assert sorted(row[:2] for row in fitted) == sorted(predictions_by_model)
    for row in fitted:
        labels, margins = zip(*predictions_by_model[row[:2]].values())
        loss, gradient = platt_gradient(labels, margins, row.slope, row.intercept)
        assert (row.fraud_count, row.legit_count) == (labels.count(1), labels.count(0))
        assert row.log_loss == pytest.approx(loss, rel=1e-10)
        assert gradient == pytest.approx([0, 0], abs=1e-10)
