"""Score batch or streaming DataFrames with fitted models, without a shuffle."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from ledgersift.functions.arrays import Batches, to_matrix
from ledgersift.models import Bundle, Classifier
from ledgersift.operators.scaling import Scaler
from ledgersift.runtime import union_all

SCORE_COLUMNS = ("margin", "prediction", "probability")
_SCORE_SCHEMA = "model_name string, margin double, prediction int, probability double"


def score_vectors(
    df: DataFrame,
    classifiers: Mapping[str, Classifier],
    scalers: Mapping[str, Scaler] | None = None,
    wanted: Column | None = None,
) -> DataFrame:
    """Replace ``features`` with ``model_name``, ``margin``, ``prediction`` and ``probability``.

    Each row is scored by every classifier, or only by those named in the array column ``wanted``. A vector is
    serialised to Python once regardless of the number of models, and is scaled only for models with a scaler.
    The prediction is 1 when the margin is positive, even if the probability is below 0.5. Uncalibrated models
    return a null probability.
    """
    passthrough = [field for field in df.schema if field.name != "features"]
    schema = ", ".join(
        [
            *(
                f"`{field.name}` {field.dataType.simpleString()}"
                for field in passthrough
            ),
            _SCORE_SCHEMA,
        ]
    )
    if wanted is not None:
        df = df.withColumn("wanted_models", wanted)
    passthrough_names = [field.name for field in passthrough]
    return df.mapInArrow(
        partial(
            _score_batches, dict(classifiers), dict(scalers or {}), passthrough_names
        ),
        schema,
    )


def score_payments(
    payments: DataFrame,
    bundles: Sequence[Bundle],
    keep_columns: Sequence[Column | str],
    wanted: Column | None = None,
) -> DataFrame:
    """Score raw payments using only the state stored in each bundle, and return ``keep_columns`` with the scores.

    Bundles from the same training run have the same feature state, so they share a single scan of the payments.
    """
    bundles_by_state = defaultdict(list)
    for bundle in bundles:
        bundles_by_state[bundle.preprocessing.feature_state].append(bundle)
    if not bundles_by_state:
        return score_vectors(payments.select(*keep_columns).limit(0), {})
    return union_all(
        score_vectors(
            state.vectors(payments, *keep_columns),
            {bundle.name: bundle.classifier for bundle in state_bundles},
            {bundle.name: bundle.preprocessing.scaler for bundle in state_bundles},
            wanted,
        )
        for state, state_bundles in bundles_by_state.items()
    )


def _score_batches(
    classifiers: Mapping[str, Classifier],
    scalers: Mapping[str, Scaler],
    carried: Sequence[str],
    batches: Batches,
) -> Batches:
    for batch in batches:
        for name, classifier in classifiers.items():
            model_batch = _filter_rows_for_model(batch, name)
            if not model_batch.num_rows:
                continue
            features = to_matrix(model_batch["features"])
            margins = classifier.margins(
                scalers[name].transform_block(features) if name in scalers else features
            )
            calibration = classifier.calibration
            probabilities = (
                calibration.probabilities(margins)
                if calibration
                else pa.nulls(len(margins), pa.float64())
            )
            yield pa.record_batch(
                {column: model_batch[column] for column in carried}
                | {
                    "model_name": pa.repeat(name, len(margins)),
                    "margin": margins,
                    "prediction": (margins > 0).astype(np.int32),
                    "probability": probabilities,
                }
            )


def _filter_rows_for_model(batch: pa.RecordBatch, model_name: str) -> pa.RecordBatch:
    if "wanted_models" not in batch.schema.names:
        return batch
    wanted_models = batch["wanted_models"]
    return batch.take(
        pc.list_parent_indices(wanted_models).filter(
            pc.equal(wanted_models.flatten(), model_name)
        )
    )
