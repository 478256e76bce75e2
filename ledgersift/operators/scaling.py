"""Standardise feature vectors to mean 0 and population standard deviation 1."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.features import FEATURE_NAMES, explode_features

# Multiplying by this power of two is exact, and lets even the largest values be squared and summed.
OVERFLOW_SCALE_FACTOR = 2.0**-560


@dataclass(frozen=True)
class Scaler:
    """The mean and scale of every position in the vector."""

    mean: tuple[float, ...]
    scale: tuple[float, ...]

    def transform(
        self, rows: DataFrame, columns: Sequence[str] = FEATURE_NAMES
    ) -> DataFrame:
        """Standardise the named columns, which are given in vector order."""
        scaled = {
            name: f"({name} - double('{mean}')) * double('{1 / scale}') AS {name}"
            for name, mean, scale in zip(columns, self.mean, self.scale, strict=True)
        }
        return rows.selectExpr(
            *(scaled.get(name, f"`{name}`") for name in rows.columns)
        )

    def transform_block(self, block: np.ndarray) -> np.ndarray:
        """Standardise a block of vectors inside a task."""
        return (block - self.mean) * np.reciprocal(self.scale)


def feature_statistics(rows: DataFrame) -> DataFrame:
    """Per ``position`` of ``features``: ``row_count``, ``mean`` and ``scale``, for a table or a stream.

    A constant feature gets scale 1, so that it is centred but not blown up.
    """
    value = F.col("value")
    is_constant = F.min(value) == F.max(value)
    mean, deviation = (
        F.when(F.abs(moment(value)) < math.inf, moment(value)).otherwise(
            moment(value * OVERFLOW_SCALE_FACTOR) / OVERFLOW_SCALE_FACTOR
        )
        for moment in (F.avg, F.stddev_pop)
    )
    return (
        rows.select(explode_features())
        .groupBy("position")
        .agg(
            F.count("*").alias("row_count"),
            F.when(is_constant, F.min(value)).otherwise(mean).alias("mean"),
            F.when(is_constant | (deviation == 0), 1.0)
            .otherwise(deviation)
            .alias("scale"),
        )
    )


def fit_scaler(train: DataFrame, width: int = len(FEATURE_NAMES)) -> Scaler:
    """Fit a scaler to vectors of ``width`` features. Without rows it changes nothing."""
    mean, scale = [0.0] * width, [1.0] * width
    for row in feature_statistics(train).collect():
        mean[row.position], scale[row.position] = row.mean, row.scale
    return Scaler(tuple(mean), tuple(scale))
