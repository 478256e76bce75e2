"""Naming and sort order for the experiment grid of (resampling strategy, kernel) configurations."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgersift.functions.literals import collection_literal

# Resampling strategies and kernels, in execution and reporting order.
RESAMPLING_STRATEGIES = ("none", "smote", "undersample", "smotetomek")
KERNELS = ("linear", "rbf", "poly", "sigmoid")

CONFIG_COLUMNS = ("resampling", "kernel")


def config_name() -> Column:
    """Return a row's configuration name, such as ``smote_rbf``."""
    return F.concat_ws("_", *CONFIG_COLUMNS)


def config_in(configs: Iterable[Sequence[str]]) -> Column:
    """Return whether a row's configuration is one of the given (strategy, kernel) pairs."""
    return config_name().isin(["_".join(config) for config in configs])


def position_in(names: Sequence[str], column: str) -> Column:
    """Return the one-based index of a column's value in ``names``, or null if it is not found."""
    return F.nullif(
        F.array_position(collection_literal(names, "array<string>"), F.col(column)),
        F.lit(0),
    ).cast("int")


def grid_sort_keys() -> list[Column]:
    """Return sort keys that order by strategy, then by kernel, with unknown names last."""
    return [
        position_in(RESAMPLING_STRATEGIES, "resampling").asc_nulls_last(),
        F.asc("resampling"),
        position_in(KERNELS, "kernel").asc_nulls_last(),
        F.asc("kernel"),
    ]
