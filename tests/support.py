"""Helpers for building test rows and comparing results."""

import math

import duckdb
import numpy as np
import pyarrow.parquet as pq
from pyspark import TaskContext

from ledgersift.runtime import create_small_df
from ledgersift.sources.tables import SCHEMAS

TRAIN_SCHEMA = "row_id bigint, label int, features array<double>"


def run_sql(sql, data_dir):
    """Run a DuckDB query over the Parquet tables in a directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def read_records(data_dir, table_name):
    """Read a Parquet table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns and rows, ignoring row order and floating-point noise."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_columns = [field.name for field in expected.schema if field.type != "double"]

    def sort_key(row):
        return repr([row[name] for name in sort_columns])

    for got, want in zip(
        sorted(actual.to_pylist(), key=sort_key),
        sorted(expected.to_pylist(), key=sort_key),
    ):
        mismatches = {
            name: (got[name], want[name])
            for name in want
            if not _is_close(got[name], want[name])
        }
        assert not mismatches, want


def _is_close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b and type(a) is type(b)


def make_train_df(spark, vectors, labels, ids=None):
    """Build a training DataFrame from a feature matrix and its labels."""
    ids = range(len(vectors)) if ids is None else ids
    rows = [
        {
            "row_id": int(row_id),
            "label": int(label),
            "features": [float(value) for value in vector],
        }
        for row_id, label, vector in zip(ids, labels, vectors)
    ]
    return create_small_df(spark, rows, TRAIN_SCHEMA)


def prepared_arrays(data_dir, split, resampling="none"):
    """Return the IDs, feature vectors and labels for one split of a prepared dataset, sorted by ID."""
    rows = [
        row
        for row in read_records(data_dir, "prepared_rows")
        if (row["resampling"], row["split"]) == (resampling, split)
    ]
    rows.sort(key=lambda row: row["row_id"])
    return tuple(
        np.array([row[name] for row in rows])
        for name in ("row_id", "features", "label")
    )


def assert_near_expectation(observed, expected, num_std=5):
    """Assert that counts are within `num_std` standard deviations of expected, skipping expected counts below 25."""
    observed, expected = np.broadcast_arrays(observed, expected)
    mask = expected >= 25
    assert mask.any()
    assert (np.abs(observed - expected) <= num_std * np.sqrt(expected))[mask].all()


def inject_task_failures(spark, monkeypatch):
    """Make partition 0 of every mapInArrow call fail once after yielding its output. Return a retry accumulator."""
    df_class = type(spark.range(0))
    original_map_in_arrow = df_class.mapInArrow
    retries = spark.sparkContext.accumulator(0)

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            context = TaskContext.get()
            if (context.partitionId(), context.attemptNumber()) == (0, 0):
                raise OSError("the executor was lost")
            retries.add(context.attemptNumber())

        return original_map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(df_class, "mapInArrow", flaky_map_in_arrow)
    return retries
