"""Rebalance the two classes of a training set with undersampling, SMOTE and Tomek link removal.

A training set has a unique ``row_id``, a ``label`` of 0 or 1 and scaled ``features``.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.draws import SEED, choice, uniform
from ledgersift.operators.neighbors import mutual_neighbors, nearest_neighbors
from ledgersift.operators.sampling import ExactSampler
from ledgersift.runtime import BROADCAST_BYTES, materialize, task_count_for_rows

NEIGHBORS = 5
NEW_ROWS_PER_TASK = 500_000


class ClassSizes(NamedTuple):
    """The minority label (1 on a tie) and the row counts of both classes."""

    minority_label: int
    minority: int
    majority: int

    @classmethod
    def from_counts(cls, counts: Mapping[int, int]) -> ClassSizes:
        """Determine the minority and majority classes from the row counts per label."""
        legit_count = counts.get(0, 0)
        fraud_count = counts.get(1, 0)
        return (
            cls(1, fraud_count, legit_count)
            if fraud_count <= legit_count
            else cls(0, legit_count, fraud_count)
        )


def class_sizes(train_df: DataFrame) -> ClassSizes:
    """Count the rows in each class."""
    legit_count, fraud_count = train_df.selectExpr(
        "count_if(label = 0)", "count_if(label = 1)"
    ).first()
    return ClassSizes.from_counts({0: legit_count, 1: fraud_count})


def minority_neighbors(
    train_df: DataFrame, k: int = NEIGHBORS, slack: float = 0.0
) -> DataFrame:
    """Find each minority row's ``k`` nearest neighbours within its class; see ``nearest_neighbors``."""
    return nearest_neighbors(
        train_df.filter(F.col("label") == class_sizes(train_df).minority_label),
        k,
        slack,
    )


def undersample(train_df: DataFrame, seed: int = SEED) -> DataFrame:
    """Keep all minority rows and sample an equal number of majority rows without replacement."""
    sampler = ExactSampler(train_df, "row_id", "undersample", seed, stratum="label")
    sizes = ClassSizes.from_counts(sampler.sizes)
    if not sizes.minority:
        raise ValueError("Undersampling needs rows of both classes")
    return sampler.sample(sizes.minority)


def smote(train_df: DataFrame, k: int = NEIGHBORS, seed: int = SEED) -> DataFrame:
    """Add synthetic minority rows until the classes are balanced (Chawla et al., 2002).

    Each new row is interpolated, by a uniform random fraction ``gap``, between a random minority row
    (``base_id``) and one of its ``k`` nearest minority neighbours (``neighbor_id``). New rows are flagged
    ``synthetic`` and numbered from 1.
    """
    spark = train_df.sparkSession
    sizes = class_sizes(train_df)
    if sizes.minority <= k:
        raise ValueError(
            f"SMOTE with {k} neighbours needs {k + 1} minority rows, not {sizes.minority}"
        )
    minority_df = materialize(
        train_df.filter(F.col("label") == sizes.minority_label).select(
            "row_id", "features"
        )
    )
    num_features = len(minority_df.first().features)

    segments_df = _neighbor_segments(minority_df, k, seed)
    segment_count = sizes.minority * k
    segment_bytes = segment_count * (16 * num_features + 100)
    num_synthetic = sizes.majority - sizes.minority
    draws_df = spark.range(
        1,
        num_synthetic + 1,
        numPartitions=task_count_for_rows(spark, num_synthetic, NEW_ROWS_PER_TASK),
    ).select(
        F.col("id").alias("row_id"),
        choice(segment_count, "id", "smote segment", seed).alias("segment"),
        uniform("id", "smote gap", seed).alias("gap"),
    )
    interpolation_sql = ", ".join(
        f"base[{i}] + gap * (neighbor[{i}] - base[{i}])" for i in range(num_features)
    )
    synthetic_df = draws_df.join(
        segments_df.hint("broadcast" if segment_bytes <= BROADCAST_BYTES else "merge"),
        "segment",
    )
    return synthetic_df.selectExpr(
        "true AS synthetic",
        "row_id",
        f"{sizes.minority_label} AS label",
        "base_id",
        "neighbor_id",
        "gap",
        f"array({interpolation_sql}) AS features",
    ).unionByName(
        train_df.selectExpr("false AS synthetic", "row_id", "label", "features"),
        allowMissingColumns=True,
    )


def _neighbor_segments(minority_df: DataFrame, k: int, seed: int) -> DataFrame:
    """Return every (minority row, neighbour) pair with both vectors and a zero-based ``segment`` index."""
    base_df = ExactSampler(minority_df, "row_id", "smote base", seed).shuffled("place")
    # A neighbour at distance 0 has the same vector as the base row. Using the base row's id as the join key
    # avoids skew when many duplicate rows share the same few neighbours.
    pairs_df = base_df.join(nearest_neighbors(minority_df, k), "row_id").selectExpr(
        f"place * {k} + neighbor_rank - 1 AS segment",
        "row_id AS base_id",
        "neighbor_id",
        "features AS base",
        "IF(distance = 0, row_id, neighbor_id) AS end_id",
    )
    return pairs_df.join(
        minority_df.selectExpr("row_id AS end_id", "features AS neighbor"), "end_id"
    ).drop("end_id")


def tomek_links(train_df: DataFrame, slack: float = 0.0) -> DataFrame:
    """Find pairs of ``fraud_id`` and ``legit_id`` that are mutual nearest neighbours (Tomek, 1976).

    Every link includes a minority row, so the neighbour search starts only from that class.
    """
    minority_label = class_sizes(train_df).minority_label
    id_cols = ["fraud_id", "legit_id"]
    links_df = mutual_neighbors(train_df, F.col("label") == minority_label, slack)
    return links_df.toDF(
        *(id_cols if minority_label == 1 else reversed(id_cols)), "distance"
    ).select(*id_cols, "distance")


def mark_tomek_links(balanced: DataFrame) -> DataFrame:
    """Add a ``kept`` flag to materialized ``smote`` output, set to false for both rows of every Tomek link.

    Distance ties are broken in favour of original rows, then by the lower id.
    """
    max_original_id = (
        balanced.filter("NOT synthetic").agg(F.max("row_id")).first()[0] or 0
    )
    indexed_df = balanced.withColumn(
        "point_id", F.expr(f"row_id + IF(synthetic, {max_original_id}L, 0)")
    )
    links_df = tomek_links(
        indexed_df.selectExpr("point_id AS row_id", "label", "features")
    )
    linked_ids_df = links_df.selectExpr(
        "explode(array(fraud_id, legit_id)) AS point_id", "false AS kept"
    )
    return (
        indexed_df.join(linked_ids_df, "point_id", "left")
        .fillna({"kept": True})
        .drop("point_id")
    )


def remove_tomek_links(balanced: DataFrame) -> DataFrame:
    """Remove both rows of every Tomek link from materialized ``smote`` output."""
    return mark_tomek_links(balanced).filter("kept").drop("kept")
