"""Fit the feature engineering state and use it to derive feature vectors."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.functions.features import FEATURE_NAMES, feature, feature_array
from ledgersift.functions.literals import collection_literal
from ledgersift.operators.ordering import interpolated_quantile, running_totals
from ledgersift.runtime import concurrently, lookup_join, materialize, create_small_df

# A payment is large if its amount exceeds this quantile.
LARGE_AMOUNT_QUANTILE = 0.95

MAX_LISTED_TYPES = 256
TYPE_CODE_SCHEMA = "txn_type string, type_code int"


@dataclass(frozen=True)
class TypeList:
    """A sorted dictionary of payment types, small enough to inline in the query plan."""

    names: tuple[str, ...]

    def encode(self, payments: DataFrame) -> DataFrame:
        """Add ``type_code``. Null and unseen types get a code equal to the dictionary size."""
        type_names = collection_literal(self.names, "array<string>")
        position = F.coalesce(F.array_position(type_names, F.col("txn_type")), F.lit(0))
        return payments.withColumn(
            "type_code", F.pmod(position - 1, F.lit(len(self.names) + 1)).cast("int")
        )


@dataclass(frozen=True)
class TypeTable:
    """A sorted dictionary of any size, stored as a lookup table of ``txn_type`` and ``type_code``."""

    codes: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> TypeTable:
        """Read a dictionary written by ``write_type_dictionary``."""
        return cls(spark.read.schema(TYPE_CODE_SCHEMA).parquet(path))

    def encode(self, payments: DataFrame) -> DataFrame:
        """Add ``type_code``. Null and unseen types get a code equal to the dictionary size."""
        return lookup_join(payments, self.codes, "txn_type").fillna(
            {"type_code": self.codes.count()}
        )


@dataclass(frozen=True)
class FeatureState:
    """Fitted feature state: the type dictionary and the large-amount threshold."""

    types: TypeList | TypeTable
    large_amount: float | None

    def derive(
        self,
        payments: DataFrame,
        *passthrough_cols: Column | str,
        repaired: bool = True,
    ) -> DataFrame:
        """Return ``passthrough_cols`` and one named column per unscaled feature."""
        encoded_df = with_large_amount_threshold(
            self.types.encode(payments), self.large_amount
        )
        return encoded_df.select(
            *passthrough_cols,
            *(feature(name, repaired=repaired) for name in FEATURE_NAMES),
        )

    def vectors(
        self, payments: DataFrame, *passthrough_cols: Column | str
    ) -> DataFrame:
        """Return ``passthrough_cols`` and the unscaled ``features`` vector."""
        return assemble_features(self.derive(payments, *passthrough_cols))


def assemble_features(df: DataFrame) -> DataFrame:
    """Replace the named feature columns with a single ``features`` vector."""
    return df.withColumn("features", feature_array()).drop(*FEATURE_NAMES)


def fit_type_dictionary(payments: DataFrame) -> TypeList | TypeTable:
    """Assign zero-based codes to the distinct non-null payment types, in code-point order."""
    types_df = payments.select("txn_type").dropna().distinct()
    type_rows = types_df.take(MAX_LISTED_TYPES + 1)
    if len(type_rows) <= MAX_LISTED_TYPES:
        return TypeList(tuple(sorted(row.txn_type for row in type_rows)))
    sorted_df = types_df.orderBy("txn_type").selectExpr(
        "*", "monotonically_increasing_id() AS place", "1 AS types"
    )
    indexed_df = running_totals(sorted_df, [], "place", ["types"])
    return TypeTable(
        materialize(
            indexed_df.selectExpr("txn_type", "int(running_types - 1) AS type_code")
        )
    )


def write_type_dictionary(
    spark: SparkSession, types: TypeList | TypeTable, folder: str
) -> str:
    """Write a dictionary as a new table of ``txn_type`` and ``type_code`` under ``folder``, and return its path."""
    if isinstance(types, TypeList):
        records = [
            {"txn_type": name, "type_code": code}
            for code, name in enumerate(types.names)
        ]
        types = TypeTable(create_small_df(spark, records, TYPE_CODE_SCHEMA).coalesce(1))
    path = f"{folder}/{uuid.uuid4().hex}"
    types.codes.write.parquet(path)
    return path


def fit_large_amount_threshold(payments: DataFrame) -> float | None:
    """Return the exact large-amount threshold, or None if no payment has an amount."""
    return interpolated_quantile(payments, "amount", LARGE_AMOUNT_QUANTILE)


def with_large_amount_threshold(
    payments: DataFrame, threshold: float | None
) -> DataFrame:
    """Add the threshold as the ``large_amount`` column."""
    return payments.withColumn("large_amount", F.lit(threshold).cast("double"))


def fit_feature_state(payments: DataFrame) -> FeatureState:
    """Fit the type dictionary and the large-amount threshold concurrently. Each reads a single column."""
    types, threshold = concurrently(
        payments.sparkSession,
        [
            lambda: fit_type_dictionary(payments),
            lambda: fit_large_amount_threshold(payments),
        ],
    )
    return FeatureState(types, threshold)


def build_feature_table(
    payments: DataFrame, state: FeatureState, folder: str
) -> DataFrame:
    """Build a table with each payment's id, unscaled feature columns and label.

    The type dictionary is written under ``folder``. Its path and the threshold are stored in column metadata.
    """
    df = state.derive(payments, "txn_id", "isfraud").selectExpr(
        "txn_id", *FEATURE_NAMES, "isfraud AS label"
    )
    df = df.withMetadata(
        "type_encoded",
        {
            "type_table": write_type_dictionary(
                payments.sparkSession, state.types, folder
            )
        },
    )
    return df.withMetadata(
        "is_large_transaction", {"large_amount": repr(state.large_amount)}
    )


def filter_labelled(payments: DataFrame) -> DataFrame:
    """Keep payments labelled legitimate or fraudulent, and add the class as ``label``."""
    return payments.filter("isfraud IN (0, 1)").withColumn("label", F.col("isfraud"))
