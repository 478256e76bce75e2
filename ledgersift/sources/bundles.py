"""Published model bundles: model and support vector tables, nested JSON metadata, and versioned storage."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgersift.functions.features import FEATURE_NAMES
from ledgersift.functions.grid import grid_sort_keys
from ledgersift.functions.kernels import DEGREE, Kernel
from ledgersift.models import Bundle, Calibration, Classifier, Preprocessing
from ledgersift.operators.features import (
    FeatureState,
    TypeList,
    TypeTable,
    write_type_dictionary,
)
from ledgersift.operators.scaling import Scaler
from ledgersift.runtime import collect_bounded, get_parallelism
from ledgersift.sources.store import StoredTable
from ledgersift.sources.tables import SCHEMAS, read_table

# Loaded models are serialized and sent to every task. These limits cap their size at about 60 MB.
MAX_MODELS = 1_000
MAX_SUPPORT_VECTORS = 250_000

# Optional bundle columns. The defaults are degree 3, balanced class weights and payment types in type_names.
OPTIONAL_COLUMNS = {"degree": "int", "class_weight": "string", "type_table": "string"}

# Metadata JSON schema: (parent object, field name, data type, source expression over the results table).
METADATA_FIELDS = (
    (None, "resampling_strategy", "string", "resampling"),
    (None, "kernel", "string", "kernel"),
    (
        None,
        "training_date",
        "string",
        "left(string(finished_at), length('yyyy-MM-dd HH:mm:ss'))",
    ),
    ("metrics", "accuracy", "double", "accuracy"),
    ("metrics", "precision", "double", "precision"),
    ("metrics", "recall", "double", "recall"),
    ("metrics", "f1_score", "double", "f1"),
    ("metrics", "roc_auc", "double", "roc_auc"),
    ("metrics", "pr_auc", "double", "pr_auc"),
    ("confusion_matrix", "true_positives", "bigint", "tp"),
    ("confusion_matrix", "false_positives", "bigint", "fp"),
    ("confusion_matrix", "true_negatives", "bigint", "tn"),
    ("confusion_matrix", "false_negatives", "bigint", "fn"),
    (None, "training_samples", "bigint", "training_samples"),
    (None, "test_samples", "bigint", "tp + fp + tn + fn"),
    (None, "n_features", "int", "size(feature_columns)"),
)
# JSON types accepted for each data type, as reported by Spark's schema_of_variant.
_JSON_TYPES = {
    "string": "STRING",
    "double": "BIGINT|DECIMAL|DOUBLE",
    "bigint": "BIGINT",
    "int": "BIGINT",
}


class ModelNotFoundError(FileNotFoundError):
    """Raised when no bundle has been published under the requested name."""


@dataclass(frozen=True)
class BundleTables:
    """Model bundles represented as a ``models`` table and a support ``vectors`` table."""

    models: DataFrame
    vectors: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, directory: str) -> BundleTables:
        """Read the ``model_bundles`` and ``support_vectors`` tables from a directory."""
        return cls(
            read_table(spark, directory, "model_bundles"),
            read_table(spark, directory, "support_vectors"),
        )

    def only(self, names: Sequence[str]) -> BundleTables:
        """Filter both tables to the given model names."""
        name_filter = F.col("model_name").isin(list(names))
        return BundleTables(
            self.models.filter(name_filter), self.vectors.filter(name_filter)
        )

    def load(self, name: str) -> Bundle:
        """Load one bundle for scoring."""
        return self.load_all([name])[0]

    def load_all(self, names: Sequence[str] | None = None) -> list[Bundle]:
        """Load the named bundles (all by default) for scoring."""
        models = self._model_rows(names)
        vectors_df = self.only([model.model_name for model in models]).vectors
        vectors_by_model = defaultdict(list)
        for vector in collect_bounded(
            vectors_df, MAX_SUPPORT_VECTORS, "support vectors"
        ):
            vectors_by_model[vector.model_name].append(vector)
        bundles = []
        for model in models:
            vectors = sorted(
                vectors_by_model[model.model_name], key=lambda vector: vector.sv_id
            )
            classifier = to_classifier(
                model, [row.features for row in vectors], [row.coef for row in vectors]
            )
            preprocessing = to_preprocessing(self.models.sparkSession, model)
            bundles.append(
                Bundle(
                    model.model_name,
                    model.resampling,
                    preprocessing,
                    classifier,
                    model.metadata_json,
                )
            )
        return bundles

    def load_preprocessing(self, name: str) -> Preprocessing:
        """Load only a bundle's payment type dictionary, large-amount threshold and scaler."""
        return to_preprocessing(self.models.sparkSession, self._model_rows([name])[0])

    def best_name(self) -> str:
        """Return the name of the bundle with the highest recorded F1. Nulls sort last; grid order breaks ties."""
        ranked = parse_metadata(self.models).orderBy(
            F.desc_nulls_last("metadata.f1_score"), *grid_sort_keys()
        )
        best = ranked.select("model_name").first()
        if best is None:
            raise ModelNotFoundError("No model has been published")
        return best.model_name

    def describe(self) -> DataFrame:
        """Return each model with its parsed ``metadata``, ``support_count`` and ``coef_abs_sum``."""
        vector_stats = self.vectors.groupBy("model_name").agg(
            F.count("*").alias("support_count"),
            F.sum(F.abs("coef")).alias("coef_abs_sum"),
        )
        summary_df = parse_metadata(self.models).join(
            vector_stats, "model_name", "left"
        )
        return summary_df.fillna(0, ["support_count", "coef_abs_sum"])

    def _model_rows(self, names: Sequence[str] | None) -> list[Row]:
        models_df = _with_optional_columns(
            self.models if names is None else self.only(names).models
        )
        rows_by_name = {
            row.model_name: row
            for row in collect_bounded(models_df, MAX_MODELS, "models")
        }
        if missing := sorted(set(names or ()) - set(rows_by_name)):
            raise ModelNotFoundError(f"No model is published as {', '.join(missing)}")
        return [
            rows_by_name[name]
            for name in (sorted(rows_by_name) if names is None else names)
        ]


class BundleStore:
    """Bundle storage partitioned by model name. A model and its vectors are written together for consistency."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        optional_ddl = ", ".join(map(" ".join, OPTIONAL_COLUMNS.items()))
        schema = f"{SCHEMAS['model_bundles']}, {optional_ddl}, sv_id bigint, coef double, features array<double>"
        self._table = StoredTable(spark, root, schema, key=["model_name"])

    def publish(self, bundles: BundleTables) -> None:
        """Upsert bundles by model name. Support vectors without a matching model are ignored."""
        vectors = bundles.vectors.join(bundles.models, "model_name", "left_semi")
        bundles_df = _with_optional_columns(bundles.models).unionByName(
            vectors, allowMissingColumns=True
        )
        self._table.replace(
            bundles_df.repartition(get_parallelism(self._table.spark), "model_name")
        )

    def names(self) -> list[str]:
        """Return the sorted names of the published models."""
        return sorted(name for (name,) in self._table.keys())

    def tables(self, names: Sequence[str] | None = None) -> BundleTables:
        """Read the current version of the named bundles (all by default), scanning only their partitions."""
        if missing := sorted(set(names or ()) - set(self.names())):
            raise ModelNotFoundError(f"No model is published as {', '.join(missing)}")
        return _as_tables(
            self._table.read(None if names is None else [(name,) for name in names])
        )

    def load(self, name: str) -> Bundle:
        """Load one bundle for scoring."""
        return self.load_versioned(name)[0]

    def load_versioned(self, name: str) -> tuple[Bundle, int]:
        """Load one bundle and its version number, which increases with each publish."""
        parts = self._table.parts().get((name,), [])
        return _as_tables(self._table.read_parts(parts)).load(name), parts[-1].version


def _with_optional_columns(models: DataFrame) -> DataFrame:
    missing = {
        name: data_type
        for name, data_type in OPTIONAL_COLUMNS.items()
        if name not in models.columns
    }
    return models.withColumns(
        {name: F.lit(None).cast(data_type) for name, data_type in missing.items()}
    )


def _as_tables(df: DataFrame) -> BundleTables:
    return BundleTables(
        df.filter("sv_id IS NULL").drop("sv_id", "coef", "features"),
        df.filter("sv_id IS NOT NULL").select(
            "sv_id", "model_name", "coef", "features"
        ),
    )


def metadata_json() -> Column:
    """Build the metadata JSON column from a model's results row joined with its bundle."""
    document: dict[str, Any] = {}
    for parent, name, _, source_expr in METADATA_FIELDS:
        (document.setdefault(parent, {}) if parent else document)[name] = source_expr

    def to_struct_sql(fields: dict[str, Any]) -> str:
        members = (
            f"'{name}', {to_struct_sql(v) if isinstance(v, dict) else v}"
            for name, v in fields.items()
        )
        return f"named_struct({', '.join(members)})"

    return F.to_json(
        F.expr(to_struct_sql(document)), {"pretty": "true", "ignoreNullFields": "false"}
    )


def parse_metadata(models: DataFrame) -> DataFrame:
    """Parse ``metadata_json`` into a ``metadata_ok`` flag and a flat ``metadata`` struct.

    Missing or wrongly typed fields are null. All fields are null unless the input is a single valid JSON object.
    """
    # The parser stops after the first JSON value. Wrap it in an array with a sentinel to detect trailing content.
    parsed = models.withColumn(
        "document", F.expr("try_parse_json(concat('[', metadata_json, ', 0]'))")
    )
    validated = parsed.withColumn(
        "metadata_ok",
        F.expr(
            """coalesce(array_size(try_cast(document AS array<variant>)) = 2
                AND startswith(schema_of_variant(try_variant_get(document, '$[0]')), 'OBJECT'), false)"""
        ),
    )
    fields = []
    for parent, name, data_type, _ in METADATA_FIELDS:
        value_sql = (
            f"try_variant_get(document, '$[0].{f'{parent}.' if parent else ''}{name}')"
        )
        is_valid = f"metadata_ok AND schema_of_variant({value_sql}) RLIKE '^({_JSON_TYPES[data_type]})'"
        fields.append(
            f"IF({is_valid}, try_cast({value_sql} AS {data_type}), NULL) AS {name}"
        )
    return validated.withColumn(
        "metadata", F.expr(f"struct({', '.join(fields)})")
    ).drop("document")


def to_preprocessing(spark: SparkSession, row: Row) -> Preprocessing:
    """Deserialize preprocessing state from a row in the ``preprocessing_record`` format."""
    if tuple(name.lower() for name in row.feature_columns) != FEATURE_NAMES:
        raise ValueError(
            "The model was trained on other features, or on features in another order"
        )
    types = (
        TypeTable.read(spark, row.type_table)
        if row.type_table
        else TypeList(tuple(row.type_names))
    )
    return Preprocessing(
        FeatureState(types, row.large_amount),
        Scaler(tuple(row.scaler_mean), tuple(row.scaler_scale)),
    )


def preprocessing_record(
    spark: SparkSession, preprocessing: Preprocessing, directory: str
) -> dict[str, Any]:
    """Serialize the type dictionary, threshold, feature order and scaler to a record keyed by bundle column.

    A dictionary too large to inline is written under ``directory``, and the record holds its path.
    """
    types = preprocessing.feature_state.types
    is_inline = isinstance(types, TypeList)
    return {
        "type_names": list(types.names) if is_inline else None,
        "type_table": (
            None if is_inline else write_type_dictionary(spark, types, directory)
        ),
        "large_amount": preprocessing.feature_state.large_amount,
        "feature_columns": list(FEATURE_NAMES),
        "scaler_mean": list(preprocessing.scaler.mean),
        "scaler_scale": list(preprocessing.scaler.scale),
    }


def to_classifier(
    row: Row, vectors: Sequence[Sequence[float]], coefs: Sequence[float]
) -> Classifier:
    """Deserialize a classifier from the fields produced by ``classifier_record``."""
    return Classifier(
        Kernel(row.kernel, row.gamma, row.degree or DEGREE),
        np.array(vectors) if vectors else np.empty((0, len(FEATURE_NAMES))),
        np.array(coefs),
        row.intercept,
        (
            None
            if row.prob_slope is None
            else Calibration(row.prob_slope, row.prob_intercept)
        ),
        row.class_weight or Classifier.class_weight,
    )


def classifier_record(classifier: Classifier) -> dict[str, Any]:
    """Serialize a classifier to a record keyed by bundle column, plus its ``vectors`` and ``coefs``."""
    prob_slope, prob_intercept = classifier.calibration or (None, None)
    return {
        "kernel": classifier.kernel.name,
        "gamma": classifier.kernel.gamma,
        "intercept": classifier.intercept,
        "degree": classifier.kernel.degree,
        "class_weight": classifier.class_weight,
        "prob_slope": prob_slope,
        "prob_intercept": prob_intercept,
        "vectors": classifier.vectors.tolist(),
        "coefs": classifier.coefs.tolist(),
    }
