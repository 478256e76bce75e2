"""Helpers for embedding small fitted values in a query plan as literals."""

from __future__ import annotations

import json
import struct
from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def collection_literal(value: object, data_type: str) -> Column:
    """Build one constant column from a small list or dict. ``lit`` would send each element to the JVM separately."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def double_array_literal(spark: SparkSession, values: Sequence[float]) -> Column:
    """Build one literal from a long list of doubles. ``collection_literal`` is reparsed per row on in-memory data."""
    gateway = spark.sparkContext._gateway
    java_array = gateway.new_array(gateway.jvm.double, len(values))
    gateway.jvm.java.nio.ByteBuffer.wrap(
        struct.pack(f">{len(values)}d", *values)
    ).asDoubleBuffer().get(java_array)
    return F.lit(java_array)
