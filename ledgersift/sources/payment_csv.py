"""Line numbering, parsing and validation for payment CSV exports with header rows.

Files may differ in column order and contain extra columns, and every invalid line must be reported with its
location and rejection reason. Spark's CSV reader supports neither, so lines are split with string functions
and joined to the header of their own file.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from ledgersift.runtime import lookup_join, materialize

# The ten payment columns as (table column name, CSV header name, data type).
COLUMNS = (
    ("step", "step", "int"),
    ("txn_type", "type", "string"),
    ("amount", "amount", "double"),
    ("nameorig", "nameOrig", "string"),
    ("oldbalanceorg", "oldbalanceOrg", "double"),
    ("newbalanceorig", "newbalanceOrig", "double"),
    ("namedest", "nameDest", "string"),
    ("oldbalancedest", "oldbalanceDest", "double"),
    ("newbalancedest", "newbalanceDest", "double"),
    ("isfraud", "isFraud", "int"),
)
COLUMN_NAMES = tuple(name for name, _, _ in COLUMNS)

# Field values that are parsed as null.
NULL_TOKENS = ("", "NaN", "NA", "NULL")
REJECTION_REASONS = ("bad_header", "bad_shape", "bad_number")

# Casts also accept forms such as 1.5d, Infinity or a leading tab. Restricting input to these characters
# limits them to plain integers and decimals.
_NUMBER_CHARACTERS = {"int": "0-9 +-", "double": "0-9.eE +-"}
# A quote is special only at the start of a field. Possessive quantifiers keep matching linear in the length of a line.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'
# Given one field per line, matches from an opening or doubled quote to the next quote, which may also be doubled.
_QUOTED_SEGMENT_PATTERN = r'(?:(?<![^\n])"|\G(?<=""))([^"\n]*+)"("?)'


class Delivery(NamedTuple):
    """Deduplicated ``lines`` (``file_name``, ``line_no``, ``line_text``) and their ``files`` with nullable headers."""

    lines: DataFrame
    files: DataFrame

    @classmethod
    def of(cls, lines: DataFrame) -> Delivery:
        """Build a delivery from numbered lines, which may contain duplicates."""
        file_names = lines.select("file_name").distinct()
        return cls(
            lines.distinct(), file_names.join(file_headers(lines), "file_name", "left")
        )


def read_text_splits(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Read the files under ``path`` as lines, each with its file path and input split offset."""
    return reader.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )


def number_lines(splits: DataFrame) -> Delivery:
    """Number the lines from ``read_text_splits`` within each file, without copying or shuffling their text.

    The first scan counts the lines in each split and extracts the headers. Reading the returned lines triggers
    a second scan, which fails if the splits or lines have changed.
    """
    lines = splits.withColumns(
        {
            "split": F.xxhash64("file_name", "split_start"),
            "read": F.monotonically_increasing_id(),
        }
    )
    header_candidate = F.when(
        (F.col("split_start") == 0) & F.col("line_text").contains(COLUMNS[-1][1]),
        _strip_carriage_return(),
    )
    split_stats = materialize(
        lines.groupBy(
            "file_name", "split_start", "split", header_candidate.alias("header")
        )
        .agg(F.min("read").alias("first"), F.max("read").alias("last"))
        .groupBy("file_name", "split_start", "split")
        .agg(
            F.min_by("header", "first").alias("header"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
        .withColumn(
            "last_line",
            F.expr("sum(last - first + 1)").over(
                Window.partitionBy("file_name").orderBy("split_start")
            ),
        )
    )
    numbered_lines = lookup_join(
        lines, split_stats.select("split", "first", "last", "last_line"), "split"
    ).selectExpr(
        "file_name",
        """IF(read BETWEEN first AND last, last_line + (read - last),
            raise_error(concat('The input changed while it was read, at ', file_name))) AS line_no""",
        "line_text",
    )
    return Delivery(
        numbered_lines,
        split_stats.filter("split_start = 0").select("file_name", "header"),
    )


def file_headers(lines: DataFrame) -> DataFrame:
    """Return the ``header`` of each file that has one."""
    first_lines = lines.filter((F.col("line_no") == 1) & has_text())
    return first_lines.select(
        "file_name", _strip_carriage_return().alias("header")
    ).distinct()


def has_text() -> Column:
    """Return a predicate that is true when a line contains more than its line ending."""
    return F.coalesce(~F.col("line_text").isin("", "\r"), F.lit(False))


def validate_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Add the ten typed payment columns and a ``status`` to every line.

    The status is the first match among ``header``, ``blank``, ``bad_header`` (the header is missing or
    lacks a payment column), ``bad_shape`` (an unclosed quote, or a field count that differs from the header's),
    ``bad_number`` and ``accepted``. Extra columns in ``lines`` and ``headers`` are passed through.
    """
    lines_with_layout = lookup_join(lines, _parse_header_layouts(headers), "file_name")
    passthrough_cols = [
        name for name in lines_with_layout.columns if name not in ("width", "places")
    ]
    raw_cols = (
        _null_if_missing(f"get(fields, get(places, {i}) - 1)").alias(name)
        for i, name in enumerate(COLUMN_NAMES)
    )
    typed_cols = (
        F.col(f"texts.{name}").try_cast(dtype).alias(name) for name, _, dtype in COLUMNS
    )
    parsed_lines = lines_with_layout.withColumn("text", _strip_carriage_return())
    for name, expr in {
        "fields": _parse_fields(F.col("text")),
        "texts": F.struct(*raw_cols),
        "typed": F.struct(*typed_cols),
    }.items():
        parsed_lines = parsed_lines.withColumn(name, _force_codegen_split(expr))
    status = (
        F.when(F.col("line_no") == 1, "header")
        .when(~has_text(), "blank")
        .when(F.col("places").isNull(), "bad_header")
        .when(F.expr("fields IS NULL OR size(fields) != width"), "bad_shape")
        .when(_has_invalid_number("int") | _has_invalid_number("double"), "bad_number")
        .otherwise("accepted")
    )
    # The generator blocks predicate pushdown. Without it, each filter would repeat all the parsing many times.
    result_struct = F.struct(
        *(F.col(f"typed.{name}") for name in COLUMN_NAMES), status.alias("status")
    )
    return parsed_lines.select(*passthrough_cols, F.inline(F.array(result_struct)))


def validation_report(lines: DataFrame) -> DataFrame:
    """Count the accepted, skipped, rejected (by reason) and redelivered lines in each file."""
    deduplicated_lines = lines.groupBy("file_name", "line_no", "line_text").agg(
        F.count("*").alias("deliveries")
    )
    status = F.col("status")
    has_nulls = F.expr(" OR ".join(f"{name} IS NULL" for name in COLUMN_NAMES))
    return (
        validate_lines(deduplicated_lines, file_headers(lines))
        .groupBy("file_name")
        .agg(
            F.count_if(status != "header").alias("data_lines"),
            *(
                F.count_if(status == name).alias(name)
                for name in ("blank", *REJECTION_REASONS, "accepted")
            ),
            F.count_if((status == "accepted") & has_nulls).alias("incomplete"),
            F.sum(F.col("deliveries") - 1).alias("redelivered"),
            F.min(F.when(status.isin(*REJECTION_REASONS), F.col("line_no"))).alias(
                "first_rejected_line"
            ),
        )
    )


def _parse_header_layouts(headers: DataFrame) -> DataFrame:
    """Parse each header into ``width`` and ``places`` (1-based payment column positions, null if any is missing)."""
    positions = F.expr(
        f"array({', '.join(f'int(array_position(names, {header!r}))' for _, header, _ in COLUMNS)})"
    )
    layout = {
        "width": F.size("names"),
        "places": F.when(F.array_min(positions) > 0, positions),
    }
    return (
        headers.withColumn("names", _parse_fields(F.col("header")))
        .withColumns(layout)
        .drop("header", "names")
    )


def _strip_carriage_return() -> Column:
    return F.expr(
        r"IF(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"
    )


def _parse_fields(text: Column) -> Column:
    """Split a line into unquoted fields, or null if a quote is unclosed. Avoids lambdas, which prevent codegen."""
    newline_delimited = F.regexp_replace(
        F.concat(text, F.lit(",")), f"({_FIELD_PATTERN}),", "$1\n"
    )
    unquoted_fields = F.regexp_extract_all(
        F.regexp_replace(newline_delimited, _QUOTED_SEGMENT_PATTERN, "$1$2"),
        F.lit(r"([^\n]*+)\n"),
        1,
    )
    is_well_formed = text.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    return F.when(~text.contains('"'), F.split(text, ",")).when(
        is_well_formed, unquoted_fields
    )


def _force_codegen_split(expr: Column) -> Column:
    """Force ``expr`` into its own generated method without changing its value.

    Spark extracts a repeated subexpression into a separate method, and the JVM only JIT-compiles short methods.
    """
    return F.element_at(F.array(expr, expr), 1)


def _null_if_missing(field: str) -> Column:
    """Replace null tokens with null. ``IN`` would make the generated method too long to compile."""
    return F.expr(
        f"IF(find_in_set({field}, '{','.join(NULL_TOKENS)}') = 0, {field}, NULL)"
    )


def _has_invalid_number(dtype: str) -> Column:
    """Return a predicate that is true when any field of this numeric type is neither a valid number nor null."""
    typed_to_raw = {
        f"typed.{name}": f"texts.{name}"
        for name, _, column_dtype in COLUMNS
        if column_dtype == dtype
    }
    failed_casts = [
        f"{typed_col} IS NULL AND {raw_col} IS NOT NULL"
        for typed_col, raw_col in typed_to_raw.items()
    ]
    has_invalid_chars = f"concat_ws('', {', '.join(typed_to_raw.values())}) RLIKE '[^{_NUMBER_CHARACTERS[dtype]}]'"
    return F.expr(" OR ".join([*failed_casts, has_invalid_chars]))
