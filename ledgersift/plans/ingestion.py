"""Ingest raw CSV lines into a typed payments table, quarantining invalid lines with a rejection reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgersift.runtime import (
    get_parallelism,
    default_settings,
    lookup_join,
    materialize,
    working_tables,
)
from ledgersift.sources.payment_csv import (
    COLUMN_NAMES,
    Delivery,
    validate_lines,
    has_text,
    number_lines,
    read_text_splits,
)
from ledgersift.sources.store import StoredTable
from ledgersift.sources.tables import SCHEMAS

# A payment ID holds the file number in its high bits and the line number in this many low bits.
LINE_BITS = 39
NUMBERING_TASKS = 16

_LINE_KEY = ["file_name", "line_no"]
_FILE_REGISTRY_SCHEMA = (
    "file_name string, header string, file_no bigint, lot bigint, header_revision int"
)
_VALIDATED_LINES_SCHEMA = f"""
    outcome string, lot bigint, file_name string, line_no bigint, revision int, digest bigint,
    {SCHEMAS["payments"]}, reason string, line_text string"""


class PaymentLog:
    """Log of all ingested lines. Incremental loads produce the same payments as a single full load.

    A file registry assigns each file a permanent number and stores its header, so payment IDs are unique and
    stable, and lines arriving in a later delivery can still be parsed. A line is revalidated only if its text
    or its file's header changed, and the same write adds a tombstone for its previous revision.

    Files first ingested together share a ``lot`` partition. A delivery reads history only from its files' lots.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._files = StoredTable(spark, f"{root}/files", _FILE_REGISTRY_SCHEMA)
        self._lines = StoredTable(
            spark,
            f"{root}/lines",
            _VALIDATED_LINES_SCHEMA,
            key=["outcome"],
            split_by=["lot"],
        )

    def ingest(self, lines: DataFrame) -> None:
        """Ingest rows of ``file_name``, ``line_no`` and ``line_text``. The input may contain duplicates."""
        self.add(Delivery.of(lines.select(*_LINE_KEY, "line_text")))

    def ingest_files(self, path: str) -> None:
        """Ingest a CSV file or a directory of CSV files."""
        # Both scans must use the same input splits, even if the cluster scales up between them.
        split_conf = {
            "spark.sql.files.minPartitionNum": str(get_parallelism(self._spark))
        }
        with default_settings(self._spark, split_conf), working_tables():
            self.add(number_lines(read_text_splits(self._spark.read, path)))

    @working_tables()
    def add(self, delivery: Delivery) -> None:
        """Upsert a delivery's new and changed lines. All outcomes are committed in a single write."""
        lines = delivery.lines.filter((F.col("line_no") != 1) & has_text()).withColumn(
            "revision", F.lit(0)
        )
        if self._files.is_stored():
            self._files.compact()
            self._lines.compact()
            files, existing_lots = self._register(delivery.files)
        else:
            self._files.append(_assign_file_numbers(delivery.files, 0))
            files, existing_lots = self._files.read(), []
        if not existing_lots:
            self._lines.append(_build_validated_lines(lines, files))
            return
        validated_df = materialize(
            _build_validated_lines(
                self._new_or_changed(lines, files, existing_lots), files
            )
        )
        tombstones = validated_df.filter("revision > 0").selectExpr(
            "'withdrawn' AS outcome", "lot", "txn_id", "revision - 1 AS revision"
        )
        self._lines.append(
            validated_df.unionByName(tombstones, allowMissingColumns=True)
        )

    def payments(self) -> DataFrame:
        """Return the accepted lines as typed payments, with their source file and line number."""
        return self._current("accepted").select(*_LINE_KEY, "txn_id", *COLUMN_NAMES)

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their rejection reason and raw text."""
        return self._current("rejected").select(*_LINE_KEY, "reason", "line_text")

    def file_summary(self) -> DataFrame:
        """Return accepted and rejected line counts per file.

        Also includes the fraud count, total amount and step range of the accepted lines.
        """
        lines = self.payments().unionByName(self.quarantine(), allowMissingColumns=True)
        return lines.groupBy("file_name").agg(
            F.expr("count_if(reason IS NULL) AS accepted"),
            F.expr("count(reason) AS rejected"),
            F.expr("count_if(isfraud = 1) AS fraud_count"),
            F.expr("coalesce(sum(amount), 0D) AS amount_sum"),
            F.expr("min(step) AS first_step"),
            F.expr("max(step) AS last_step"),
        )

    def _current(self, *outcomes: str) -> DataFrame:
        lines = self._lines.read((outcome,) for outcome in outcomes)
        if not self._lines.is_stored("withdrawn"):
            return lines
        return lines.join(
            self._lines.read([("withdrawn",)]),
            ["lot", "txn_id", "revision"],
            "left_anti",
        )

    def _register(self, files: DataFrame) -> tuple[DataFrame, list[int]]:
        """Register new files and changed headers. Return these files' entries and the lots of those already known."""

        def read_latest_entries() -> DataFrame:
            revision_rank = F.row_number().over(
                Window.partitionBy("file_name").orderBy(F.desc("header_revision"))
            )
            entries = self._files.read().join(files, "file_name", "left_semi")
            return (
                entries.withColumn("age", revision_rank).filter("age = 1").drop("age")
            )

        new_lot = (
            self._files.read().selectExpr("coalesce(max(file_no) + 1, 0)").first()[0]
        )
        known_df = read_latest_entries().withColumnRenamed("header", "known_header")
        changed_df = files.join(known_df, "file_name").filter(
            "header IS NOT NULL AND NOT header <=> known_header"
        )
        updates = changed_df.withColumn(
            "header_revision", F.col("header_revision") + 1
        ).drop("known_header")
        self._files.append(
            updates.unionByName(
                _assign_file_numbers(
                    files.join(known_df, "file_name", "left_anti"), new_lot
                )
            )
        )
        latest_df = materialize(read_latest_entries())
        return latest_df, [
            row.lot
            for row in latest_df.filter(F.col("lot") < new_lot)
            .select("lot")
            .distinct()
            .collect()
        ]

    def _new_or_changed(
        self, lines: DataFrame, files: DataFrame, lots: list[int]
    ) -> DataFrame:
        """Return these files' incoming and quarantined lines not yet validated with their current text and header."""
        history = self._current("accepted", "rejected").filter(F.col("lot").isin(lots))
        stored_df = lookup_join(
            history, files.select("file_name", "header"), "file_name", "inner"
        )
        joined_df = lines.drop("revision").join(
            stored_df.withColumnRenamed("line_text", "stored_text"), _LINE_KEY, "full"
        )
        return (
            joined_df.withColumn("line_text", F.coalesce("line_text", "stored_text"))
            .filter(
                "line_text IS NOT NULL AND NOT digest <=> xxhash64(xxhash64(header), line_text)"
            )
            .selectExpr(
                *_LINE_KEY, "line_text", "coalesce(revision + 1, 0) AS revision"
            )
        )


def _assign_file_numbers(files: DataFrame, lot: int) -> DataFrame:
    """Build registry entries numbered from ``lot``. Each hash bucket independently assigns every n-th number."""
    bucket = F.pmod(F.xxhash64("file_name"), F.lit(NUMBERING_TASKS))
    index_in_bucket = (
        F.row_number().over(Window.partitionBy(bucket).orderBy("file_name")) - 1
    )
    id_columns = {
        "file_no": bucket + index_in_bucket * NUMBERING_TASKS + lot,
        "lot": F.lit(lot).cast("long"),
    }
    return files.withColumns(id_columns | {"header_revision": F.lit(0)})


def _build_validated_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    return validate_lines(
        lines, files.withColumn("header_digest", F.xxhash64("header"))
    ).selectExpr(
        "IF(status = 'accepted', 'accepted', 'rejected') AS outcome",
        "lot",
        *_LINE_KEY,
        "revision",
        "xxhash64(header_digest, line_text) AS digest",
        f"""IF(shiftright(line_no, {LINE_BITS}) = 0, file_no * {2**LINE_BITS} + line_no,
            raise_error(concat('Line number out of range in ', file_name))) AS txn_id""",
        *COLUMN_NAMES,
        "nullif(status, 'accepted') AS reason",
        "IF(status = 'accepted', NULL, line_text) AS line_text",
    )
