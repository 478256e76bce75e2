import csv
import gzip

import pytest
from pyspark.errors import PySparkException

from ledgersift import runtime
from ledgersift.plans.ingestion import PaymentLog
from ledgersift.sources.payment_csv import (
    COLUMN_NAMES,
    validate_lines,
    file_headers,
    number_lines,
    read_text_splits,
)
from ledgersift.sources.tables import SCHEMAS
from tests.awkward_tables import CSV_LINES, HEADER


def payment(step):
    return f"{step},PAYMENT,9.5,C1,10,0.5,M1,0,0,0"


def lines(spark, file_name, texts, start=1):
    return spark.createDataFrame(
        [(file_name, no, text) for no, text in enumerate(texts, start)],
        SCHEMAS["csv_lines"],
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [runtime.BROADCAST_BYTES, 0], ids=["broadcast", "salted"]
)
def test_validate_lines_assigns_status_and_parses_values(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", broadcast_bytes)
    batch = lines(spark, "a.csv", [HEADER, *(text for text, _ in CSV_LINES)])
    validated = validate_lines(batch, file_headers(batch)).orderBy("line_no").collect()
    assert [row.status for row in validated] == [
        "header",
        *(status for _, status in CSV_LINES),
    ]
    assert [validated[3][name] for name in COLUMN_NAMES] == [
        2,
        ' A,"B" ',
        -1500,
        None,
        0.5,
        5,
        None,
        None,
        None,
        1,
    ]
    for row in validated[6:9]:
        assert [row.txn_type, row.nameorig, row.namedest] == [
            next(csv.reader([row.line_text]))[i] for i in (1, 3, 6)
        ]


def test_incremental_ingest_adds_only_new_lines_and_preserves_ids(spark, tmp_path):
    log = PaymentLog(spark, str(tmp_path))
    first_batch = lines(spark, "m.csv", [HEADER, payment(1), "broken"]).union(
        lines(spark, "x.csv", [payment(2)], 5)
    )
    log.ingest(first_batch)
    before = log.payments().collect()

    log.ingest(first_batch.union(lines(spark, "a.csv", [HEADER, payment(3)])))
    log.ingest(
        lines(spark, "m.csv", [payment(4)], 4).union(
            lines(spark, "x.csv", [HEADER, payment(5)])
        )
    )
    after = log.payments().orderBy("step").collect()
    assert [row.step for row in after] == [1, 2, 3, 4, 5]
    assert after[:1] == before
    assert len({row.txn_id for row in after}) == 5
    assert log.quarantine().collect() == [("m.csv", 3, "bad_shape", "broken")]


def test_reingesting_partially_written_file_converges_to_complete_result(
    spark, tmp_path
):
    content = f"{HEADER.replace('amount', 'memo')},amount\n{payment(1)},250000\n{payment(2)},7\n"
    log = PaymentLog(spark, str(tmp_path / "log"))
    csv_path = tmp_path / "growing.csv"
    states = []
    for end in (
        len(HEADER),
        content.index("250000") + 2,
        len(content) - 9,
        len(content),
    ):
        csv_path.write_text(content[:end])
        log.ingest_files(str(csv_path))
        states.append(
            (
                sorted(log.payments().select("txn_id", "amount").collect()),
                log.quarantine().count(),
            )
        )
    txn_id = states[1][0][0].txn_id
    assert states == [
        ([], 0),
        ([(txn_id, 25)], 0),
        ([(txn_id, 250_000)], 1),
        ([(txn_id, 250_000), (txn_id + 1, 7)], 0),
    ]


def test_reingesting_file_reads_only_its_partition(spark, tmp_path):
    log = PaymentLog(spark, str(tmp_path))
    log.ingest(lines(spark, "early.csv", [HEADER, payment(1)]))
    # Corrupt the first partition (lot=0) so that any attempt to read it fails.
    for parquet_path in tmp_path.glob("lines/*/*/lot=0/*.parquet"):
        parquet_path.write_bytes(b"unreadable")
    for _ in range(2):
        log.ingest(lines(spark, "late.csv", [HEADER, payment(2)]))
    assert len(list(tmp_path.glob("lines/*/*/*/*.parquet"))) == 2


def test_number_lines_raises_when_file_changes_between_scans(spark, tmp_path):
    (tmp_path / "a.csv").write_text("ab\ncd\n")
    batch = number_lines(read_text_splits(spark.read, str(tmp_path)))
    (tmp_path / "a.csv").write_text("a\nb\nc\n")
    with pytest.raises(PySparkException, match="changed while it was read"):
        batch.lines.collect()


def test_file_lines_are_numbered_across_input_splits(spark, tmp_path):
    texts = [HEADER, *map(payment, range(2000)), "", payment(-1)]
    (tmp_path / "plain.csv").write_text("\n".join(texts))
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress("\r\n".join(texts).encode()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        numbered, files = (
            df.collect()
            for df in number_lines(read_text_splits(spark.read, str(tmp_path)))
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [row.header for row in files] == [HEADER] * 2
    for name in ("plain.csv", "packed.csv.gz"):
        file_lines = [
            (row.line_no, row.line_text.rstrip("\r"))
            for row in numbered
            if row.file_name.endswith(name)
        ]
        assert sorted(file_lines) == list(enumerate(texts, 1))
