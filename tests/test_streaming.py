import pytest
from pyspark.errors import StreamingQueryException

from ledgersift.plans.ingestion import PaymentLog
from ledgersift.sources.store import StoredTable
from ledgersift.sources.tables import read_table
from ledgersift.streaming import history, ingestion
from tests.awkward_tables import HEADER


def crash_after_the_next_write(job, monkeypatch):
    """Fail the next micro-batch after it writes its rows, forcing a replay on restart."""
    original_append = StoredTable.append

    def append_and_crash(*args):
        original_append(*args)
        raise OSError("the machine was lost")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "append", append_and_crash)
        job.catch_up()


def test_files_are_ingested_exactly_once_after_crash(spark, tmp_path, monkeypatch):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    payment_log = PaymentLog(spark, str(tmp_path / "log"))
    job = ingestion.ingest_files(
        spark, str(input_dir), payment_log, str(tmp_path / "job")
    )
    # Synthetic CSV exports, each with one valid row and one deliberately truncated row.
    csv_text = f"{HEADER}\n1,PAYMENT,9.5,C1,10,0.5,M1,0,0,1\n2,PAYM\n"
    (input_dir / "a.csv").write_text(csv_text)
    crash_after_the_next_write(job, monkeypatch)
    (input_dir / "b.csv").write_text(csv_text)
    job.catch_up()
    assert [row[1:] for row in job.result().collect()] == [(1, 1, 1, 9.5, 1, 1)] * 2
    assert payment_log.payments().select("txn_id").distinct().count() == 2


def test_history_lookup_reads_only_matching_buckets(spark, tmp_path):
    txn_history = history.BucketedHistory(spark, str(tmp_path), "txn_id bigint")
    txn_history.add(
        spark.range(0, 5 * history.IDS_PER_RANGE, history.IDS_PER_RANGE).toDF("txn_id"),
        0,
    )
    assert txn_history.near(spark.range(7).toDF("txn_id"), 1).collect() == [(0,)]
