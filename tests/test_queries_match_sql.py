"""Check that queries exactly match their reference SQL, where one exists, on sample and edge-case tables."""

import pytest

from ledgersift.queries import (
    features,
    ingestion,
    ingestion_sql,
)
from tests.awkward_tables import write_edge_case_tables
from tests.support import assert_same_rows, run_sql


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, small_dir, tiny_dir, tmp_path_factory):
    if request.param == "sample":
        return small_dir
    edge_case_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(tiny_dir, edge_case_dir)
    return edge_case_dir


def test_ingested_payments_match_sql_and_have_unique_ids(spark, folder):
    payments = ingestion.ingest_payment_csv(spark, folder).toArrow()
    assert_same_rows(
        payments.drop_columns("txn_id"), run_sql(ingestion_sql.ACCEPTED_LINES, folder)
    )
    assert len(payments["txn_id"].drop_null().unique()) == payments.num_rows
