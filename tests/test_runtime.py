from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from ledgersift import runtime


def test_materialize_writes_to_checkpoint_dir(spark):
    files = runtime.materialize(spark.range(5)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_working_tables_context_cleans_up_only_its_own_tables(spark):
    def exists(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    outer_df = runtime.materialize(spark.range(5))
    with runtime.working_tables():
        (inner_df,) = runtime.concurrently(
            spark, [lambda: runtime.materialize(outer_df)]
        )
        assert exists(inner_df)
    assert (
        exists(outer_df)
        and not exists(inner_df)
        and exists(runtime.materialize(outer_df))
    )


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(fake_spark)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(runtime.collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 2 rows"):
        runtime.collect_bounded(spark.range(3), 2, "rows")


def test_lookup_join_returns_same_rows_without_broadcast(spark, monkeypatch):
    df = spark.range(3000).selectExpr(
        "id", "IF(id < 2000, 0, nullif(id % 20, 19)) AS key"
    )
    lookup_df = spark.range(10).selectExpr("id AS key", "id * 2 AS value")
    expected = runtime.lookup_join(df, lookup_df, "key").orderBy("id").collect()
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 0)
    assert runtime.lookup_join(df, lookup_df, "key").orderBy("id").collect() == expected
