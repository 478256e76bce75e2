import pyarrow.parquet as pq

from ledgersift.plans.workspace import Workspace


def test_stored_sets_disable_dictionary_encoding_and_statistics_for_features(
    spark, tmp_path
):
    df = spark.range(1000, numPartitions=1).selectExpr(
        "'none' AS resampling",
        "'train' AS split",
        "false AS synthetic",
        "id AS row_id",
        "int(id % 2) AS label",
        "array(id % 3 / 7, -1D) AS features",
    )
    sets_table = Workspace(spark, str(tmp_path)).sets
    sets_table.replace(df)
    assert sorted(sets_table.read().collect()) == df.collect()
    (path,) = tmp_path.rglob("*.parquet")
    columns = {
        column["path_in_schema"]: column
        for column in pq.read_metadata(path).row_group(0).to_dict()["columns"]
    }
    assert columns["label"]["is_stats_set"] and columns["label"]["has_dictionary_page"]
    features_metadata = columns["features.list.element"]
    assert (
        not features_metadata["is_stats_set"]
        and not features_metadata["has_dictionary_page"]
    )
