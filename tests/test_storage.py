from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from siloscope.errors import JobError, MissingInputError
from siloscope.operators.upserts import KeyedTable
from siloscope.session import CHECKPOINT_SETTING, get_shared_dir
from siloscope.sources import storage
from siloscope.sources.storage import Workspace


def ids(df):
    return sorted(row.id for row in df.collect())


def list_files_recursive(path):
    return sorted(Path(path).rglob("*"))


def test_table_can_be_overwritten_from_its_own_data(spark, workspace):
    workspace.save("t", spark.range(3))
    workspace.save("t", workspace.read("t").where("id > 0"))
    assert ids(workspace.read("t")) == [1, 2]


def test_failed_write_leaves_table_readable(spark, workspace):
    workspace.save("t", spark.range(3))
    failing_df = spark.range(9).selectExpr(
        "if(id < 8, id, raise_error('power cut')) AS id"
    )
    with pytest.raises(Exception, match="power cut"):
        workspace.save("t", failing_df)
    assert ids(workspace.read("t")) == [0, 1, 2]
    workspace.save("t", spark.range(1))
    assert ids(workspace.read("t")) == [0]


def test_reading_missing_table_raises_missing_input_error(workspace):
    with pytest.raises(MissingInputError, match="Nothing has been saved"):
        workspace.read("t")


def test_append_is_idempotent_per_batch_id(spark, workspace):
    table = workspace.table("t")
    for batch_id in (0, 1, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert ids(table.read()) == [0, 1]
    assert ids(table.read_before(1)) == [0]
    assert ids(table.read_before(0)) == []


def test_batch_can_be_replayed_after_compaction(spark, workspace, monkeypatch):
    monkeypatch.setattr(storage, "ROLL_UP", 2)
    keyed_table = KeyedTable(workspace, "t", ["id"])
    for batch_id in range(4):
        keyed_table.upsert(
            spark.range(batch_id, 4).withColumn("value", F.lit(batch_id)), batch_id
        )
    reopened = KeyedTable(workspace, "t", ["id"])
    assert len(reopened.table.versions()) == 1
    assert dict(reopened.read().collect()) == {0: 0, 1: 1, 2: 2, 3: 3}
    assert dict(reopened.read_before(3, spark.range(4)).collect()) == {
        0: 0,
        1: 1,
        2: 2,
        3: 2,
    }


def test_compaction_bounds_directory_count_and_preserves_history(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(storage, "ROLL_UP", 4)
    monkeypatch.setattr(storage, "LAST_LEVEL", 2)
    workspace.table("t").append(spark.range(1), 0)
    (previous_run_dir,) = Path(workspace.path("t")).iterdir()
    table = workspace.table("t")
    for batch_id in range(1, 49):
        table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
        assert len(storage.list_dir(spark, table.path)) <= 15
        if batch_id == 15:
            (fully_compacted_version,) = table.versions()
    assert fully_compacted_version in table.versions() and len(table.versions()) == 4
    assert ids(workspace.read("t")) == list(range(49))
    assert previous_run_dir.exists()


def test_untouched_partitions_are_neither_read_nor_rewritten(spark, workspace):
    bucket = storage.hash_bucket("id", buckets=4)
    keyed_table = KeyedTable(workspace, "t", ["id"], "id bigint, value int", bucket)
    keyed_table.upsert(spark.range(40).withColumn("value", F.lit(0)), 0)
    hot_key_df = spark.range(7, 8, numPartitions=1)
    (hot_dir,) = {
        Path(p).parent.name for p in keyed_table.read_before(1, hot_key_df).inputFiles()
    }

    def list_other_partition_files():
        files = Path(keyed_table.table.path).glob("*/part=*/*.parquet")
        return {p for p in files if p.parent.name != hot_dir}

    untouched_files = list_other_partition_files()
    for batch_id in range(1, 42):
        input_files = keyed_table.read_before(batch_id, hot_key_df).inputFiles()
        assert {Path(p).parent.name for p in input_files} == {hot_dir} and len(
            input_files
        ) <= 12
        keyed_table.upsert(hot_key_df.withColumn("value", F.lit(batch_id)), batch_id)
        assert len(storage.list_dir(spark, keyed_table.table.path)) <= 21
    assert list_other_partition_files() == untouched_files and len(untouched_files) == 3
    reopened = KeyedTable(workspace, "t", ["id"])
    assert dict(reopened.read().collect()) == dict.fromkeys(range(40), 0) | {7: 41}


def test_merge_applies_only_newer_rows_and_reports_outcomes(spark, workspace):
    def make_df(*rows):
        return spark.createDataFrame(rows, "id int, value double, version int")

    target = KeyedTable(workspace, "t", ["id"])
    target.upsert(
        make_df((1, None, None), (2, 2.0, 1), (3, 3.0, 1), (5, 5.0, 9)), batch_id=0
    )
    source_df = make_df((1, None, 2), (2, None, 2), (4, None, 2), (5, 0.0, 2))
    assert sorted(map(tuple, target.merge(source_df, "version").collect())) == [
        (1, None, "unchanged"),
        (2, None, "updated"),
        (3, 3.0, "unchanged"),
        (4, None, "inserted"),
        (5, 5.0, "unchanged"),
    ]
    files_before = list_files_recursive(workspace.root)
    for df in (source_df, make_df((1, 7.0, 1))):
        assert [row.outcome for row in target.merge(df, "version").collect()] == [
            "unchanged"
        ] * 5
    assert list_files_recursive(workspace.root) == files_before


def test_fresh_workspace_is_under_shared_dir(spark):
    assert Workspace.fresh(spark, "job").root.startswith(
        spark.conf.get(CHECKPOINT_SETTING)
    )


def test_cluster_requires_configured_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(JobError, match=CHECKPOINT_SETTING):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
