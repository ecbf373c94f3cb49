"""Tests for dataset and table sinks: lossless round trips, pruning and crash recovery."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, when, xxhash64

from curbwatch.session import session_settings
from curbwatch.sinks.folders import PartitionedDataset
from curbwatch.sinks.table import MergeOnReadTable, PartitionedTable
from curbwatch.streaming.outputs import BatchLog
from tests.support import assert_same_rows, list_data_files, physical_plan

DATASET_SCHEMA = (
    "zone_id string, value double, date string, time timestamp_ntz, note string"
)
TABLE_SCHEMA = "key string, version int, folder int"


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    partition_col = (
        when(col("id") % 3 == 0, 0).otherwise(col("id") % 20 + 1).cast("int")
    )
    df = spark.range(0, 90_000, numPartitions=8).select(
        xxhash64("id").alias("key"), partition_col
    )
    df = df.toDF("key", "folder")
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "128k"}
    ):
        PartitionedDataset(spark, str(tmp_path), df.schema, ["folder"]).replace_all(df)
    assert len(list_data_files(tmp_path / "folder=0")) >= 3


@pytest.fixture
def table(spark, tmp_path) -> PartitionedTable:
    table = PartitionedTable(spark, str(tmp_path), TABLE_SCHEMA, ["folder"])
    merge(table, ("a", 1, 1), ("b", 1, 1), ("c", 1, 2))
    return table


def merge(table: PartitionedTable, *rows: tuple) -> None:
    table.merge_greatest(
        table.spark.createDataFrame(rows, TABLE_SCHEMA), "key", ["version"]
    )


def test_merge_rewrites_only_affected_partitions(table):
    files_before = list_data_files(f"{table.path}/data/folder=2")
    merge(table, ("a", 2, 3), ("b", None, 3), ("d", 1, 3))
    assert_same_rows(table.read(), [("a", 2, 1), ("b", 1, 1), ("c", 1, 2), ("d", 1, 3)])
    assert list_data_files(f"{table.path}/data/folder=2") == files_before


def test_merge_recovers_from_crash_during_file_swap_without_data_loss(
    table, monkeypatch
):
    def crash_after_deleting_old_files(*_):
        for name in list_data_files(f"{table.path}/data/folder=1"):
            Path(table.path, "data/folder=1", name).unlink()
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(
            PartitionedDataset, "replace_folders", crash_after_deleting_old_files
        )
        merge(table, ("a", 2, 1))
    merge(table, ("a", 2, 1))
    assert_same_rows(table.read(), [("a", 2, 1), ("b", 1, 1), ("c", 1, 2)])


def test_named_commit_is_idempotent(table):
    for _ in range(2):
        table.commit(
            lambda: table.read().withColumn("version", col("version") + 1), "bump"
        )
    assert_same_rows(table.read().select("version").distinct(), [(2,)])


def test_merge_on_read_defers_base_rewrite_until_deltas_accumulate(spark, tmp_path):
    def make_batch(num_keys: int, version: int):
        return spark.range(num_keys, numPartitions=1).selectExpr(
            "md5(string(id)) AS key", f"{version} AS version", "int(id % 3) AS folder"
        )

    def count_by_version() -> dict[int, int]:
        return dict(table.read().groupBy("version").count().collect())

    table = MergeOnReadTable(
        spark,
        str(tmp_path),
        TABLE_SCHEMA,
        "key",
        ["version"],
        "folder",
        most_small_files=2,
    )
    table.merge(make_batch(3000, 1))
    base_files = list_data_files(tmp_path / "data")
    for version in (2, 4, 0):
        table.merge(make_batch(5, version))
    assert count_by_version() == {1: 2995, 4: 5}
    assert list_data_files(tmp_path / "data") == base_files
    assert len(list_data_files(tmp_path / "recent/data")) == 1
    assert "SortMergeJoin" not in physical_plan(table.read())
    table.merge(make_batch(4000, 3))
    assert count_by_version() == {3: 3995, 4: 5}
    assert spark.read.parquet(f"{tmp_path}/recent/data").isEmpty()


def test_batch_log_compacts_completed_runs_despite_replayed_batch(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), spark.range(0).schema, run_length=3)
    for batch_id in (0, 1, 2, 3, 3, 4):
        log.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert_same_rows(log.read(), [(batch_id,) for batch_id in range(5)])
    assert len(list_data_files(tmp_path / "data/run=0")) == 1
