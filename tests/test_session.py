"""Tests for scratch storage, temporary session settings and concurrent actions."""

from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest

from curbwatch.session import (
    bind_to_session,
    clone_session,
    session_settings,
    run_concurrently,
)
from curbwatch.workspace import (
    CHECKPOINT_SETTING,
    discarding_intermediates,
    exists,
    materialize,
    new_folder,
    publish_folder,
    shared_root,
)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    df = materialize(spark.range(3))
    assert df.count() == 3
    assert all(spark.conf.get(CHECKPOINT_SETTING) in path for path in df.inputFiles())


def test_cleanup_deletes_only_intermediates_created_in_context(spark):
    existing_df = materialize(spark.range(3))
    with discarding_intermediates(spark):
        intermediate_df = materialize(existing_df)
        output_dir = new_folder(spark, "result")
        intermediate_df.write.parquet(output_dir)
    assert not any(exists(spark, path) for path in intermediate_df.inputFiles())
    assert existing_df.count() == spark.read.parquet(output_dir).count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_publish_folder_fails_if_destination_exists(spark, tmp_path):
    for name in ("draft", "taken"):
        (tmp_path / name).mkdir()
    with pytest.raises(OSError, match="could not publish"):
        publish_folder(spark, f"{tmp_path}/draft", f"{tmp_path}/taken")


def test_settings_are_restored_after_overlapping_contexts(spark):
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    first, second = (session_settings(spark, {conf_key: "3"}) for _ in range(2))
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(conf_key) == "3"
    assert spark.conf.get(conf_key) == original_value


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda size: 1 / size, [1, 0])


def test_nested_settings_context_restores_outer_value(spark):
    conf_key = "spark.sql.shuffle.partitions"
    with session_settings(spark, {conf_key: "7"}):
        with session_settings(spark, {conf_key: "9"}):
            assert spark.conf.get(conf_key) == "9"
        assert spark.conf.get(conf_key) == "7"


def test_cloned_session_settings_do_not_affect_original_session(spark):
    settings = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.enabled": "false",
    }
    df = bind_to_session(
        spark.range(9).repartition("id"), clone_session(spark, settings)
    )
    assert df.rdd.getNumPartitions() == 7
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_cleanup_covers_context_workers_but_not_unrelated_threads(spark):
    with discarding_intermediates(spark), ThreadPoolExecutor() as unrelated_pool:
        (scoped_df,) = run_concurrently(spark, materialize, [spark.range(1)])
        unrelated_df = unrelated_pool.submit(materialize, spark.range(1)).result()
    assert not any(exists(spark, path) for path in scoped_df.inputFiles())
    assert unrelated_df.count() == 1
