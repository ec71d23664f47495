"""Tests for shared scratch storage, caching and concurrent jobs."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from dailybars.runtime import folders
from dailybars.runtime.parallel import run_concurrently
from dailybars.runtime.scratch import (
    materialize,
    new_scratch_path,
    persisted,
    release,
    checkpoint_root,
)
from dailybars.sources.datasets import publish
from tests.builders import get_file_mtimes


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    df = materialize(spark.range(5).withColumn("noise", F.expr("uuid()")))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path for path in df.inputFiles()
    )
    assert sorted(df.collect()) == sorted(df.collect())


def test_scratch_paths_are_unique(spark):
    assert new_scratch_path(spark, "job") != new_scratch_path(spark, "job")


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_persisted_unpersists_on_failure(spark):
    with pytest.raises(ZeroDivisionError), persisted(spark.range(3)) as df:
        raise ZeroDivisionError
    assert not df.is_cached


def test_persisted_coalesces_small_partitions_and_restores_session_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "200")
    with persisted(session.range(100).groupBy(F.col("id") % 7).count()) as df:
        assert df.select(F.spark_partition_id()).distinct().count() == 1
    assert (
        session.conf.get("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning")
        == "false"
    )


def test_concurrent_actions_all_finish_before_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_release_deletes_scratch_files_but_preserves_published_table(spark, tmp_path):
    materialized_df = materialize(spark.range(3))
    published_df = publish(spark.range(3), str(tmp_path / "table"))
    scratch_files = materialized_df.inputFiles()
    release(materialized_df, published_df)
    assert published_df.count() == 3 and not any(
        folders.exists(spark, path) for path in scratch_files
    )


def test_failed_overwrite_preserves_previous_dataset(spark, tmp_path):
    publish(spark.range(3), str(tmp_path / "dataset"))
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(Exception, match="made-up failure"):
        publish(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('made-up failure'))"),
            str(tmp_path / "dataset"),
        )
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert publish(spark.range(5), str(tmp_path / "dataset")).count() == 5
