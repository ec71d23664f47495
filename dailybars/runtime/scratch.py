"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from dailybars.runtime import folders
from dailybars.runtime.session import setting

# Unless this is enabled at cache time, even a tiny DataFrame keeps the full number of shuffle partitions.
_CACHED_PLAN_PARTITIONING_CONF = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)
_settings_lock = threading.Lock()
_RUN_ID = f"run-{uuid.uuid4().hex}"
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def checkpoint_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dailybars-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this run's scratch directory, which is deleted when Spark exits."""
    run_dir = folders.join(checkpoint_root(spark), "dailybars", _RUN_ID)
    fs, hadoop_path = folders.resolve_filesystem(spark, run_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folders.join(run_dir, f"{label}-{uuid.uuid4().hex}")


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Truncate lineage by writing `rows` to scratch storage with the given Parquet `options` and reading them back.

    Unlike a cache, the result survives executor loss. Unlike a checkpoint, it is columnar and has accurate
    size statistics, so Spark broadcasts it only if it really is small. The files are deleted by `release`
    or when Spark exits.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.options(**options).parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files behind `materialize` results that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            folders.remove(df.sparkSession, path)


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new scratch path and delete it on exit."""
    path = new_scratch_path(spark, label)
    try:
        yield path
    finally:
        folders.remove(spark, path)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse and unpersist on exit. Lineage is preserved, so lost blocks are recomputed."""
    with _settings_lock, setting(
        rows.sparkSession, _CACHED_PLAN_PARTITIONING_CONF, "true"
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
