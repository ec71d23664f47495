"""A corpus pipeline that checkpoints each stage's output, so that an interrupted run can resume."""

import hashlib
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailybars.errors import InputError
from dailybars.llm.documents import publish_corpus, read_table
from dailybars.operators.merge import union_by_name
from dailybars.runtime import folders
from dailybars.sources.datasets import validate_output_path
from dailybars.sources.tables import table_path

log = logging.getLogger(__name__)

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_TABLES = ("documents", "labels", "benchmark")


class StagedRun:
    """Applies stages in order to a data folder's `documents`, writing each output to `<folder>/<number>-<name>`.

    A stage's output is published only when complete, and a rerun skips stages that already have output.
    The folder stores a fingerprint of the stage names and the tables' file names and sizes. It is rejected
    if those have changed or if it holds something else, so that outputs of different inputs never mix.
    """

    def __init__(
        self, spark: SparkSession, stages: Sequence[Stage], data_dir: str, folder: str
    ):
        self.spark = spark
        self.stages = stages
        self.data_dir = data_dir
        self.folder = folder
        self.paths = [
            folders.join(folder, f"{stage_number}-{name}")
            for stage_number, (name, _) in enumerate(stages, 1)
        ]

    def finish(self) -> DataFrame:
        """Run the pending stages and return the last stage's output, read back from storage."""
        self._claim_folder()
        docs = read_table(self.spark, self.data_dir, "documents")
        for (name, transform), path in zip(self.stages, self.paths):
            if folders.exists(self.spark, path):
                log.info("Skipping %s, which an earlier run finished", name)
            else:
                publish_corpus(transform(self.spark, docs, self.data_dir), path)
            docs = self.spark.read.parquet(path)
        return docs

    def fates(self) -> DataFrame:
        """Return each distinct `doc_id` of a completed run with the stage it was `dropped_by`, or null if retained.

        Rows with the same id, including null, count as one document, which is retained if any of them is.
        """
        paths = (table_path(self.data_dir, "documents"), *self.paths)
        id_dfs = (self.spark.read.parquet(path).select("doc_id") for path in paths)
        progress_df = union_by_name(
            df.withColumn("passed", F.lit(n_passed))
            for n_passed, df in enumerate(id_dfs)
        )
        next_stage = F.get(F.lit([name for name, _ in self.stages]), F.max("passed"))
        return progress_df.groupBy("doc_id").agg(next_stage.alias("dropped_by"))

    def _claim_folder(self) -> None:
        spark = self.spark
        table_paths = [
            folders.qualify_path(spark, table_path(self.data_dir, name))
            for name in _TABLES
        ]
        validate_output_path(spark, self.folder, *table_paths)
        existing_paths = (path for path in table_paths if folders.exists(spark, path))
        input_metadata = [
            (path, folders.list_children(spark, path), folders.disk_usage(spark, path))
            for path in existing_paths
        ]
        fingerprint = hashlib.sha256(
            repr((input_metadata, [name for name, _ in self.stages])).encode()
        ).hexdigest()
        marker_path = folders.join(self.folder, f"_inputs-{fingerprint}")
        if not folders.list_children(spark, self.folder):
            folders.touch(spark, marker_path)
        elif not folders.exists(spark, marker_path):
            raise InputError(
                f"{self.folder} does not hold a run of these stages on these tables; choose a new folder"
            )
