"""Replay existing landing tables through a streaming job for a backfill or test run."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailybars.runtime import folders
from dailybars.runtime.parallel import run_concurrently
from dailybars.schemas import FEED_TABLES
from dailybars.streaming.job import StreamJob


def replay(job: StreamJob, paths: Sequence[str], increments: int = 3) -> DataFrame:
    """Replay one table per feed through a new job in stored row order and return the job's output.

    The job is stopped after each increment and resumed from its checkpoint for the next.
    """
    spark = job.spark
    queue_dirs = [folders.join(job.folder, "queued", feed) for feed in job.feeds]
    landing_dirs = [folders.join(job.folder, "landing", feed) for feed in job.feeds]
    sources = zip(job.feeds, paths, queue_dirs, strict=True)
    run_concurrently(
        spark,
        *(
            partial(_split_into_increments, spark, feed, path, queue_dir, increments)
            for feed, path, queue_dir in sources
        ),
    )
    for landing_dir in landing_dirs:
        folders.mkdirs(spark, landing_dir)

    for increment in range(increments):
        for queue_dir, landing_dir in zip(queue_dirs, landing_dirs):
            partition_dir = folders.join(queue_dir, f"increment={increment}")
            if folders.exists(spark, partition_dir):
                folders.rename(
                    spark, partition_dir, folders.join(landing_dir, f"{increment:06d}")
                )
        job.start(*landing_dirs).awaitTermination()
    return job.read()


def _split_into_increments(
    spark: SparkSession, feed: str, path: str, queue: str, increments: int
) -> None:
    """Split a table's files into contiguous row ranges, one per increment, without modifying or shuffling rows."""
    source_df = (
        spark.read.schema(FEED_TABLES[feed])
        .parquet(path)
        .withColumn("place", F.col("_metadata.row_index"))
    )
    max_file_rows = source_df.agg(F.max("place") + 1).scalar()
    increments_df = source_df.withColumn(
        "increment", F.floor(F.col("place") * increments / max_file_rows)
    ).drop("place")
    increments_df.write.partitionBy("increment").parquet(queue)
