"""Compact raw feeds to the rows needed for a reload, and archive the rest."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailybars.operators import staging
from dailybars.operators.merge import union_by_name
from dailybars.operators.skew import skew_join
from dailybars.operators.staging import BATCH_ORDER
from dailybars.runtime import folders
from dailybars.runtime.parallel import run_concurrently
from dailybars.runtime.scratch import materialize, release
from dailybars.runtime.swap import replacing
from dailybars.sources.tables import protect_tables, read_feeds, table_path

RAW_FEEDS = ("raw_prices", "raw_candles", "raw_macro")
RETAINED, ARCHIVE = "retained", "archive"
SUPERSEDED, REFUSED = "superseded", "refused"


def apply_feed_retention(
    spark: SparkSession,
    data_dir: str,
    output: str,
    feed_names: Sequence[str] = RAW_FEEDS,
) -> DataFrame:
    """Overwrite the `retained` and `archive` data folders under `output`, and return per-batch row counts.

    Each feed retains the latest fetched row per key from its valid batches, so loading the retained rows is
    equivalent to loading the full feed. Other rows are archived with a `reason` of `superseded` or `refused`.
    Rows are deduplicated but otherwise written unchanged. The source feeds are not modified.
    """
    protect_tables(spark, data_dir, output)
    feeds = read_feeds(spark, data_dir, *feed_names)
    with replacing(spark, output) as staging_dir:
        run_concurrently(
            spark,
            *(
                partial(_split, raw, *_retention_paths(staging_dir, name))
                for name, raw in feeds.items()
            ),
        )
    return union_by_name(
        _reconcile_batch_counts(name, raw, _retention_paths(output, name))
        for name, raw in feeds.items()
    )


def _retention_paths(folder: str, feed_name: str) -> list[str]:
    return [
        table_path(folders.join(folder, subfolder), feed_name)
        for subfolder in (RETAINED, ARCHIVE)
    ]


def _split(raw: DataFrame, retained: str, archive: str) -> None:
    rejected = materialize(
        staging.find_rejected_batches(raw).select(
            "batch_id", F.lit(REFUSED).alias("refusal")
        )
    )
    grouped_by_key = staging.drop_rejected_batches(raw, rejected).groupBy(
        staging.series_column(raw), "date"
    )
    latest_row_ids = grouped_by_key.agg(
        F.max(F.struct(*BATCH_ORDER)).alias("last")
    ).select("last.*", F.lit(True).alias("wins"))
    deduplicated = skew_join(raw, rejected, ["batch_id"], "left").dropDuplicates(
        list(BATCH_ORDER)
    )
    reason = F.coalesce("refusal", F.when(F.isnull("wins"), SUPERSEDED)).alias("reason")
    classified = materialize(
        deduplicated.join(latest_row_ids, list(BATCH_ORDER), "left").select(
            *raw.columns, reason
        )
    )
    classified.filter(F.isnull("reason")).drop("reason").write.parquet(retained)
    classified.filter(F.isnotnull("reason")).write.parquet(archive)
    release(rejected, classified)


def _reconcile_batch_counts(
    feed_name: str, raw: DataFrame, paths: Sequence[str]
) -> DataFrame:
    """Reconcile each batch's input row count with the retained and archived rows in the output files."""
    written = (
        raw.sparkSession.read.schema("batch_id bigint, reason string")
        .parquet(*paths)
        .fillna("kept")
    )
    combined = written.unionByName(
        raw.select("batch_id", F.lit("landed").alias("reason"))
    )
    statuses = ("landed", "kept", SUPERSEDED, REFUSED)
    counts = combined.groupBy("batch_id").agg(
        *(
            F.count_if(F.col("reason") == status).alias(f"n_{status}")
            for status in statuses
        )
    )
    n_duplicates = F.expr("n_landed - n_kept - n_superseded - n_refused").alias(
        "n_copies"
    )
    return counts.select(F.lit(feed_name).alias("table_name"), "*", n_duplicates)
