"""DataFrame utilities shared by the corpus operators."""

import string

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dailybars.llm.arrays import SLICE_BYTES
from dailybars.llm.repeats import cap_duplicates
from dailybars.runtime.scratch import materialize, release
from dailybars.runtime.session import setting
from dailybars.runtime.shipping import ship_library
from dailybars.runtime.swap import replacing
from dailybars.sources.tables import table_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Each sampling tier has 4% more rows than the previous one, so samples fall within about 4% of any budget.
_TIERS_PER_DOUBLING = 16
# Minimum size counted per row, so that a byte budget also limits the row count.
_MIN_ROW_BYTES = 128


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, such as `documents`, from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def row_key() -> Column:
    """Return a 16-byte hash key of `doc_id` and `text`, since IDs alone may be duplicated or null."""
    hash_input = F.concat(
        F.coalesce(F.col("doc_id").cast("string"), F.lit("")),
        F.lit(":"),
        text_or_empty(),
    )
    return F.substring(F.unhex(F.sha2(hash_input, 256)), 1, 16).alias("row_key")


def total_bytes(docs: DataFrame) -> int:
    """Return the total size of the `text` column in UTF-8 bytes."""
    return docs.select(F.sum(F.octet_length("text"))).first()[0] or 0


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a large intermediate result with zstd compression and eagerly clean up its shuffle files."""
    with setting(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(rows, compression="zstd")


def publish_corpus(rows: DataFrame, path: str) -> None:
    """Write permanent output with the same settings as `stage`, replacing `path` only after the write completes."""
    with setting(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"), replacing(
        rows.sparkSession, path
    ) as staging_path:
        rows.write.parquet(staging_path, compression="zstd")


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and set an Arrow batch size suited to text, unless already configured."""
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 4 * SLICE_BYTES)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size, shipping the code that workers need to deserialize it."""
    prepare_workers(spark)
    return spark.sparkContext.broadcast(value)


def filter_by_row_keys(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `row_key` is in `keys_df`, deduplicated by key and with all columns preserved."""
    keyed_df = cap_duplicates(docs).select(F.struct("*").alias("row"), row_key())
    keyed_df = keyed_df.join(
        keys_df.select("row_key").distinct(), "row_key", "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    return (
        keyed_df.withColumn("place", row_number)
        .filter(F.col("place") == 1)
        .select("row.*")
    )


def training_sample(
    docs: DataFrame, max_bytes: int, labels: DataFrame | None = None
) -> DataFrame:
    """Return a stratified sample of distinct (`label`, `text`) rows, splitting `max_bytes` evenly across labels.

    `label` comes from `labels` (one row per `doc_id`) if given, otherwise from `docs`. A label that fits within
    its budget is included in full. Otherwise IDs are sampled by hash, so the result is independent of
    partitioning. Rows that have a null ID or label, or exceed the per-label budget, are excluded. Only
    IDs and sizes are shuffled to select the sample.
    """
    keys = ["doc_id", "label"] if labels is None else ["doc_id"]
    sizes_df = docs.groupBy(*keys).agg(
        F.sum(F.greatest(F.octet_length("text"), F.lit(_MIN_ROW_BYTES))).alias("size")
    )
    sizes_df = stage(
        (sizes_df if labels is None else sizes_df.join(labels, "doc_id")).dropna()
    )
    bytes_per_label = max_bytes // max(sizes_df.select("label").distinct().count(), 1)

    id_hash = F.shiftrightunsigned(F.xxhash64("doc_id"), 1).cast("double") + 1
    tiered_df = sizes_df.filter(F.col("size") <= bytes_per_label).withColumn(
        "tier", F.floor(F.log2(id_hash) * _TIERS_PER_DOUBLING)
    )
    cumulative_bytes = F.sum(F.sum("size")).over(
        Window.partitionBy("label").orderBy("tier")
    )
    tiers_df = (
        tiered_df.groupBy("label", "tier")
        .agg(cumulative_bytes.alias("so_far"))
        .filter(F.col("so_far") <= bytes_per_label)
    )
    # `max_bytes` bounds the row count of both broadcast tables.
    sampled_ids_df = tiered_df.join(
        F.broadcast(tiers_df), ["label", "tier"], "left_semi"
    ).select("doc_id", "label")
    sample_df = stage(
        docs.select(*keys, "text")
        .join(F.broadcast(sampled_ids_df), keys)
        .select("label", "text")
        .distinct()
    )
    release(sizes_df)
    return sample_df
