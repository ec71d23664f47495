"""Skew handling for rows with the same id and text, such as duplicates with null ids, using only Spark SQL functions.

Rows are hash-partitioned by id and text, so rows equal in both always land in the same partition. To avoid skew,
rows with a hot id are aggregated into counts before the shuffle, processed once, and expanded again
afterwards. Hot key detection does not read the text column, and the choice of hot keys does not affect results.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailybars.operators.skew import find_hot_keys
from dailybars.runtime.scratch import release
from dailybars.runtime.session import shuffle_partitions

MAX_REPEATS = 16
_ROWS_PER_BLOCK = 1 << 16


def collapse_duplicates(docs: DataFrame) -> DataFrame:
    """Return each (`doc_id`, `text`) pair at most `MAX_REPEATS` times, with `n_rows` counting the rows represented."""
    df = docs.select("doc_id", "text", F.lit(1).cast("bigint").alias("n_rows"))
    return _reduce_hot_keys(
        df, lambda hot_rows: hot_rows.groupBy("doc_id", "text").count()
    )


def expand_duplicates(df: DataFrame) -> DataFrame:
    """Repeat each row `n_rows` times with a zero-based `copy_no`. Large expansions are spread across tasks."""
    n_rows, start = F.col("n_rows"), F.col("copy_no")
    block_starts = F.sequence(F.lit(0), n_rows - 1, F.lit(_ROWS_PER_BLOCK))
    blocks = df.filter(n_rows > 1).withColumn("copy_no", F.explode(block_starts))
    blocks = blocks.repartition(shuffle_partitions(df.sparkSession), *blocks.columns)
    copies = blocks.withColumn(
        "copy_no",
        F.explode(F.sequence(start, F.least(start + _ROWS_PER_BLOCK, n_rows) - 1)),
    )
    return (
        df.filter(n_rows == 1)
        .withColumn("copy_no", F.lit(0))
        .unionByName(copies)
        .drop("n_rows")
    )


def cap_duplicates(docs: DataFrame) -> DataFrame:
    """Keep between one and `MAX_REPEATS` rows per (`doc_id`, `text`) pair, preserving all columns."""
    return _reduce_hot_keys(
        docs, lambda hot_rows: hot_rows.dropDuplicates(["doc_id", "text"])
    )


def _reduce_hot_keys(
    docs: DataFrame, reduce_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `reduce_fn` only to rows whose `doc_id` is a hot key. `reduce_fn` must preserve column order."""
    hot_keys = find_hot_keys(docs, ["doc_id"], MAX_REPEATS)
    if hot_keys.isEmpty():
        release(hot_keys)
        return docs
    df = docs.alias("docs")
    hot_ids = hot_keys.alias("crowded")
    same_id = F.expr("docs.doc_id <=> crowded.doc_id")
    return df.join(hot_ids, same_id, "left_anti").union(
        reduce_fn(df.join(hot_ids, same_id, "left_semi"))
    )
