"""Helpers for joins and windows on skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailybars.runtime.scratch import materialize

# A single task can still process a group of this size in a few seconds.
MAX_GROUP_ROWS = 250_000


def skew_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with unique keys, allowing Spark to split hot keys across tasks.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle and
    no downstream operator relies on its partitioning. An aggregation on the same key, before or after the
    join, silently prevents this. Adding the key hash to the join keys gives the join its own partitioning.
    A small lookup table is still broadcast. Key types must match on both sides.
    """
    left, right = (
        side.withColumn("key_hash", F.xxhash64(*keys)) for side in (df, lookup_df)
    )
    joined = left.join(right, ["key_hash", *keys], how)
    return joined.select(
        *df.columns, *(name for name in joined.columns if name not in left.columns)
    )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], max_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Return keys whose exact row count exceeds `max_rows`, the limit for a single window task."""
    return materialize(
        df.groupBy(*keys).count().filter(F.col("count") > max_rows).select(*keys)
    )
