"""Deduplicate rows by key and upsert them into a table."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def newest(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """Return the latest row per key by `order_cols`, keeping all of its values, including nulls.

    Uses an aggregate rather than a ranking window, so that each task reduces a heavily duplicated key
    to one row before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("winner")
    )
    return latest.select(
        *(name if name in keys else f"winner.{name}" for name in df.columns)
    )


def upsert(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert batch rows with new keys and fully replace rows with existing keys. Keys must be unique on each side.

    The batch is read twice, so materialize or cache it. Spark then knows its size, and if its keys are
    few enough to broadcast, the stored rows are neither shuffled nor sorted.
    """
    unmatched = stored.join(batch.select(*keys), list(keys), "left_anti")
    return unmatched.select(*stored.columns).union(batch.select(*stored.columns))


def changes(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str], rank: str | None = None
) -> DataFrame:
    """Return the batch rows that are new or changed, unless the matching stored row has a greater `rank`.

    The stored rows are semi-joined to the batch's keys first, so a small batch does not shuffle the whole table.
    """
    values = F.struct(*(name for name in stored.columns if name not in keys))
    existing = stored.join(batch.select(*keys), list(keys), "left_semi").select(
        *keys, values.alias("rival")
    )
    is_superseded = (
        F.coalesce(F.col("rival")[rank] > F.col(rank), F.lit(False))
        if rank
        else F.lit(False)
    )
    joined = batch.join(existing, list(keys), "left")
    return joined.filter(~values.eqNullSafe(F.col("rival")) & ~is_superseded).select(
        *batch.columns
    )


def resolve_upsert(
    df: DataFrame, keys: Sequence[str], is_new_col: str, rank: str | None = None
) -> DataFrame:
    """Apply upsert semantics to a union of stored and batch rows, where `is_new_col` flags the batch rows.

    A new row replaces the stored one unless that has a greater `rank`. As in a join, null keys never match.
    This takes one shuffle, or none if the rows are already partitioned by a subset of the keys.
    """
    key_window = Window.partitionBy(*keys)
    is_new = F.col(is_new_col)
    is_replaced = F.max(is_new).over(key_window)
    if rank:
        stored_rank, new_rank = (
            F.max(F.when(side, F.col(rank))).over(key_window)
            for side in (~is_new, is_new)
        )
        is_replaced &= ~F.coalesce(stored_rank > new_rank, F.lit(False))
    should_keep = reduce(
        lambda acc, key: acc | F.isnull(key), keys, is_new == is_replaced
    )
    return df.withColumn(is_new_col, should_keep).filter(is_new).drop(is_new_col)
