"""Order-dependent operations on groups that may be too large for one task.

A window function processes each group in a single task. Here groups are range-partitioned into slices instead;
windows run within each slice, and one summary row per slice provides the offsets for later slices.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailybars.runtime.scratch import materialize


def with_range_slices(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Add `slice`, a range partition ID that is non-decreasing in `order_col` within each group.

    No slice is larger than a shuffle partition. Range bounds are sampled and would change on recomputation,
    so the result is materialized.
    """
    return materialize(
        df.repartitionByRange(*keys, order_col).withColumn(
            "slice", F.spark_partition_id()
        )
    )


def rank_within_groups(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Add each row's zero-based `rank` within its group, by a unique `order_col`, and the group size `n_ranked`."""
    slice_keys = [*keys, "slice"]
    group_window = Window.partitionBy(*keys)
    sliced = with_range_slices(df, keys, order_col)
    size = F.count("*")
    offsets = sliced.groupBy(*slice_keys).agg(
        (F.sum(size).over(group_window.orderBy("slice")) - size).alias("before"),
        F.sum(size).over(group_window).alias("n_ranked"),
    )
    rank = (
        F.col("before")
        + F.row_number().over(Window.partitionBy(*slice_keys).orderBy(order_col))
        - 1
    )
    return sliced.join(offsets, slice_keys).select(
        *df.columns, rank.alias("rank"), "n_ranked"
    )


def sliced_median(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's exact `median` from range slices of its distinct `value`s and their frequency `n`."""
    group_window = Window.partitionBy(*keys)
    slice_sizes = counts.groupBy(*keys, "slice").agg(F.sum("n").alias("size"))
    offsets = slice_sizes.withColumns(
        {
            "before": F.sum("size").over(group_window.orderBy("slice")) - F.col("size"),
            "lower": F.shiftright(F.sum("size").over(group_window) + 1, 1),
            "upper": F.shiftright(F.sum("size").over(group_window), 1) + 1,
        }
    )
    offset = F.col("before")
    lower = F.col("lower")
    upper = F.col("upper")
    cumulative_count = F.col("reached")
    median_slices = offsets.filter((offset < upper) & (offset + F.col("size") >= lower))
    running_count = F.sum("n").over(Window.partitionBy(*keys, "slice").orderBy("value"))
    ranked = counts.join(median_slices, [*keys, "slice"]).withColumn(
        "reached", offset + running_count
    )
    low, high = (
        F.min(F.when(cumulative_count >= position, F.col("value")))
        for position in (lower, upper)
    )
    return ranked.groupBy(*keys).agg((low / 2 + high / 2).alias("median"))


def number_runs(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str
) -> DataFrame:
    """Add `run_no`, which starts at 1 in each group and increments whenever `value_col` differs from the previous row.

    `order_col` must be unique within a group. `value_col` must not be null; wrap nullable columns in a struct.
    """
    slice_keys = [*keys, "slice"]
    slice_window = Window.partitionBy(*slice_keys).orderBy(order_col)
    has_changed = F.coalesce(
        F.col(value_col) != F.lag(value_col).over(slice_window), F.lit(False)
    )
    sliced = with_range_slices(df, keys, order_col)
    local_runs = sliced.withColumn("changed", has_changed).withColumn(
        "changes", F.count_if("changed").over(slice_window)
    )

    # Only groups at a slice boundary can span several slices, and each slice has at most two of them.
    key = F.struct(*keys)
    boundary_keys = (
        sliced.groupBy("slice")
        .agg(F.array(F.min(key), F.max(key)).alias("ends"))
        .select("slice", F.inline("ends"))
    )
    summaries = (
        local_runs.join(F.broadcast(boundary_keys), slice_keys, "left_semi")
        .groupBy(*slice_keys)
        .agg(
            F.min_by(value_col, order_col).alias("head"),
            F.max_by(value_col, order_col).alias("tail"),
            F.max("changes").alias("inner"),
        )
    )
    group_window = Window.partitionBy(*keys).orderBy("slice")
    boundary_change = F.coalesce(
        F.col("head") != F.lag("tail").over(group_window), F.lit(False)
    ).cast("int")
    run_offset = F.sum(F.col("seam") + F.col("inner")).over(group_window) - F.col(
        "inner"
    )
    offsets = summaries.withColumn("seam", boundary_change).select(
        *slice_keys, run_offset.alias("earlier")
    )

    run_no = F.zeroifnull("earlier") + F.col("changes") + 1
    return local_runs.join(F.broadcast(offsets), slice_keys, "left").select(
        *df.columns, run_no.alias("run_no")
    )
