"""Volume and cardinality metrics for raw feeds, using fixed-size sketches to avoid shuffling keys."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailybars.operators.merge import union_by_name
from dailybars.operators.staging import series_column

# 2^15 HyperLogLog registers give a standard error of 0.6 percent.
REGISTER_BITS = 15


def landing_cardinality(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per feed and fetch day, and estimate distinct series, distinct keys and cumulative distinct keys."""
    keys_df = _union_feed_keys(raw_tables).filter(F.isnotnull("date"))
    # Hash the inputs because the HLL sketch ignores empty strings, which must be counted here.
    daily_sketches_df = keys_df.groupBy(
        "table_name", F.col("fetched_at").cast("date").alias("fetch_date")
    ).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(F.xxhash64("series"), REGISTER_BITS).alias("series"),
        F.hll_sketch_agg(F.xxhash64("date", "series"), REGISTER_BITS).alias("keys"),
    )
    cumulative_window = Window.partitionBy("table_name").orderBy("fetch_date")
    return daily_sketches_df.select(
        "table_name",
        "fetch_date",
        "n_rows",
        F.hll_sketch_estimate("series").alias("n_series"),
        F.hll_sketch_estimate("keys").alias("n_keys"),
        F.hll_sketch_estimate(F.hll_union_agg("keys").over(cumulative_window)).alias(
            "n_keys_so_far"
        ),
    )


def hot_series(raw_tables: Mapping[str, DataFrame], share: float = 0.002) -> DataFrame:
    """Return every series with at least `share` of its feed's rows, and none with less than half of that.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the rows, regardless of input order.
    With m = 20 / share, that is well within the margin on either side of the cutoff at 0.75 * `share`.
    """
    top_k = math.ceil(2 / share)
    num_counters = math.ceil(20 / share)
    feed_stats_df = (
        _union_feed_keys(raw_tables)
        .groupBy("table_name")
        .agg(
            F.call_function(
                "approx_top_k", F.col("series"), F.lit(top_k), F.lit(num_counters)
            ).alias("frequent"),
            F.count("*").alias("total_rows"),
        )
    )
    candidates_df = feed_stats_df.select(
        "table_name",
        F.inline("frequent").alias("series", "estimated_rows"),
        "total_rows",
    )
    return candidates_df.filter(
        F.col("estimated_rows") >= 0.75 * share * F.col("total_rows")
    )


def _union_feed_keys(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_by_name(
        raw_df.select(
            F.lit(name).alias("table_name"),
            "fetched_at",
            "date",
            F.col(series_column(raw_df)).alias("series"),
        )
        for name, raw_df in raw_tables.items()
    ).filter(F.isnotnull("series"))
