"""Detect ticker aliases (one asset stored under several symbols) by matching identical bars.

A self-join of the fact table on bar values would produce every pair of symbols sharing a bar, and a
placeholder bar can appear in a large fraction of all symbols. Blocking avoids that pair explosion. A bucket
(the `circle` column) is the set of symbols that share a given set of bars, initially a single bar:

1. Compare each member only with the bucket's representative (`hub`), and link them if they share enough bars.
2. Drop buckets whose other members already belong to a single connected component.
3. Resolve small buckets by collecting their members' bars into one row and comparing them pairwise.
4. Split only the oversized buckets on one more shared bar, and repeat.

Once a bucket is keyed on `min_shared` bars, all its members link to the hub, so `min_shared` iterations
are enough to find every group. Typical ticker renames are resolved in the first iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailybars.functions.numbers import is_valid_price
from dailybars.market import CANDLE_VALUES
from dailybars.operators.components import connected_components
from dailybars.operators.skew import skew_join
from dailybars.runtime.scratch import materialize, release

# Maximum number of members whose bars are collected into one row. Larger buckets are split, not dropped.
MAX_COMPARED = 256


def alias_groups(prices: DataFrame, min_shared: int = 5) -> DataFrame:
    """Return each symbol with its alias group's smallest symbol and size, following links transitively."""
    symbol_bars = materialize(_shared_bars_by_symbol(prices, min_shared))
    members = symbol_bars.select(
        "symbol", F.lit("").alias("circle"), F.lit(0).alias("used")
    )
    groups = symbol_bars.selectExpr("symbol AS node", "symbol AS root").limit(0)
    for still_needed in reversed(range(min_shared)):
        buckets = materialize(_with_hub(_split(members, symbol_bars, still_needed)))
        components = connected_components(
            groups.union(_hub_links(buckets, symbol_bars, min_shared))
        )
        release(members, groups)
        unresolved = materialize(_unresolved_members(buckets, components))
        is_small = F.col("n_members") <= MAX_COMPARED
        groups = connected_components(
            components.union(
                _intra_bucket_links(
                    unresolved.filter(is_small), symbol_bars, min_shared
                )
            )
        )
        members = materialize(unresolved.filter(~is_small))
        release(buckets, components, unresolved)
        if members.isEmpty():
            break
    release(members, symbol_bars)

    group_sizes = groups.groupBy(F.col("root").alias("group_symbol")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    grouped = skew_join(
        _with_group(prices.select("symbol").distinct(), groups),
        group_sizes,
        ["group_symbol"],
        "left",
    )
    return grouped.select(
        "symbol", "group_symbol", F.coalesce("group_size", F.lit(1)).alias("group_size")
    )


def _shared_bars_by_symbol(prices: DataFrame, min_shared: int) -> DataFrame:
    """Collect the ids of the `bars` each symbol shares with another symbol, rarest first and at most one per date."""
    bar_key = ["date", *CANDLE_VALUES]
    valid_bars = prices.filter(
        F.least(
            *(F.coalesce(is_valid_price(name), F.lit(False)) for name in CANDLE_VALUES)
        )
    )
    shared_bars = (
        valid_bars.groupBy(*bar_key)
        .agg(F.count("*").alias("n_holders"))
        .filter(F.col("n_holders") > 1)
    )
    entry = F.struct(
        "n_holders",
        _digest(*(F.col(name).cast("string") for name in bar_key)).alias("id"),
    )
    by_symbol = skew_join(valid_bars, materialize(shared_bars), bar_key).groupBy(
        "symbol"
    )
    return by_symbol.agg(F.sort_array(F.collect_list(entry)).id.alias("bars")).filter(
        F.size("bars") >= min_shared
    )


def _split(members: DataFrame, holdings: DataFrame, still_needed: int) -> DataFrame:
    """Extend each member's bucket key with each subsequent bar that has at least `still_needed` bars after it."""
    bars, offset = F.col("bars"), F.col("used")
    candidate_bars = F.slice(bars, offset + 1, F.size(bars) - offset - still_needed)
    exploded = members.join(holdings, "symbol").select(
        "symbol",
        "circle",
        offset,
        F.size(bars).alias("n_bars"),
        F.posexplode(candidate_bars).alias("skipped", "bar"),
    )
    updated_cols = {
        "circle": _digest(F.col("circle"), F.col("bar")),
        "used": offset + F.col("skipped") + 1,
    }
    return exploded.withColumns(updated_cols).drop("skipped", "bar")


def _with_hub(members: DataFrame) -> DataFrame:
    """Return non-hub members with their bucket's hub. The hub has the most shared bars, so it is likeliest to match."""
    hubs = members.groupBy("circle").agg(
        F.max(F.struct("n_bars", "symbol")).symbol.alias("hub")
    )
    return (
        skew_join(members, hubs, ["circle"])
        .filter(F.col("symbol") != F.col("hub"))
        .drop("n_bars")
    )


def _hub_links(members: DataFrame, holdings: DataFrame, min_shared: int) -> DataFrame:
    member_bars = members.select("symbol", "hub").distinct().join(holdings, "symbol")
    pairs = skew_join(member_bars, holdings.toDF("hub", "hub_bars"), ["hub"])
    return pairs.filter(
        F.size(F.array_intersect("bars", "hub_bars")) >= min_shared
    ).select("symbol", "hub")


def _unresolved_members(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the members of buckets that still span multiple groups, with their group and bucket size."""
    grouped = _with_group(members.drop("hub"), groups)
    has_multiple_groups = F.min("group_symbol") < F.max("group_symbol")
    unresolved = (
        grouped.groupBy("circle")
        .agg(F.when(has_multiple_groups, F.count("*")).alias("n_members"))
        .dropna()
    )
    return skew_join(grouped, unresolved, ["circle"])


def _intra_bucket_links(
    members: DataFrame, holdings: DataFrame, min_shared: int
) -> DataFrame:
    """Return the edges between groups found by comparing members pairwise within each bucket."""

    def find_edges(member: Column) -> Column:
        def is_linked(other: Column) -> Column:
            is_ordered_pair = other.group_symbol < member.group_symbol
            return is_ordered_pair & (
                F.size(F.array_intersect(member.bars, other.bars)) >= min_shared
            )

        linked_groups = F.array_distinct(F.filter("members", is_linked).group_symbol)
        return F.struct(member.group_symbol.alias("node"), linked_groups.alias("roots"))

    member_list = F.collect_list(F.struct("group_symbol", "bars")).alias("members")
    buckets = members.join(holdings, "symbol").groupBy("circle").agg(member_list)
    return buckets.select(F.inline(F.transform("members", find_edges))).select(
        "node", F.explode("roots")
    )


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    joined = rows.join(groups.withColumnRenamed("node", "symbol"), "symbol", "left")
    return joined.withColumn("group_symbol", F.coalesce("root", "symbol")).drop("root")


def _digest(*cols: Column) -> Column:
    return F.sha2(F.concat_ws("|", *cols), 224)
