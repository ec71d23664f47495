"""Market breadth by asset type. Asset types can be heavily skewed, so each query reduces map-side before grouping."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailybars.functions.dates import year_month
from dailybars.functions.numbers import is_finite
from dailybars.operators.series import (
    filter_valid_closes,
    compute_returns,
    so_far,
    with_asset_type,
)

QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def turnover_rollup(prices: DataFrame, assets: DataFrame) -> DataFrame:
    """Aggregate turnover (close times volume) by asset type and month, with subtotals labelled 'ALL'."""
    volume = F.col("volume")
    valid_bars = filter_valid_closes(prices).filter(is_finite(volume) & (volume >= 0))
    monthly = valid_bars.groupBy("symbol", F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("n_rows"), F.sum(F.col("close") * volume).alias("turnover")
    )
    totals = (
        with_asset_type(monthly, assets)
        .cube("asset_type", "month")
        .agg(
            F.grouping_id().cast("int").alias("level"),
            F.sum("n_rows").alias("n_rows"),
            F.count_distinct("symbol").alias("n_symbols"),
            F.sum("turnover").alias("turnover"),
        )
    )
    return totals.select(
        F.lit(["type_month", "type", "month", "total"])[F.col("level")].alias("grain"),
        F.coalesce("asset_type", F.lit("ALL")).alias("asset_type"),
        F.coalesce(year_month("month"), F.lit("ALL")).alias("year_month"),
        "n_rows",
        "n_symbols",
        "turnover",
    )


def top_movers(prices: DataFrame, assets: DataFrame, count: int = 5) -> DataFrame:
    """Return each day's top gainers and losers per asset type. Spark also applies the limit before the shuffle."""
    daily_return = F.col("daily_return")
    returns = with_asset_type(compute_returns(prices).filter(daily_return != 0), assets)
    returns = returns.withColumn(
        "direction", F.when(daily_return > 0, "up").otherwise("down")
    )
    partition_cols = ("date", "asset_type", "direction")
    rank = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(
            F.abs(daily_return).desc(), "symbol"
        )
    )
    return returns.select(
        *partition_cols, rank.alias("place"), "symbol", daily_return
    ).filter(F.col("place") <= count)


def breadth_index(prices: DataFrame, assets: DataFrame) -> DataFrame:
    """Compute daily advance and decline counts, the advance-decline line and an equal-weight index per asset type."""
    daily_return = F.col("daily_return")
    daily_stats = (
        with_asset_type(compute_returns(prices), assets)
        .groupBy("asset_type", "date")
        .agg(
            F.count_if(daily_return > 0).alias("n_up"),
            F.count_if(daily_return < 0).alias("n_down"),
            F.count_if(daily_return == 0).alias("n_flat"),
            F.avg(daily_return).alias("mean_return"),
        )
    )
    return daily_stats.withColumns(
        {
            "advance_decline": F.sum(F.col("n_up") - F.col("n_down")).over(
                so_far("asset_type")
            ),
            "index_level": 100
            * F.product(1 + F.col("mean_return")).over(so_far("asset_type")),
        }
    )


def return_quantiles(
    prices: DataFrame, assets: DataFrame, accuracy: int = 5000
) -> DataFrame:
    """Estimate daily return quantiles per asset type and month, using a sketch with rank error 1 / `accuracy`."""
    by_month = with_asset_type(compute_returns(prices), assets).groupBy(
        "asset_type", F.trunc("date", "month").alias("month")
    )
    monthly_stats = by_month.agg(
        F.count("*").alias("n_returns"),
        F.percentile_approx("daily_return", list(QUANTILES.values()), accuracy).alias(
            "estimates"
        ),
    )
    quantile_cols = (
        F.col("estimates")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return monthly_stats.select(
        "asset_type",
        year_month("month").alias("year_month"),
        "n_returns",
        *quantile_cols
    )
