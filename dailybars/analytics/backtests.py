"""Backtests of simple rules. Each day uses only earlier data, to avoid look-ahead bias."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailybars.analytics.performance import adjusted_bars
from dailybars.functions.dates import year_month
from dailybars.functions.numbers import growth
from dailybars.operators.ordering import rank_within_groups
from dailybars.operators.series import (
    series_window,
    filter_valid_closes,
    compute_returns,
    so_far,
    with_asset_type,
)
from dailybars.runtime.scratch import materialize, release

RANKING_DECIMALS = 9


def value_at_risk(
    prices: DataFrame, lookback: int = 100, tail_size: int = 5
) -> DataFrame:
    """Compute historical value at risk (VaR) from each symbol's previous `lookback` returns, and flag breaches.

    VaR is the loss on the `tail_size`-th worst of those returns, and expected shortfall is the mean loss on the
    `tail_size` worst. `breach_rate` is the symbol's cumulative fraction of breaches. Prices are shuffled once.
    """
    past_returns = F.collect_list("daily_return").over(
        series_window().rowsBetween(-lookback, -1)
    )
    returns = (
        compute_returns(prices)
        .withColumn("past", past_returns)
        .filter(F.size("past") == lookback)
    )
    tails = returns.select(
        "symbol",
        "date",
        "daily_return",
        F.slice(F.sort_array("past"), 1, tail_size).alias("worst"),
    )
    threshold = F.col("worst")[tail_size - 1]
    risk_metrics = tails.select(
        "symbol",
        "date",
        "daily_return",
        (0 - threshold).alias("value_at_risk"),
        (F.aggregate("worst", F.lit(0.0), lambda acc, x: acc - x) / tail_size).alias(
            "expected_shortfall"
        ),
        (F.col("daily_return") < threshold).alias("is_breach"),
    )
    return risk_metrics.withColumn(
        "breach_rate", F.avg(F.col("is_breach").cast("int")).over(so_far())
    )


def momentum_portfolios(
    prices: DataFrame,
    assets: DataFrame,
    lookback_months: int = 3,
    n_portfolios: int = 5,
) -> DataFrame:
    """Backtest equal-weight portfolios per asset type, rebalanced monthly on adjusted returns over `lookback_months`.

    `quintile` 1 holds the worst performers. Each row has the number of total and new holdings, their mean return
    for the month, and the cumulative `growth` of one unit. A holding with no price in the month has a return of 0.
    """
    holdings = materialize(
        with_asset_type(_monthly_holding_returns(prices, lookback_months), assets)
    )
    ranked = rank_within_groups(holdings, ["asset_type", "month"], "standing")
    release(holdings)
    assigned = ranked.withColumn(
        "quintile", F.expr(f"int({n_portfolios:d} * rank DIV n_ranked + 1)")
    )
    previous_month_window = (
        Window.partitionBy("symbol").orderBy("month").rangeBetween(-1, -1)
    )
    assigned = assigned.withColumn(
        "stays",
        F.col("quintile").eqNullSafe(F.max("quintile").over(previous_month_window)),
    )

    results = assigned.groupBy("asset_type", "month", "quintile").agg(
        F.count("*").alias("n_symbols"),
        F.count_if(~F.col("stays")).alias("n_entered"),
        F.avg("held_return").alias("mean_return"),
    )
    compounded = F.product(1 + F.col("mean_return")).over(
        Window.partitionBy("asset_type", "quintile").orderBy("month")
    )
    month_label = year_month(
        F.make_date(F.expr("int(month DIV 12)"), F.col("month") % 12 + 1, F.lit(1))
    )
    return results.select(
        *("asset_type", month_label.alias("year_month"), "quintile"),
        *("n_symbols", "n_entered", "mean_return", compounded.alias("growth")),
    )


def _monthly_holding_returns(prices: DataFrame, lookback_months: int) -> DataFrame:
    """Compute each symbol's holding-period return for every `month` with a momentum ranking key (`standing`)."""
    month_index = F.year("date") * 12 + F.month("date") - 1
    by_month = filter_valid_closes(adjusted_bars(prices)).groupBy(
        "symbol", month_index.alias("ended")
    )
    price = F.col("price")
    month_window = Window.partitionBy("symbol").orderBy("ended")

    def price_at(month_offset: int) -> Column:
        return F.max(price).over(month_window.rangeBetween(month_offset, month_offset))

    holdings = by_month.agg(F.max_by("close", "date").alias("price")).select(
        "symbol",
        (F.col("ended") + 1).alias("month"),
        F.struct(
            F.round(price / price_at(-lookback_months), RANKING_DECIMALS).alias(
                "momentum"
            ),
            "symbol",
        ).alias("standing"),
        F.zeroifnull(growth(price_at(1), price)).alias("held_return"),
    )
    return holdings.filter(
        F.isnotnull("standing.momentum")
        & (F.col("month") <= prices.agg(F.max(month_index)).scalar())
    )
