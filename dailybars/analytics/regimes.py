"""Classify days as risk-on or risk-off using directional signals from Bitcoin and the four macro proxies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailybars.market import DOLLAR_INDEX, GOLD, OIL, TREASURY_YIELD
from dailybars.operators.series import (
    column_name,
    join_as_of,
    align_market_series,
    compute_returns,
)

# Score contribution when a series rises. The dollar and gold are safe havens, so a rise in either signals risk-off.
SIGNAL_WEIGHTS = {
    "btc_close": 1,
    column_name(TREASURY_YIELD): 1,
    column_name(OIL): 1,
    column_name(DOLLAR_INDEX): -1,
    column_name(GOLD): -1,
}


def daily_regimes(prices: DataFrame, macro: DataFrame, lookback: int = 20) -> DataFrame:
    """Compute each market day's `score` and `regime` from the direction of each series over `lookback` market days.

    The unpartitioned windows process one row per date, regardless of fact table size.
    """
    date_window = Window.orderBy("date")
    score = sum(
        weight * F.signum(F.col(name) - F.lag(name, lookback).over(date_window))
        for name, weight in SIGNAL_WEIGHTS.items()
    )
    scored = (
        align_market_series(prices, macro)
        .select("date", score.cast("int").alias("score"))
        .dropna()
    )
    regime = (
        F.when(F.col("score") > 0, "risk_on")
        .when(F.col("score") < 0, "risk_off")
        .otherwise("neutral")
    )
    return scored.withColumn("regime", regime)


def with_regime_streaks(regimes: DataFrame) -> DataFrame:
    """Add the start date of each row's regime streak and the row's day number within that streak."""
    date_window = Window.orderBy("date")
    is_streak_start = ~F.equal_null("regime", F.lag("regime").over(date_window))
    with_starts = regimes.withColumn(
        "spell_start", F.when(is_streak_start, F.col("date"))
    )
    streaks = with_starts.withColumn(
        "spell_start", F.max("spell_start").over(date_window)
    )
    return streaks.withColumn(
        "spell_day",
        F.row_number().over(Window.partitionBy("spell_start").orderBy("date")),
    )


def returns_by_regime(prices: DataFrame, regimes: DataFrame) -> DataFrame:
    """Summarise each symbol's returns by the regime as of the previous day."""
    labelled = join_as_of(
        compute_returns(prices), regimes.select("date", "regime"), F.date_sub("date", 1)
    )
    daily_return = F.col("daily_return")
    return (
        labelled.filter(F.isnotnull("regime"))
        .groupBy("symbol", "regime")
        .agg(
            F.count("*").alias("n_returns"),
            F.count_if(daily_return > 0).alias("n_up"),
            F.avg(daily_return).alias("mean_return"),
            F.stddev_samp(daily_return).alias("volatility"),
        )
    )
