"""Resample OHLCV bars to longer periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailybars.functions.dates import DAY, utc_date
from dailybars.functions.numbers import finite_or_null
from dailybars.market import CANDLE_VALUES
from dailybars.operators.bars import bar_aggregates
from dailybars.sources import candles


def period_bars(
    prices: DataFrame, periods: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Resample daily bars to calendar periods: 'week' (starting Monday), 'month', 'quarter' or 'year'."""
    period_starts = (
        F.struct(
            F.lit(period).alias("period"), F.trunc("date", period).alias("period_start")
        )
        for period in periods
    )
    value_cols = (finite_or_null(name).alias(name) for name in CANDLE_VALUES)
    daily_bars = prices.select(
        "symbol", "date", *value_cols, F.inline(F.array(*period_starts))
    )
    return daily_bars.groupBy("symbol", "period", "period_start").agg(
        *bar_aggregates("date", "n_days")
    )


def intraday_to_daily(responses: DataFrame) -> DataFrame:
    """Resample intraday candles to UTC daily bars, keeping the latest version of each to avoid double-counting volume.

    Candles with timestamps outside the supported date range are grouped under a null date.
    """
    deduped = candles.latest_candles(
        candles.decode(responses.filter(F.col("granularity") < DAY))
    )
    by_day = deduped.groupBy(
        F.col("product_id").alias("symbol"),
        "granularity",
        utc_date("epoch_seconds").alias("date"),
    )
    bars = by_day.agg(*bar_aggregates("epoch_seconds", "n_candles"))
    return bars.withColumn(
        "is_complete", F.col("n_candles") * F.col("granularity") >= DAY
    )
