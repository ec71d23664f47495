"""Per-symbol performance metrics. Only finite, positive closes are valid, and each query shuffles prices once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailybars.functions.numbers import growth, price_or_null
from dailybars.operators.series import (
    series_window,
    previous_value,
    filter_valid_closes,
    so_far,
    trailing_window,
)


def daily_returns(prices: DataFrame) -> DataFrame:
    """Compute simple, log and adjusted returns between consecutive closes, regardless of date gaps."""
    closes = filter_valid_closes(prices).select(
        "symbol", "date", "close", price_or_null("adj_close").alias("adj_close")
    )
    ratio = F.col("close") / previous_value("close")
    return closes.select(
        "symbol",
        "date",
        previous_value("date").alias("previous_date"),
        (ratio - 1).alias("simple_return"),
        F.log(ratio).alias("log_return"),
        growth("adj_close", previous_value("adj_close")).alias("adjusted_return"),
    ).filter(F.isnotnull("previous_date"))


def adjusted_bars(prices: DataFrame) -> DataFrame:
    """Adjust OHLC prices for dividends and splits by scaling them by `adj_close / close`.

    If either close is invalid, `factor` is filled from the previous or next valid bar, defaulting to 1.
    When those two factors differ, the switch happens on the day whose raw return it best offsets, which keeps
    the adjusted prices continuous. Volume is not adjusted.
    """
    log_price = F.log(F.coalesce(*map(price_or_null, ("close", "open", "high", "low"))))
    preceding_window = series_window().rowsBetween(Window.unboundedPreceding, -1)
    bars = prices.withColumn(
        "own", F.try_divide(price_or_null("adj_close"), price_or_null("close"))
    ).withColumns(
        {
            "before": F.last("own", ignorenulls=True).over(preceding_window),
            "stretch": F.count("own").over(preceding_window),
            "move": log_price
            - F.last(log_price, ignorenulls=True).over(preceding_window),
        }
    )
    # `stretch` identifies a gap: consecutive bars with no factor, plus the next bar that has one.
    gap_window = Window.partitionBy("symbol", "stretch")
    switch_score = F.col("move") * F.signum(F.col("before") - F.col("after"))
    switch_date = F.max_by("date", F.struct(switch_score, "date")).over(gap_window)
    imputed = F.coalesce(
        F.when(F.col("date") >= switch_date, F.col("after")),
        "before",
        "after",
        F.lit(1.0),
    )
    factors = bars.withColumn("after", F.max("own").over(gap_window)).withColumn(
        "factor", F.coalesce("own", imputed)
    )
    adjusted_cols = (
        (F.col(name) * F.col("factor")).alias(name)
        for name in ("open", "high", "low", "close")
    )
    return factors.select("symbol", "date", *adjusted_cols, "volume", "factor")


def rolling_stats(
    prices: DataFrame, short_period: int = 20, long_period: int = 50
) -> DataFrame:
    """Compute rolling means, highs, lows and return volatility per symbol. Each is null until its window is full."""
    returns = filter_valid_closes(prices).select(
        "symbol",
        "date",
        "close",
        growth("close", previous_value("close")).alias("daily_return"),
        F.row_number().over(series_window()).alias("n_closes"),
    )

    def rolling_agg(
        window_size: int, aggregate: Column, min_periods: int | None = None
    ) -> Column:
        return F.when(
            F.col("n_closes") >= (min_periods or window_size),
            aggregate.over(trailing_window(window_size)),
        )

    return returns.select(
        "symbol",
        "date",
        rolling_agg(short_period, F.avg("close")).alias(f"mean_{short_period}"),
        rolling_agg(long_period, F.avg("close")).alias(f"mean_{long_period}"),
        rolling_agg(short_period, F.max("close")).alias(f"high_{short_period}"),
        rolling_agg(short_period, F.min("close")).alias(f"low_{short_period}"),
        rolling_agg(
            short_period, F.stddev_samp("daily_return"), short_period + 1
        ).alias(f"volatility_{short_period}"),
    )


def latest_snapshot(assets: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each asset's latest close, its change over 1, 7 and 30 calendar days, and its one-year range."""
    age, close = F.col("age"), F.col("close")
    with_age = filter_valid_closes(prices).withColumn(
        "age", F.datediff(F.max("date").over(Window.partitionBy("symbol")), "date")
    )

    def close_as_of(days_ago: int) -> Column:
        return F.min_by(close, F.when(age >= days_ago, age))

    snapshot = with_age.groupBy("symbol").agg(
        F.max("date").alias("last_date"),
        close_as_of(0).alias("close"),
        *(
            growth(close_as_of(0), close_as_of(days)).alias(f"change_{days}d")
            for days in (1, 7, 30)
        ),
        F.max(F.when(age < 365, close)).alias("high_365d"),
        F.min(F.when(age < 365, close)).alias("low_365d"),
    )
    return assets.select("symbol", "asset_type").join(snapshot, "symbol", "left")


def max_drawdowns(prices: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown, with its peak, trough and recovery dates."""
    date = F.col("date")
    close = F.col("close")
    peak = F.col("peak")
    peaks = filter_valid_closes(prices).select(
        "symbol", date, close, F.max(close).over(so_far()).alias("peak")
    )
    drawdowns = peaks.withColumns(
        {
            "drawdown": 1 - close / peak,
            "peak_date": F.max(F.when(close == peak, date)).over(so_far()),
        }
    )
    drawdown_struct = F.struct(
        "drawdown", (-F.unix_date(date)).alias("earliness"), date, peak, "peak_date"
    )
    with_worst = drawdowns.withColumn(
        "worst", F.max(drawdown_struct).over(Window.partitionBy("symbol"))
    )

    worst = F.col("worst")
    has_drawdown = worst.drawdown > 0
    return with_worst.groupBy("symbol").agg(
        F.max("drawdown").alias("max_drawdown"),
        F.min(F.when(has_drawdown, worst.peak_date)).alias("peak_date"),
        F.min(F.when(has_drawdown, worst.date)).alias("trough_date"),
        F.min(
            F.when(has_drawdown & (date > worst.date) & (close >= worst.peak), date)
        ).alias("recovery_date"),
    )
