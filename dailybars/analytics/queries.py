"""Analytics queries on a data or warehouse directory. Queries that take `output` also publish their result there."""

from pyspark.sql import DataFrame, SparkSession

from dailybars.analytics import (
    aliases,
    alignment,
    backtests,
    benchmark,
    breadth,
    cross_rates,
    performance,
    periods,
    regimes,
)
from dailybars.runtime.scratch import materialize
from dailybars.sources.datasets import publish, report_rejected
from dailybars.sources.tables import (
    resolve_output_folder,
    read_assets,
    read_feed,
    read_macro,
    read_prices,
)


def market_daily_panel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a wide table of Bitcoin, its five ETFs and the four macro proxies, with one row per date."""
    panel = alignment.daily_panel(
        read_prices(spark, data_dir), read_macro(spark, data_dir)
    )
    return publish(panel, resolve_output_folder(spark, data_dir, output, "daily-panel"))


def calendar_aligned_prices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each symbol's closes, forward-filled to a seven-day calendar."""
    aligned = alignment.calendar_aligned(read_prices(spark, data_dir))
    return publish(
        aligned, resolve_output_folder(spark, data_dir, output, "aligned-prices")
    )


def prices_with_macro_asof(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish an as-of join of prices to the latest values of the four macro proxies."""
    joined = alignment.with_macro_as_of(
        read_prices(spark, data_dir), read_macro(spark, data_dir)
    )
    return publish(
        joined, resolve_output_folder(spark, data_dir, output, "prices-with-macro")
    )


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly and monthly bars."""
    return periods.period_bars(read_prices(spark, data_dir))


def intraday_to_daily_bars(
    spark: SparkSession, data_dir: str, report: str | None = None
) -> DataFrame:
    """Resample raw intraday candles to daily bars.

    Candles whose timestamps cannot be converted to a date are excluded, and their counts are written to `report`.
    """
    bars = materialize(
        periods.intraday_to_daily(read_feed(spark, data_dir, "candle_payloads"))
    )
    undated = bars.filter("date IS NULL").select("symbol", "granularity", "n_candles")
    report_rejected(
        undated,
        resolve_output_folder(spark, data_dir, report, "undated"),
        "sets of undated candles",
    )
    return bars.filter("date IS NOT NULL")


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's simple, log and adjusted returns."""
    return performance.daily_returns(read_prices(spark, data_dir))


def adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored bars with OHLC prices adjusted for dividends and splits."""
    return performance.adjusted_bars(read_prices(spark, data_dir))


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages, trading range and volatility per symbol and day."""
    return performance.rolling_stats(read_prices(spark, data_dir))


def latest_asset_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's latest close, recent changes and one-year range."""
    return performance.latest_snapshot(
        read_assets(spark, data_dir), read_prices(spark, data_dir)
    )


def max_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and recovery date."""
    return performance.max_drawdowns(read_prices(spark, data_dir))


def turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate turnover by asset type and month, with subtotals."""
    return breadth.turnover_rollup(
        read_prices(spark, data_dir), read_assets(spark, data_dir)
    )


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top five gainers and losers per asset type."""
    return breadth.top_movers(
        read_prices(spark, data_dir), read_assets(spark, data_dir)
    )


def market_breadth_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute advance and decline counts and an equal-weight index per asset type."""
    return breadth.breadth_index(
        read_prices(spark, data_dir), read_assets(spark, data_dir)
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of daily returns per asset type and month."""
    return breadth.return_quantiles(
        read_prices(spark, data_dir), read_assets(spark, data_dir)
    )


def etf_btc_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how closely each ETF tracks Bitcoin."""
    return benchmark.etf_tracking(
        read_prices(spark, data_dir), read_assets(spark, data_dir)
    )


def etf_reopening_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ETF's opening gap after a trading break, and Bitcoin's return over the same period."""
    return benchmark.reopening_gaps(
        read_prices(spark, data_dir), read_assets(spark, data_dir)
    )


def rolling_btc_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's rolling correlation and beta to Bitcoin over its last 30 returns."""
    return benchmark.rolling_correlation(read_prices(spark, data_dir))


def btc_macro_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lead-lag correlations between each macro metric and Bitcoin."""
    return benchmark.macro_lead_lag(
        read_prices(spark, data_dir), read_macro(spark, data_dir)
    )


def risk_regime_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each market day as risk-on, risk-off or neutral, with the length of the current streak."""
    return regimes.with_regime_streaks(
        regimes.daily_regimes(read_prices(spark, data_dir), read_macro(spark, data_dir))
    )


def risk_regime_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each asset's returns by the regime as of the previous day."""
    prices = read_prices(spark, data_dir)
    return regimes.returns_by_regime(
        prices, regimes.daily_regimes(prices, read_macro(spark, data_dir))
    )


def symbol_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols linked by chains of ticker renames, detected by matching identical bars."""
    return aliases.alias_groups(read_prices(spark, data_dir))


def usd_cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's daily USD rate by chaining trading pairs."""
    return cross_rates.cross_rates(read_prices(spark, data_dir))


def momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly quintile portfolios per asset type, ranked by trailing three-month return."""
    return backtests.momentum_portfolios(
        read_prices(spark, data_dir), read_assets(spark, data_dir)
    )


def value_at_risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's daily 95% value at risk (VaR) and expected shortfall, and flag VaR breaches."""
    return backtests.value_at_risk(read_prices(spark, data_dir))
