"""Compare assets and macro metrics against Bitcoin as a benchmark.

Returns are computed between dates present in both series, so an ETF's Monday return is compared
with Bitcoin's return over the whole weekend.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailybars.functions.numbers import growth, is_finite, is_valid_price, price_or_null
from dailybars.functions.statistics import beta, correlation
from dailybars.market import BITCOIN, ETF
from dailybars.operators.series import (
    series_window,
    join_on_date,
    filter_asset_type,
    previous_value,
    filter_valid_closes,
    filter_symbol,
    trailing_window,
)


def etf_tracking(
    prices: DataFrame, assets: DataFrame, benchmark: str = BITCOIN, min_pairs: int = 20
) -> DataFrame:
    """Compute each ETF's beta, correlation, tracking error and tracking difference against the benchmark."""
    pairs = _paired_returns(filter_asset_type(prices, assets, ETF), prices, benchmark)
    etf_growth, btc_growth = (
        F.max_by(close, "date") / F.min_by(close, "date")
        for close in ("close", "btc_close")
    )
    tracking_stats = pairs.groupBy("symbol").agg(
        F.count("own").alias("n_pairs"),
        beta("own", "btc").alias("beta"),
        correlation("own", "btc").alias("correlation"),
        F.stddev_samp(F.col("own") - F.col("btc")).alias("tracking_error"),
        (etf_growth - btc_growth).alias("tracking_difference"),
    )
    return tracking_stats.filter(F.col("n_pairs") >= min_pairs)


def reopening_gaps(
    prices: DataFrame, assets: DataFrame, benchmark: str = BITCOIN
) -> DataFrame:
    """Compute each ETF's opening gap after one or more days with no bar, and the benchmark return over that period."""
    etf_prices = filter_asset_type(prices, assets, ETF).select(
        "symbol",
        "date",
        "open",
        previous_value("date").alias("previous_date"),
        previous_value("close").alias("previous_close"),
    )
    gaps = etf_prices.filter(
        (F.datediff("date", "previous_date") >= 2)
        & is_valid_price("open")
        & is_valid_price("previous_close")
    )
    opens = filter_symbol(prices, benchmark).select(
        "date", price_or_null("open").alias("btc_open")
    )
    closes = _benchmark_closes(prices, benchmark).withColumnRenamed(
        "date", "previous_date"
    )
    return join_on_date(
        join_on_date(gaps, opens, "left"), closes, "left", "previous_date"
    ).select(
        "symbol",
        "date",
        "previous_date",
        growth("open", "previous_close").alias("opening_gap"),
        growth("btc_open", "btc_close").alias("btc_move"),
    )


def rolling_correlation(
    prices: DataFrame, benchmark: str = BITCOIN, window_size: int = 30
) -> DataFrame:
    """Compute each asset's rolling correlation and beta to the benchmark over `window_size` paired returns."""
    # Moments are accumulated in one pass over the window frame, so a constant series has a variance of exactly 0.
    moments = _paired_returns(prices, prices, benchmark).select(
        "symbol",
        "date",
        F.row_number().over(series_window()).alias("n_dates"),
        F.covar_pop("own", "btc")
        .over(trailing_window(window_size))
        .alias("covariance"),
        F.var_pop("own").over(trailing_window(window_size)).alias("own_variance"),
        F.var_pop("btc").over(trailing_window(window_size)).alias("btc_variance"),
    )
    return moments.filter(F.col("n_dates") > window_size).select(
        "symbol",
        "date",
        F.try_divide(
            "covariance", F.sqrt("own_variance") * F.sqrt("btc_variance")
        ).alias("correlation"),
        F.try_divide("covariance", "btc_variance").alias("beta"),
    )


def macro_lead_lag(
    prices: DataFrame,
    macro: DataFrame,
    benchmark: str = BITCOIN,
    max_lag: int = 5,
    min_pairs: int = 20,
) -> DataFrame:
    """Cross-correlate benchmark returns with each metric's changes. A positive lag means the metric leads."""
    changes = join_on_date(
        macro.filter(is_finite("value")), _benchmark_closes(prices, benchmark)
    ).select(
        "metric",
        "date",
        growth("btc_close", previous_value("btc_close", "metric")).alias("btc"),
        (F.col("value") - previous_value("value", "metric")).alias("change"),
    )
    shifted = F.array(
        *(
            F.lag("change", lag).over(series_window("metric"))
            for lag in range(-max_lag, max_lag + 1)
        )
    )
    with_lags = changes.withColumn("shifted", shifted)
    pairs = with_lags.select(
        "metric", "btc", F.posexplode("shifted").alias("place", "change")
    )
    valid_pairs = pairs.filter(F.isnotnull("btc") & F.isnotnull("change"))
    lag_correlations = valid_pairs.groupBy(
        "metric", (F.col("place") - max_lag).alias("lag_steps")
    ).agg(
        F.count("*").alias("n_pairs"), correlation("btc", "change").alias("correlation")
    )
    return lag_correlations.filter(F.col("n_pairs") >= min_pairs)


def _benchmark_closes(prices: DataFrame, benchmark: str) -> DataFrame:
    return filter_valid_closes(filter_symbol(prices, benchmark)).select(
        "date", F.col("close").alias("btc_close")
    )


def _paired_returns(
    asset_prices: DataFrame, prices: DataFrame, benchmark: str
) -> DataFrame:
    """Compute asset (`own`) and benchmark (`btc`) returns on common dates. Both are null in a symbol's first row."""
    joined = join_on_date(
        filter_valid_closes(asset_prices).filter(F.col("symbol") != benchmark),
        _benchmark_closes(prices, benchmark),
    )
    return joined.withColumns(
        {
            "own": growth("close", previous_value("close")),
            "btc": growth("btc_close", previous_value("btc_close")),
        }
    )
