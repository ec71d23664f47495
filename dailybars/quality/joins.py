"""Exact-date joins for spot-checking feed alignment. Values are not forward-filled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailybars.market import BITCOIN
from dailybars.operators.series import join_on_date, filter_symbol


def latest_rows(df: DataFrame, limit: int, *tie_breakers: str) -> DataFrame:
    """Return the latest `limit` rows across all series. Each task keeps only its top rows, avoiding a full sort."""
    return df.orderBy(F.desc("date"), *tie_breakers).limit(limit)


def join_benchmark_to_macro(
    prices: DataFrame, macro: DataFrame, benchmark: str = BITCOIN
) -> DataFrame:
    """Join macro values to the benchmark's close on date."""
    return join_on_date(macro, _benchmark_closes(prices, benchmark)).select(
        "date", "btc_close", "metric", "value"
    )


def join_symbols_to_benchmark(
    prices: DataFrame, symbols: Sequence[str], benchmark: str = BITCOIN
) -> DataFrame:
    """Join the given symbols' closes to the benchmark's close on date."""
    symbol_closes = prices.filter(F.col("symbol").isin(*symbols)).select(
        "date", "symbol", "close"
    )
    return join_on_date(symbol_closes, _benchmark_closes(prices, benchmark))


def latest_asset_prices(
    prices: DataFrame, assets: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the latest `limit` price rows whose symbol exists in the asset dimension."""
    matched_prices = prices.select("symbol", "date", "close", "volume").join(
        assets, "symbol", "left_semi"
    )
    return latest_rows(matched_prices, limit, "symbol")


def _benchmark_closes(prices: DataFrame, benchmark: str) -> DataFrame:
    return filter_symbol(prices, benchmark).select(
        "date", F.col("close").alias("btc_close")
    )
