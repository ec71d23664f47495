"""Daily time series operators: windows, returns, asset types and date joins.

The fact tables have one row per series and date, so the size of a series is bounded by the number of
calendar days regardless of table size. This makes it safe to partition windows by series and to
broadcast a few selected series.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dailybars.functions.numbers import growth, is_finite, is_valid_price
from dailybars.market import BITCOIN, MACRO_PROXIES, UNKNOWN


def series_window(series_col: str = "symbol") -> WindowSpec:
    """Return a window partitioned by series and ordered by date."""
    return Window.partitionBy(series_col).orderBy("date")


def so_far(series_col: str = "symbol") -> WindowSpec:
    """Return an expanding window from the start of the series through the current row."""
    return series_window(series_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def trailing_window(n_rows: int, series_col: str = "symbol") -> WindowSpec:
    """Return a rolling window of `n_rows` rows per series, ending at the current row."""
    return series_window(series_col).rowsBetween(1 - n_rows, Window.currentRow)


def previous_value(col_name: str, series_col: str = "symbol") -> Column:
    """Return a column's value from the previous row of the same series."""
    return F.lag(col_name).over(series_window(series_col))


def filter_valid_closes(prices: DataFrame) -> DataFrame:
    """Keep rows with a finite, positive close."""
    return prices.filter(is_valid_price("close"))


def compute_returns(prices: DataFrame) -> DataFrame:
    """Compute `daily_return` and elapsed `days` between a symbol's consecutive valid closes, keyed by the later `date`."""
    return _series_changes(
        filter_valid_closes(prices),
        "symbol",
        "daily_return",
        growth("close", previous_value("close")),
    )


def changes(macro: DataFrame) -> DataFrame:
    """Compute `change` and elapsed `days` between a metric's consecutive finite values, keyed by the later `date`.

    Values can be zero or negative, so the change is a difference rather than a ratio.
    """
    return _series_changes(
        macro.filter(is_finite("value")),
        "metric",
        "change",
        F.col("value") - previous_value("value", "metric"),
    )


def with_asset_type(
    df: DataFrame, assets: DataFrame, absent: str | None = UNKNOWN
) -> DataFrame:
    """Add each symbol's `asset_type`. The dimension grows with the data, so the join strategy is left to Spark."""
    joined = df.join(assets.select("symbol", "asset_type"), "symbol", "left")
    return joined.select(
        *df.columns, F.coalesce("asset_type", F.lit(absent)).alias("asset_type")
    )


def filter_asset_type(
    prices: DataFrame, assets: DataFrame, asset_type: str
) -> DataFrame:
    """Keep price rows for the given asset type."""
    return prices.join(
        assets.filter(F.col("asset_type") == asset_type), "symbol", "left_semi"
    )


def filter_symbol(prices: DataFrame, symbol: str) -> DataFrame:
    """Keep rows for the given symbol. The result has at most one row per date."""
    return prices.filter(F.col("symbol") == symbol)


def pivot_series(
    df: DataFrame, series_col: str, value_col: str, series_names: Sequence[str]
) -> DataFrame:
    """Pivot the given series into one column each, with a row for every date present in any of them."""
    series = F.col(series_col)
    agg_exprs = (
        F.max(F.when(series == name, F.col(value_col))).alias(column_name(name))
        for name in series_names
    )
    return df.filter(series.isin(*series_names)).groupBy("date").agg(*agg_exprs)


def column_name(series_name: str) -> str:
    """Return the column name `pivot_series` uses for a series, e.g. btc_usd for BTC-USD."""
    return "".join(char if char.isalnum() else "_" for char in series_name.lower())


def align_market_series(prices: DataFrame, macro: DataFrame) -> DataFrame:
    """Return Bitcoin (`btc_close`) and the four macro proxies as columns, for dates on which all are finite."""
    proxies = pivot_series(
        macro.filter(is_finite("value")), "metric", "value", MACRO_PROXIES
    ).dropna()
    bitcoin = (
        filter_symbol(prices, BITCOIN)
        .filter(is_finite("close"))
        .select("date", F.col("close").alias("btc_close"))
    )
    return join_on_date(proxies, bitcoin)


def join_on_date(
    df: DataFrame, daily_df: DataFrame, how: str = "inner", on: str = "date"
) -> DataFrame:
    """Broadcast join a lookup table that has at most one row per date.

    The table is small enough to broadcast (a century is 36,525 rows). Shuffling on date would limit
    the entire fact table's parallelism to the number of distinct dates.
    """
    return df.join(F.broadcast(daily_df), on, how)


def forward_fill_calendar(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Forward-fill each row across the calendar days before the next row in `window`."""
    spans = df.withColumn(
        "repeats", F.zeroifnull(F.datediff(F.lead("date").over(window), "date") - 1)
    )
    exploded = spans.withColumn("offset", F.explode(F.sequence(F.lit(0), "repeats")))
    return exploded.withColumn("date", F.date_add("date", "offset")).select(*df.columns)


def join_as_of(df: DataFrame, daily_df: DataFrame, as_of_date: Column) -> DataFrame:
    """Join each row to the latest `daily_df` row on or before `as_of_date`. Unmatched rows get nulls.

    `daily_df` must have at most one row per date. Forward-filling it turns the range join into a
    broadcast equi-join, so the large side is never shuffled.
    """
    calendar = forward_fill_calendar(
        daily_df, Window.orderBy("date")
    ).withColumnRenamed("date", "as_of")
    with_join_key = df.withColumn(
        "as_of", F.least(as_of_date, daily_df.agg(F.max("date")).scalar())
    )
    return join_on_date(with_join_key, calendar, "left", "as_of").drop("as_of")


def _series_changes(
    df: DataFrame, series_col: str, output_col: str, change_expr: Column
) -> DataFrame:
    days = F.datediff("date", previous_value("date", series_col)).alias("days")
    return df.select(series_col, "date", change_expr.alias(output_col), days).filter(
        F.isnotnull(output_col)
    )
