"""Align time series with different calendars on common dates, without look-ahead."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailybars.functions.numbers import is_present
from dailybars.market import BITCOIN, BITCOIN_ETFS, MACRO_PROXIES
from dailybars.operators.series import (
    column_name,
    forward_fill_calendar,
    series_window,
    join_as_of,
    pivot_series,
    so_far,
)


def daily_panel(
    prices: DataFrame,
    macro: DataFrame,
    symbols: Sequence[str] = (BITCOIN, *BITCOIN_ETFS),
    metrics: Sequence[str] = MACRO_PROXIES,
) -> DataFrame:
    """Pivot the selected closes and macro metrics to one row per date, without forward-filling."""
    closes = pivot_series(prices, "symbol", "close", symbols)
    return closes.join(pivot_series(macro, "metric", "value", metrics), "date", "full")


def calendar_aligned(prices: DataFrame) -> DataFrame:
    """Forward-fill each symbol's close and close date over every calendar day from its first row to its last."""
    has_close = is_present("close")
    filled = prices.select(
        "symbol",
        "date",
        F.last(F.when(has_close, F.col("close")), ignorenulls=True)
        .over(so_far())
        .alias("close"),
        F.max(F.when(has_close, F.col("date"))).over(so_far()).alias("close_date"),
    )
    is_filled = F.coalesce(F.col("close_date") < F.col("date"), F.lit(False))
    return forward_fill_calendar(filled, series_window()).withColumn(
        "is_filled", is_filled
    )


def with_macro_as_of(
    prices: DataFrame, macro: DataFrame, metrics: Sequence[str] = MACRO_PROXIES
) -> DataFrame:
    """As-of join prices to the latest value of each metric, adding the age in days of the stalest value."""
    metric_cols = [column_name(metric) for metric in metrics]
    panel = pivot_series(macro.filter(is_present("value")), "metric", "value", metrics)
    # The panel has one row per date, so an unpartitioned window is safe regardless of fact table size.
    window = Window.orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last_dates = F.array(
        *(
            F.max(F.when(F.isnotnull(name), F.col("date"))).over(window)
            for name in metric_cols
        )
    )
    last_values = (
        F.last(name, ignorenulls=True).over(window).alias(name) for name in metric_cols
    )
    filled = panel.select("date", *last_values, F.array_min(last_dates).alias("oldest"))
    joined = join_as_of(prices.select("date", "symbol", "close"), filled, F.col("date"))
    return joined.withColumn("macro_age_days", F.datediff("date", "oldest")).drop(
        "oldest"
    )
