"""Detect gaps in each symbol's history using a trading calendar inferred from the data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailybars.functions.numbers import price_or_null
from dailybars.operators.series import (
    series_window,
    previous_value,
    so_far,
    with_asset_type,
)
from dailybars.operators.skew import skew_join


def gap_ranges(prices: DataFrame, assets: DataFrame) -> DataFrame:
    """Return the ranges of trading days missing between each symbol's consecutive rows, for backfilling.

    Each gap is computed from the calendar rows of its two boundary dates, so missing days are never enumerated.
    """
    dates = _adjacent_dates(prices, assets)
    calendar = _build_trading_calendar(dates)
    start_bounds = calendar.select(
        "asset_type",
        F.col("date").alias("previous_date"),
        F.col("next_open").alias("gap_start"),
        "open_through",
    )
    end_bounds = calendar.select(
        "asset_type", "date", F.col("previous_open").alias("gap_end"), "open_before"
    )
    candidates = dates.filter(F.datediff("date", "previous_date") > 1)
    gaps = skew_join(
        skew_join(candidates, start_bounds, ["asset_type", "previous_date"]),
        end_bounds,
        ["asset_type", "date"],
    )
    n_missing = F.col("open_before") - F.col("open_through")
    return gaps.filter(n_missing > 0).select(
        "symbol", "gap_start", "gap_end", n_missing.alias("n_missing")
    )


def refetch_requests(
    prices: DataFrame, assets: DataFrame, max_days: int = 300
) -> DataFrame:
    """Return the vendor requests (symbol, `start`, exclusive `end`) needed to backfill gaps and invalid closes.

    The exchange returns at most 300 candles per response, so each symbol's affected dates are split
    into spans of `max_days`, starting from its first affected date, with one request per span.
    """
    invalid_closes = prices.filter(price_or_null("close").isNull())
    single_day_gaps = invalid_closes.selectExpr(
        "symbol", "date AS gap_start", "date AS gap_end"
    )
    gaps = gap_ranges(prices, assets).drop("n_missing").unionByName(single_day_gaps)
    gaps = gaps.withColumn(
        "origin", F.min("gap_start").over(Window.partitionBy("symbol"))
    )

    first_span, last_span = (
        F.floor(F.datediff(bound, "origin") / max_days).cast("int")
        for bound in ("gap_start", "gap_end")
    )
    gap_spans = gaps.withColumn("span", F.explode(F.sequence(first_span, last_span)))
    span_start = F.date_add("origin", F.col("span") * max_days)
    requests = gap_spans.groupBy("symbol", "span").agg(
        F.min(F.greatest("gap_start", span_start)).alias("start"),
        F.max(
            F.least(F.date_add("gap_end", 1), F.date_add(span_start, max_days))
        ).alias("end"),
        F.count("*").alias("n_repairs"),
    )
    return requests.drop("span")


def trading_calendar(prices: DataFrame, assets: DataFrame) -> DataFrame:
    """Flag each asset type's observed dates as trading days if more than half of its active symbols have a row."""
    calendar = _build_trading_calendar(_adjacent_dates(prices, assets))
    return calendar.select(
        "asset_type", "date", "n_present", "n_living", "is_trading_day"
    )


def _adjacent_dates(prices: DataFrame, assets: DataFrame) -> DataFrame:
    dates = prices.select(
        "symbol",
        "date",
        previous_value("date").alias("previous_date"),
        F.lead("date").over(series_window()).alias("next_date"),
    )
    return with_asset_type(dates, assets)


def _build_trading_calendar(dates: DataFrame) -> DataFrame:
    days = dates.groupBy("asset_type", "date").agg(
        F.count("*").alias("n_present"),
        F.count_if(F.isnull("previous_date")).alias("n_first"),
        F.count_if(F.isnull("next_date")).alias("n_last"),
    )
    cumulative_window = so_far("asset_type")
    days = days.withColumn(
        "n_living",
        F.sum(F.col("n_first") - F.col("n_last")).over(cumulative_window)
        + F.col("n_last"),
    )
    days = days.withColumn("is_trading_day", 2 * F.col("n_present") > F.col("n_living"))

    preceding_window = series_window("asset_type").rowsBetween(
        Window.unboundedPreceding, -1
    )
    following_window = (
        Window.partitionBy("asset_type")
        .orderBy(F.desc("date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    trading_date = F.when(F.col("is_trading_day"), F.col("date"))
    return days.withColumns(
        {
            "open_through": F.count(trading_date).over(cumulative_window),
            "open_before": F.count(trading_date).over(preceding_window),
            "previous_open": F.max(trading_date).over(preceding_window),
            "next_open": F.min(trading_date).over(following_window),
        }
    )
