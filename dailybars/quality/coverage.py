"""Warehouse coverage reports: row counts, date ranges, missing values and joinable dates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailybars.functions.numbers import is_present
from dailybars.market import MACRO_PROXIES
from dailybars.operators.merge import union_by_name
from dailybars.operators.series import (
    column_name,
    join_on_date,
    pivot_series,
    with_asset_type,
)
from dailybars.runtime.scratch import materialize
from dailybars.sources.warehouse import MACRO, PRICES


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's name and row count, including empty tables."""
    return union_by_name(
        df.select(F.lit(name).alias("table_name"), F.count("*").alias("rows"))
        for name, df in tables.items()
    )


def describe_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's column names, positions and data types, along with its row count."""

    def describe_table(name: str, df: DataFrame) -> DataFrame:
        columns = F.arrays_zip(
            F.lit(df.columns).alias("column_name"),
            F.sequence(F.lit(1), F.lit(len(df.columns))).alias("column_no"),
            F.lit([dtype.upper() for _, dtype in df.dtypes]).alias("data_type"),
        )
        count_df = df.select(F.count("*").alias("n_rows"))
        return count_df.select(
            F.lit(name).alias("table_name"), F.inline(columns), "n_rows"
        )

    return union_by_name(describe_table(name, df) for name, df in tables.items())


def coverage(fact: DataFrame, series_column: str, *extra_aggs: Column) -> DataFrame:
    """Return each series' date range, row count and any extra aggregates. Gaps are not detected."""
    date_range_aggs = (
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
    )
    return fact.groupBy(series_column).agg(
        *date_range_aggs, F.count("*").alias("n_rows"), *extra_aggs
    )


def missing_counts(fact: DataFrame, series_column: str, value_column: str) -> DataFrame:
    """Count null values per series, including series with no nulls."""
    return fact.groupBy(series_column).agg(_n_missing(value_column))


def missing_values(prices: DataFrame, macro: DataFrame) -> DataFrame:
    """Count null closes per symbol and null values per metric."""
    return _union_facts(
        missing_counts(prices, "symbol", "close"),
        missing_counts(macro, "metric", "value"),
    )


def summarize_series(
    assets: DataFrame, prices: DataFrame, macro: DataFrame
) -> DataFrame:
    """Summarize each series in both fact tables: asset type, coverage, null count and last value, even if null."""

    def summarize_fact(
        fact: DataFrame, series_column: str, value_column: str
    ) -> DataFrame:
        return coverage(
            fact,
            series_column,
            _n_missing(value_column),
            F.max_by(value_column, "date").alias("end_value"),
        )

    symbol_summary = with_asset_type(
        summarize_fact(prices, "symbol", "close"), assets, absent=None
    )
    summary = _union_facts(symbol_summary, summarize_fact(macro, "metric", "value"))
    return summary.select(
        "table_name",
        "series",
        "asset_type",
        "start_date",
        "end_date",
        "n_rows",
        "n_missing",
        "end_value",
    )


def stale_series(
    assets: DataFrame, prices: DataFrame, macro: DataFrame, max_lag_days: int = 5
) -> DataFrame:
    """Return series with no values, or whose last value lags the table's latest date by over `max_lag_days`."""

    def compute_lag(
        fact: DataFrame,
        series_column: str,
        value_column: str,
        *expected_series: DataFrame
    ) -> DataFrame:
        value_dates = fact.select(
            series_column,
            "date",
            F.when(is_present(value_column), F.col("date")).alias("filled_on"),
        )
        max_date_aggs = F.max("filled_on").alias("last_date"), F.max("date").alias(
            "newest"
        )
        last_dates = materialize(
            union_by_name([value_dates, *expected_series])
            .groupBy(series_column)
            .agg(*max_date_aggs)
        )
        days_behind = F.datediff(last_dates.agg(F.max("newest")).scalar(), "last_date")
        return last_dates.select(
            series_column, "last_date", days_behind.alias("days_behind")
        )

    lags = _union_facts(
        compute_lag(prices, "symbol", "close", assets.select("symbol")),
        compute_lag(macro, "metric", "value"),
    )
    return lags.filter(F.isnull("last_date") | (F.col("days_behind") > max_lag_days))


def macro_join_coverage(
    prices: DataFrame, macro: DataFrame, metrics: Sequence[str] = MACRO_PROXIES
) -> DataFrame:
    """For each symbol and metric, count the price dates matched by a date join and those with both values.

    Metrics are pivoted to columns, so the fact table is read once and the join does not fan out.
    """
    presence_flags = pivot_series(
        macro.withColumn("filled", is_present("value")), "metric", "filled", metrics
    )

    def aggregate_metric(metric: str) -> Column:
        has_value = F.col(column_name(metric))
        return F.struct(
            F.lit(metric).alias("metric"),
            F.count("*").alias("n_dates"),
            F.count(has_value).alias("n_matched"),
            F.count_if(has_value & is_present("close")).alias("n_usable"),
            F.max(F.when(has_value.isNotNull(), F.col("date"))).alias("last_matched"),
        )

    join_stats = (
        join_on_date(prices, presence_flags, "left")
        .groupBy("symbol")
        .agg(F.array(*map(aggregate_metric, metrics)).alias("tallies"))
    )
    return join_stats.select("symbol", F.inline("tallies"))


def _n_missing(value_column: str) -> Column:
    return F.count_if(F.isnull(value_column)).alias("n_missing")


def _union_facts(by_symbol: DataFrame, by_metric: DataFrame) -> DataFrame:
    return union_by_name(
        df.select(F.lit(spec.name).alias("table_name"), "*").withColumnRenamed(
            series_column, "series"
        )
        for df, spec, series_column in (
            (by_symbol, PRICES, "symbol"),
            (by_metric, MACRO, "metric"),
        )
    )
