"""Scan queries over the landing and raw tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dailybars.functions.dates import DAY, Bound
from dailybars.market import BITCOIN_ETFS, HISTORY_START
from dailybars.operators.staging import BATCH_ORDER, RAW_PRICE_COLUMNS
from dailybars.runtime.scratch import materialize
from dailybars.sources import candles, wide
from dailybars.sources.datasets import (
    read_raw,
    report_rejected,
    sort_by_series,
    write_raw,
)
from dailybars.sources.tables import (
    resolve_output_folder,
    read_feed,
    read_wide_quotes,
    table_path,
)


def candle_range_scan(
    spark: SparkSession,
    data_dir: str,
    start: Bound = "2025-02-01",
    end: Bound = "2025-02-21",
    report: str | None = None,
) -> DataFrame:
    """Return candles of all granularities in a UTC time range. Rejected responses are written to `report`."""
    responses_df = read_feed(spark, data_dir, "candle_payloads")
    decoded_df = materialize(
        candles.deduplicate_responses(candles.decode(responses_df, start, end))
    )
    rejected_df = candles.rejected_responses(decoded_df)
    report_rejected(
        rejected_df,
        resolve_output_folder(spark, data_dir, report, "refused"),
        "exchange responses",
    )
    return candles.explode_candles(decoded_df)


def candle_payload_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all candles from valid, deduplicated exchange responses."""
    decoded_df = candles.decode(read_feed(spark, data_dir, "candle_payloads"))
    return candles.explode_candles(candles.deduplicate_responses(decoded_df))


def candles_normalize(
    spark: SparkSession, data_dir: str, report: str | None = None
) -> DataFrame:
    """Normalize daily candles into price rows with UTC dates.

    Candles whose timestamp cannot be converted to a date are written to `report` instead.
    """
    responses_df = read_feed(spark, data_dir, "candle_payloads")
    decoded_df = candles.deduplicate_responses(
        candles.decode(responses_df.filter(responses_df.granularity == DAY))
    )
    daily_df = materialize(candles.explode_candles(decoded_df))
    report_rejected(
        daily_df.filter(~candles.has_valid_date()),
        resolve_output_folder(spark, data_dir, report, "undated"),
        "candles",
    )
    return candles.normalize_candles(daily_df)


def wide_quote_scan(
    spark: SparkSession,
    data_dir: str,
    tickers: Sequence[str] = BITCOIN_ETFS,
    start: Bound = HISTORY_START,
    end: Bound = None,
) -> DataFrame:
    """Return quotes for the given tickers and date range as lowercase `field__ticker` columns."""
    flat_df = wide.scan_quotes(read_wide_quotes(spark, data_dir), tickers, start, end)
    return flat_df.toDF(*(name.lower() for name in flat_df.columns))


def quotes_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the entire nested quote table into `field__ticker` columns."""
    return wide.normalize_date_column(wide.flatten(read_wide_quotes(spark, data_dir)))


def staging_parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw candle dataset as the load step does, validating its required columns."""
    return read_raw(spark, table_path(data_dir, "raw_candles"), RAW_PRICE_COLUMNS)


def series_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw macro rows, sorted by metric and date instead of arrival order."""
    return sort_by_series(
        read_feed(spark, data_dir, "raw_macro").distinct(), "metric", BATCH_ORDER
    )


def raw_parquet_write(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the distinct raw quote rows, sorted by symbol and date to enable data skipping."""
    prices_df = read_feed(spark, data_dir, "raw_prices").distinct()
    return write_raw(
        prices_df,
        resolve_output_folder(spark, data_dir, output, "raw"),
        "symbol",
        BATCH_ORDER,
    )
