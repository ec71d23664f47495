"""Run individual extract and load steps against a data directory to inspect their output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailybars.market import ETF, MACRO_FIELD, METRIC_NAMES, QUOTE_FIELDS
from dailybars.operators import merge, reshape, staging
from dailybars.runtime.scratch import materialize
from dailybars.sources import wide
from dailybars.sources.frames import BAR_ORDER, get_valid_cells
from dailybars.sources.tables import (
    read_feed,
    read_macro,
    read_prices,
    read_wide_quotes,
)


def wide_quotes_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide quote table to one row per cell, including missing values."""
    return reshape.unpivot(_read_wide_rows(spark, data_dir))


def wide_quotes_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping wide downloads into one bar per time and ticker, using each field's first non-missing value."""
    return reshape.coalesce_quotes(
        read_wide_quotes(spark, data_dir), "quote_time", wide.ROW_ID_COLUMNS
    )


def prices_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the flattened quote table to `date`, `field`, `symbol` and `value`."""
    return reshape.unpivot(
        wide.normalize_date_column(_read_wide_rows(spark, data_dir)).drop(
            *wide.ROW_ID_COLUMNS
        )
    )


def prices_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the landed quote cells to one row per download, time and ticker, keeping the vendor's field names."""
    cells = get_valid_cells(read_feed(spark, data_dir, "etf_frames"))
    return reshape.pivot_download_bars(cells, reshape.populated_fields(cells))


def prices_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the pivoted quotes to the price schema, before any download is rejected."""
    return reshape.conform_prices(
        prices_pivot(spark, data_dir), "quote_time", BAR_ORDER
    )


def macro_close_unpivot(
    spark: SparkSession,
    data_dir: str,
    tickers: Sequence[str] | None = tuple(METRIC_NAMES),
    field: str | None = None,
) -> DataFrame:
    """Unpivot the macro tickers' unadjusted closes from the wide quote table, including missing values.

    `tickers=None` selects all tickers. `field` defaults to the vendor's `Close`, falling back to `close`.
    """
    macro_quotes = wide.drop_copies(
        wide.flatten(read_wide_quotes(spark, data_dir), tickers)
    )
    has_vendor_header = any(
        cell.field == MACRO_FIELD for cell in wide.get_value_cells(macro_quotes)
    )
    field = field or (MACRO_FIELD if has_vendor_header else QUOTE_FIELDS[MACRO_FIELD])
    return reshape.unpivot(macro_quotes.drop("fetched_at"), field).drop("field")


def macro_metric_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each ticker with a landed macro value to its metric name."""
    return reshape.label_metrics(
        get_valid_cells(read_feed(spark, data_dir, "macro_frames"))
        .select("symbol")
        .distinct()
    )


def macro_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the landed macro closes for all dates and conform them to the macro schema."""
    return reshape.macro_rows(
        get_valid_cells(read_feed(spark, data_dir, "macro_frames"))
    ).distinct()


def prices_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the rows with valid keys from both raw price feeds in the price fact schema."""
    feeds = (read_feed(spark, data_dir, name) for name in ("raw_prices", "raw_candles"))
    return merge.union_by_name(staging.stage_prices(raw, keep=()) for raw in feeds)


def distinct_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the asset dimension rows that loading the raw quotes would write."""
    return staging.distinct_assets(
        _read_accepted_rows(spark, data_dir, "raw_prices"), F.lit(ETF)
    ).drop(*staging.BATCH_ORDER)


def upsert_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price fact table as it would be after upserting the raw quotes."""
    batch = staging.latest_prices(_read_accepted_rows(spark, data_dir, "raw_prices"))
    return merge.upsert(
        read_prices(spark, data_dir), materialize(batch), staging.PRICE_KEY
    )


def upsert_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the macro fact table as it would be after upserting the raw macro values."""
    batch = staging.latest_macro(_read_accepted_rows(spark, data_dir, "raw_macro"))
    return merge.upsert(
        read_macro(spark, data_dir), materialize(batch), staging.MACRO_KEY
    )


def _read_wide_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide.drop_copies(
        wide.flatten(read_wide_quotes(spark, data_dir).drop("fetched_at"))
    )


def _read_accepted_rows(
    spark: SparkSession, data_dir: str, feed_name: str
) -> DataFrame:
    return staging.accepted_rows(read_feed(spark, data_dir, feed_name))
