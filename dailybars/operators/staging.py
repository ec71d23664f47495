"""Bring raw rows to the warehouse's types and keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from dailybars.functions.dates import iso_date
from dailybars.functions.numbers import nan_to_null
from dailybars.market import BAR_VALUES, CANDLE_VALUES, USD
from dailybars.operators.merge import newest
from dailybars.operators.skew import skew_join
from dailybars.runtime.scratch import materialize

BATCH_ORDER = ("batch_id", "row_no")
# The rank that streams and backlogs store with a price. `feed_no` settles equal batch ids of two feeds.
PRECEDENCE = ("batch_id", "feed_no", "row_no")

PRICE_KEY = ("symbol", "date")
MACRO_KEY = ("metric", "date")

RAW_PRICE_COLUMNS = (*PRICE_KEY, *CANDLE_VALUES, "source")
RAW_MACRO_COLUMNS = (*MACRO_KEY, "value", "source")


def series_column(rows: DataFrame) -> str:
    """The column that names a row's series: `metric` for macro rows, else `symbol`."""
    return "metric" if "metric" in rows.columns else "symbol"


def key_date(raw: DataFrame) -> Column:
    """A raw row's date as a warehouse key, null if it is none. Raw datasets hold dates or ISO text."""
    is_text = isinstance(raw.schema["date"].dataType, StringType)
    return iso_date("date") if is_text else F.col("date").cast("date")


def has_valid_key(raw: DataFrame) -> Column:
    """Whether the warehouse's primary key would accept a raw row."""
    return F.isnotnull(series_column(raw)) & key_date(raw).isNotNull()


def find_rejected_batches(raw: DataFrame, batch: str = "batch_id") -> DataFrame:
    """The batches that hold a row with an invalid key, with the number of such rows of each kind."""
    return (
        raw.filter(~has_valid_key(raw))
        .groupBy(batch)
        .agg(
            F.count_if(F.isnull(series_column(raw))).alias("n_null_series"),
            F.count_if(key_date(raw).isNull()).alias("n_bad_dates"),
        )
    )


def drop_rejected_batches(
    raw: DataFrame, refused: DataFrame, batch: str = "batch_id"
) -> DataFrame:
    """Drop every row of the refused batches: one bad key casts doubt on the whole fetch."""
    return skew_join(raw, refused.select(batch), [batch], "left_anti")


def accepted_rows(raw: DataFrame) -> DataFrame:
    """The rows that a load would accept. The refused batches are measured first: if few, no row is shuffled."""
    return drop_rejected_batches(raw, materialize(find_rejected_batches(raw)))


def stage_prices(
    raw: DataFrame, keep: Sequence[str] = BATCH_ORDER, currency: str = USD
) -> DataFrame:
    """The validly keyed rows of either price feed, in the fact's columns. NaN and absent values become null."""
    values = (_numeric_column(raw, name) for name in BAR_VALUES)
    staged = raw.select(
        *keep,
        key_date(raw).alias("date"),
        "symbol",
        *values,
        F.lit(currency).alias("currency"),
        _source_column()
    )
    return staged.dropna(subset=list(PRICE_KEY))


def stage_macro(raw: DataFrame, keep: Sequence[str] = BATCH_ORDER) -> DataFrame:
    """The validly keyed raw macro rows, in the fact's columns. NaN becomes null."""
    staged = raw.select(
        *keep,
        key_date(raw).alias("date"),
        "metric",
        _numeric_column(raw, "value"),
        _source_column()
    )
    return staged.dropna(subset=list(MACRO_KEY))


def latest_prices(
    raw: DataFrame, order: Sequence[str] = BATCH_ORDER, currency: str = USD
) -> DataFrame:
    """The last fetched bar per date and symbol, staged."""
    return newest(stage_prices(raw, order, currency), PRICE_KEY, order)


def latest_macro(raw: DataFrame, order: Sequence[str] = BATCH_ORDER) -> DataFrame:
    """The last fetched value per date and metric, staged."""
    return newest(stage_macro(raw, order), MACRO_KEY, order)


def distinct_assets(
    bars: DataFrame, asset_type: Column, order: Sequence[str] = BATCH_ORDER
) -> DataFrame:
    """One dimension row per symbol, with the source of its last fetched bar."""
    return newest(
        bars.select("symbol", asset_type.alias("asset_type"), "source", *order),
        ["symbol"],
        order,
    )


def _numeric_column(raw: DataFrame, name: str) -> Column:
    value = F.col(name) if name in raw.columns else F.lit(None)
    return nan_to_null(value.cast("double")).alias(name)


def _source_column() -> Column:
    return F.col("source").cast("string")
