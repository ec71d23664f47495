"""Reference DuckDB SQL that the tests compare with job output. Queries read views named after the tables."""

from dailybars.market import BAR_VALUES
from dailybars.operators.sql import (
    MACRO_AFTER_BATCHES,
    MACRO_COLUMNS,
    PRICE_COLUMNS,
    PRICES_AFTER_QUOTES,
    QUOTED_ASSETS,
    RAW_ROWS,
    TIDY_MACRO,
    TIDY_QUOTES,
    latest_per_key_sql,
    upsert_sql,
)
from dailybars.sources.sql import DAILY_CANDLES


def _upsert_with_asset_type_sql(bars_sql: str, assets_sql: str) -> str:
    """Build SQL for the price fact table with asset types after upserting bars and (symbol, asset_type) rows."""
    return f"""
    SELECT * FROM ({upsert_sql("FROM fact_prices_daily", bars_sql, "date, symbol")})
    LEFT JOIN ({upsert_sql("SELECT symbol, asset_type FROM dim_asset", assets_sql, "symbol")}) USING (symbol)
    """


EXTRACTED_PRICES = f"""
SELECT * FROM ({TIDY_QUOTES}) WHERE date >= '2024-01-01'
WINDOW download AS (PARTITION BY download_id)
QUALIFY least(count(open) OVER download, count(high) OVER download, count(low) OVER download,
              count(close) OVER download, count(volume) OVER download) > 0
"""

EXTRACTED_CANDLES = f"SELECT * FROM ({DAILY_CANDLES}) WHERE date >= '2024-01-01'"

EXTRACTED_MACRO = (
    f"SELECT * EXCLUDE (quote_time) FROM ({TIDY_MACRO}) WHERE date >= '2024-01-01'"
)

LOADED_QUOTES = PRICES_AFTER_QUOTES

LOADED_CANDLES = upsert_sql(
    "FROM fact_prices_daily",
    latest_per_key_sql(PRICE_COLUMNS, "is_accepted AND table_name = 'raw_candles'"),
    "date, symbol",
)

LOADED_MACRO = MACRO_AFTER_BATCHES

_CANDLE_ASSETS = latest_per_key_sql(
    "symbol, 'CRYPTO' AS asset_type, source",
    "is_accepted AND table_name = 'raw_candles'",
    "symbol",
)

MERGED_ASSETS = f"""
SELECT merged.*, CASE
    WHEN given.symbol IS NULL THEN 'inserted'
    WHEN given.asset_type IS DISTINCT FROM merged.asset_type
      OR given.source IS DISTINCT FROM merged.source THEN 'updated'
    ELSE 'unchanged' END AS outcome
FROM ({upsert_sql(upsert_sql("FROM dim_asset", QUOTED_ASSETS, "symbol"), _CANDLE_ASSETS, "symbol")}) merged
LEFT JOIN dim_asset given ON given.symbol = merged.symbol
"""

_QUOTE_BARS = f"""
SELECT date, symbol, open, high, low, close, adj_close, volume, 'USD' AS currency, source FROM ({EXTRACTED_PRICES})
QUALIFY row_number() OVER (PARTITION BY date, symbol ORDER BY download_id DESC, quote_time DESC) = 1
"""

_CANDLE_BARS = f"""
SELECT date, symbol, open, high, low, close, NULL::DOUBLE AS adj_close, volume, 'USD' AS currency, source
FROM ({EXTRACTED_CANDLES})
QUALIFY row_number() OVER (PARTITION BY date, symbol ORDER BY response_id DESC, candle_no DESC) = 1
"""

_MACRO_VALUES = f"""
SELECT {MACRO_COLUMNS} FROM ({TIDY_MACRO}) WHERE date >= '2024-01-01'
QUALIFY row_number() OVER (
    PARTITION BY date, metric ORDER BY download_id DESC, quote_time DESC, row_no DESC, cell_no DESC) = 1
"""

PRICES_AFTER_QUOTE_FEED = _upsert_with_asset_type_sql(
    _QUOTE_BARS, f"SELECT DISTINCT symbol, 'ETF' AS asset_type FROM ({_QUOTE_BARS})"
)

PRICES_AFTER_EXCHANGE_FEED = _upsert_with_asset_type_sql(
    _CANDLE_BARS,
    f"SELECT DISTINCT symbol, 'CRYPTO' AS asset_type FROM ({_CANDLE_BARS})",
)

MACRO_AFTER_FEED = upsert_sql(
    "FROM fact_macro_market_daily", _MACRO_VALUES, "date, metric"
)

PRICES_AFTER_BACKLOG = _upsert_with_asset_type_sql(
    latest_per_key_sql(PRICE_COLUMNS, "is_accepted AND table_name <> 'raw_macro'"),
    latest_per_key_sql(
        "symbol, if(table_name = 'raw_prices', 'ETF', 'CRYPTO') AS asset_type",
        "is_accepted AND table_name <> 'raw_macro'",
        "symbol",
    ),
)

BUILT_SERIES = f"""
SELECT 'fact_prices_daily' AS table_name, symbol AS series,
       if(bool_or(source = 'coinbase_exchange'), 'CRYPTO', 'ETF') AS asset_type,
       min(date) AS start_date, max(date) AS end_date, count(*) AS n_rows, count(*) - count(close) AS n_missing,
       last(close ORDER BY date) AS end_value
FROM ({upsert_sql(_QUOTE_BARS, _CANDLE_BARS, "date, symbol")}) GROUP BY symbol
UNION ALL
SELECT 'fact_macro_market_daily', metric, NULL, min(date), max(date), count(*), count(*) - count(value),
       last(value ORDER BY date)
FROM ({_MACRO_VALUES}) GROUP BY metric
"""

INITIALISED_COLUMNS = "UNION ALL".join(f"""
    SELECT warehouse, '{table}' AS table_name, column_name, column_no,
           replace(column_type, 'VARCHAR', 'STRING') AS data_type,
           if(warehouse = 'new', 0, (SELECT count(*) FROM {table})) AS n_rows
    FROM (SELECT *, row_number() OVER ()::INT AS column_no FROM (DESCRIBE {table})),
         (VALUES ('new'), ('existing')) labels(warehouse)
    """ for table in ("dim_asset", "fact_prices_daily", "fact_macro_market_daily"))

_REPAIRED = ", ".join(
    f"if({name} > 0 AND isfinite({name}), {name}, NULL) AS {name}"
    for name in BAR_VALUES[:-1]
)

CLASSIFIED_BARS = f"""
WITH possible AS (
    SELECT date, symbol, {_REPAIRED}, if(volume >= 0 AND isfinite(volume), volume, NULL) AS volume, currency, source,
           [p.open, p.high, p.low, p.close, p.adj_close, p.volume] AS stored
    FROM fact_prices_daily p
), repaired AS (
    SELECT * REPLACE (if(high < low, low, high) AS high, if(high < low, high, low) AS low) FROM possible
)
SELECT * EXCLUDE (stored), CASE
    WHEN close IS NULL THEN 'no_close'
    WHEN open < low OR close < low OR open > high OR close > high THEN 'outside_range'
    WHEN volume = 0 AND close = lag(close) OVER (PARTITION BY symbol ORDER BY date) THEN 'stuck'
    WHEN stored IS DISTINCT FROM [open, high, low, close, adj_close, volume] THEN 'repaired'
    ELSE 'sound' END AS outcome
FROM repaired
"""

RETENTION_COUNTS = f"""
SELECT table_name, batch_id, count(*) AS n_landed, count(DISTINCT row_no) FILTER (is_accepted AND age = 1) AS n_kept,
       count(DISTINCT row_no) FILTER (is_accepted AND age > 1) AS n_superseded,
       count(DISTINCT row_no) FILTER (NOT is_accepted) AS n_refused, count(*) - count(DISTINCT row_no) AS n_copies
FROM (
    SELECT *,
           rank() OVER (PARTITION BY table_name, is_accepted, date, series ORDER BY batch_id DESC, row_no DESC) AS age
    FROM ({RAW_ROWS}))
GROUP BY ALL
"""
