"""DuckDB reference queries that tests compare with each operator's output. They read views named after the tables."""

from dailybars.sources.sql import FRAME_CELLS, WIDE_CELLS, nan_to_null


def upsert_sql(target_query: str, batch_query: str, keys: str) -> str:
    """Build a query returning all batch rows plus the target rows whose key is not in the batch."""
    return f"""
    WITH batch AS ({batch_query})
    SELECT * FROM ({target_query}) ANTI JOIN batch USING ({keys}) UNION ALL BY NAME SELECT * FROM batch
    """


MELTED_QUOTES = WIDE_CELLS

DATED_CELLS = f"SELECT quote_time AS date, field, symbol, value FROM ({WIDE_CELLS})"

COLLAPSED_QUOTES = f"""
SELECT quote_time, symbol,
       first(value ORDER BY download_id, row_no) FILTER (field = 'open') AS open,
       first(value ORDER BY download_id, row_no) FILTER (field = 'high') AS high,
       first(value ORDER BY download_id, row_no) FILTER (field = 'low') AS low,
       first(value ORDER BY download_id, row_no) FILTER (field = 'close') AS close,
       first(value ORDER BY download_id, row_no) FILTER (field = 'adj_close') AS adj_close,
       first(value ORDER BY download_id, row_no) FILTER (field = 'volume') AS volume
FROM ({WIDE_CELLS}) WHERE quote_time IS NOT NULL AND value IS NOT NULL GROUP BY ALL
"""

MACRO_CLOSES = f"""
SELECT * EXCLUDE (field) FROM ({WIDE_CELLS}) WHERE field = 'close' AND symbol IN ('^TNX', 'DX-Y.NYB', 'GC=F', 'CL=F')
"""

DOWNLOAD_BARS = f"""
SELECT download_id, quote_time, symbol,
       first(value ORDER BY cell_no, row_no) FILTER (field = 'Open') AS "Open",
       first(value ORDER BY cell_no, row_no) FILTER (field = 'High') AS "High",
       first(value ORDER BY cell_no, row_no) FILTER (field = 'Low') AS "Low",
       first(value ORDER BY cell_no, row_no) FILTER (field = 'Close') AS "Close",
       first(value ORDER BY cell_no, row_no) FILTER (field = 'Adj Close') AS "Adj Close",
       first(value ORDER BY cell_no, row_no) FILTER (field = 'Volume') AS "Volume"
FROM ({FRAME_CELLS}) WHERE table_name = 'etf_frames' AND value IS NOT NULL GROUP BY ALL
"""

PIVOTED_CELLS = f"""
PIVOT (FROM ({FRAME_CELLS}) WHERE table_name = 'etf_frames' AND value IS NOT NULL)
ON field USING first(value ORDER BY cell_no, row_no) GROUP BY download_id, quote_time, symbol
"""

TIDY_QUOTES = f"""
SELECT download_id, quote_time, quote_time::DATE AS date, symbol, "Open" AS open, "High" AS high, "Low" AS low,
       "Close" AS close, "Adj Close" AS adj_close, "Volume" AS volume, 'yahoo_finance' AS source
FROM ({DOWNLOAD_BARS})
"""

LABELLED_MACRO_CELLS = f"""
SELECT *, CASE symbol WHEN '^TNX' THEN 'US_10Y_TREASURY_YIELD' WHEN 'DX-Y.NYB' THEN 'US_DOLLAR_INDEX'
                      WHEN 'GC=F' THEN 'GOLD' WHEN 'CL=F' THEN 'OIL_WTI' ELSE symbol END AS metric
FROM ({FRAME_CELLS}) WHERE table_name = 'macro_frames' AND value IS NOT NULL
"""

METRIC_LABELS = f"SELECT DISTINCT symbol, metric FROM ({LABELLED_MACRO_CELLS})"

TIDY_MACRO = f"""
SELECT download_id, quote_time, row_no, cell_no, quote_time::DATE AS date, symbol, metric, value,
       'yahoo_finance' AS source, 'MACRO_MARKET' AS asset_type
FROM ({LABELLED_MACRO_CELLS}) WHERE field = 'Close'
"""

_RAW_NUMBERS = ("open", "high", "low", "close", "adj_close", "volume", "value")

RAW_ROWS = f"""
SELECT *, bool_and(date IS NOT NULL AND series IS NOT NULL) OVER (PARTITION BY table_name, batch_id) AS is_accepted
FROM (
    SELECT table_name, batch_id, row_no, fetched_at, raw.date AS date_text,
           CASE WHEN length(raw.date) = 10 AND TRY_CAST(raw.date AS DATE)::VARCHAR = raw.date
                THEN TRY_CAST(raw.date AS DATE) END AS date,
           CASE table_name WHEN 'raw_macro' THEN metric ELSE symbol END AS series, symbol, metric,
           {", ".join(f"{nan_to_null(name)} AS {name}" for name in _RAW_NUMBERS)}, 'USD' AS currency, source
    FROM (SELECT 'raw_prices' AS table_name, * FROM raw_prices
          UNION ALL BY NAME SELECT 'raw_candles' AS table_name, * FROM raw_candles
          UNION ALL BY NAME SELECT 'raw_macro' AS table_name, * FROM raw_macro) raw)
"""

KEYED_ROWS = f"SELECT * FROM ({RAW_ROWS}) WHERE date IS NOT NULL AND series IS NOT NULL"

PRICE_COLUMNS = (
    "date, symbol, open, high, low, close, adj_close, volume, currency, source"
)
MACRO_COLUMNS = "date, metric, value, source"


def latest_per_key_sql(columns: str, condition: str, keys: str = "date, series") -> str:
    """Build a query for the most recently fetched row per key, among raw rows with valid keys matching `condition`."""
    return f"""
    SELECT {columns} FROM ({KEYED_ROWS}) WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY batch_id DESC, table_name, row_no DESC) = 1
    """


STAGED_PRICES = (
    f"SELECT {PRICE_COLUMNS} FROM ({KEYED_ROWS}) WHERE table_name <> 'raw_macro'"
)

QUOTED_ASSETS = latest_per_key_sql(
    "symbol, 'ETF' AS asset_type, source",
    "is_accepted AND table_name = 'raw_prices'",
    "symbol",
)

PRICES_AFTER_QUOTES = upsert_sql(
    "FROM fact_prices_daily",
    latest_per_key_sql(PRICE_COLUMNS, "is_accepted AND table_name = 'raw_prices'"),
    "date, symbol",
)

MACRO_AFTER_BATCHES = upsert_sql(
    "FROM fact_macro_market_daily",
    latest_per_key_sql(MACRO_COLUMNS, "is_accepted AND table_name = 'raw_macro'"),
    "date, metric",
)

VALID_PRICES = "SELECT * FROM fact_prices_daily WHERE isfinite(close) AND close > 0"

RETURNS = f"""
SELECT symbol, coalesce(asset_type, 'UNKNOWN') AS asset_type, date,
       close / lag(close) OVER (PARTITION BY symbol ORDER BY date) - 1 AS daily_return
FROM ({VALID_PRICES}) LEFT JOIN dim_asset USING (symbol) QUALIFY daily_return IS NOT NULL
"""

BAR_AGGREGATES = """
first(open ORDER BY moment) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
last(close ORDER BY moment) FILTER (close IS NOT NULL) AS close, sum(volume) AS volume
"""
