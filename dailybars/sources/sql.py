"""What the scans return, stated in DuckDB SQL over views named after the tables. The tests compare both."""

_FIELDS = ("open", "high", "low", "close", "adj_close", "volume")
_FUNDS = ("IBIT", "FBTC", "GBTC", "BITB", "ARKB")
_WATCH_LIST = (*_FUNDS, "ZOVQE__U", "^TNX", "DX-Y.NYB", "GC=F", "CL=F")


def nan_to_null(value: str) -> str:
    """The value, or null for NaN. Parquet statistics hide NaN, so DuckDB would optimise `isnan` away."""
    return f"if({value}::VARCHAR LIKE '%nan', NULL, {value})"


def _cell_expr(field: str, ticker: str) -> str:
    return nan_to_null(f"{field}['{ticker}']")


RESPONSE_OUTCOMES = """
SELECT *, CASE
    WHEN http_status IS NULL OR http_status >= 400 THEN 'failed'
    WHEN body IS NULL OR json_type(body) <> 'ARRAY' THEN 'malformed'
    WHEN json_array_length(body) = 0 THEN 'empty'
    WHEN list_bool_and([
        coalesce(json_type(candle) = 'ARRAY' AND json_array_length(candle) = 6
            AND list_has_all(['UBIGINT', 'BIGINT', 'DOUBLE', 'NULL'], json_type(candle, '$[*]'))
            AND TRY_CAST(candle ->> 0 AS DOUBLE) % 1 = 0 AND TRY_CAST(candle ->> 0 AS BIGINT) IS NOT NULL, false)
        FOR candle IN json_extract(body, '$[*]')]) THEN 'ok'
    ELSE 'malformed' END AS outcome
FROM (SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM candle_payloads)
"""

CANDLES = f"""
SELECT response_id, candle_no::INT AS candle_no, product_id, granularity, time::BIGINT AS epoch_seconds,
       candle[2] AS low, candle[3] AS high, candle[4] AS open, candle[5] AS close, candle[6] AS volume
FROM (
    SELECT *, unnest(parsed) AS candle, unnest(range(len(parsed))) AS candle_no, unnest(body ->> '$[*][0]') AS time
    FROM (SELECT *, TRY_CAST(body::JSON AS DOUBLE[][]) AS parsed FROM ({RESPONSE_OUTCOMES}) WHERE outcome = 'ok'))
"""

CANDLES_IN_RANGE = f"""
SELECT * FROM ({CANDLES})
WHERE epoch_seconds >= epoch(TIMESTAMP '2025-02-01') AND epoch_seconds < epoch(TIMESTAMP '2025-02-21')
"""

DAILY_CANDLES = f"""
SELECT response_id, candle_no, TRY(DATE '1970-01-01' + floor(epoch_seconds / 86400)::INT) AS date,
       product_id AS symbol, open, high, low, close, volume, 'coinbase_exchange' AS source
FROM ({CANDLES}) WHERE granularity = 86400 AND date IS NOT NULL
"""

FUND_QUOTES = f"""
SELECT DISTINCT download_id, row_no, quote_time AS date,
       {", ".join(f"{_cell_expr(field, fund)} AS {field}__{fund.lower()}" for field in _FIELDS for fund in _FUNDS)}
FROM quotes_nested WHERE quote_time >= '2024-01-01'
"""

FLAT_QUOTES = f"""
SELECT download_id, row_no, fetched_at, quote_time AS date,
       {", ".join(f'{_cell_expr(field, name)} AS "{field}__{name}"' for field in _FIELDS for name in _WATCH_LIST)}
FROM quotes_nested
"""

WIDE_CELLS = "\nUNION ALL ".join(
    f"SELECT DISTINCT download_id, row_no, quote_time, '{field}' AS field, '{name}' AS symbol, "
    f"({_cell_expr(field, name)})::DOUBLE AS value FROM quotes_nested"
    for field in _FIELDS
    for name in _WATCH_LIST
)

FRAME_CELLS = rf"""
SELECT table_name, download_id, row_no, quote_time, cell_no::INT AS cell_no,
       cell.field AS field, cell.ticker AS symbol, {nan_to_null("cell.value")} AS value
FROM (
    SELECT *, unnest(cells) AS cell, unnest(range(len(cells))) AS cell_no
    FROM (SELECT 'etf_frames' AS table_name, * FROM etf_frames UNION SELECT 'macro_frames', * FROM macro_frames))
WHERE quote_time IS NOT NULL AND cell.ticker <> 'nan' AND regexp_matches(cell.ticker, '[^\s\pZ]')
"""

STAGED_CANDLE_FILE = "SELECT * FROM raw_candles"

SORTED_RAW_MACRO = "SELECT DISTINCT * FROM raw_macro ORDER BY metric NULLS FIRST, date NULLS FIRST, batch_id, row_no"

SORTED_RAW_PRICES = "SELECT DISTINCT * FROM raw_prices ORDER BY symbol NULLS FIRST, date NULLS FIRST, batch_id, row_no"
