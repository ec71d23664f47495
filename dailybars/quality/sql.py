"""What the checks return, stated in DuckDB SQL over views named after the tables. The tests compare both."""

from dailybars.operators.sql import (
    KEYED_ROWS,
    VALID_PRICES,
    RAW_ROWS,
    RETURNS,
    latest_per_key_sql,
)
from dailybars.sources.sql import CANDLES, FRAME_CELLS, RESPONSE_OUTCOMES, nan_to_null

ROW_COUNTS = """
SELECT 'dim_asset' AS table_name, count(*) AS "rows" FROM dim_asset
UNION ALL SELECT 'fact_prices_daily', count(*) FROM fact_prices_daily
UNION ALL SELECT 'fact_macro_market_daily', count(*) FROM fact_macro_market_daily
"""

PRICE_COVERAGE = """
SELECT symbol, min(date) AS start_date, max(date) AS end_date, count(*) AS n_rows
FROM fact_prices_daily GROUP BY ALL ORDER BY ALL
"""

MACRO_COVERAGE = """
SELECT metric, min(date) AS start_date, max(date) AS end_date, count(*) AS n_rows
FROM fact_macro_market_daily GROUP BY ALL ORDER BY ALL
"""

_OBSERVATIONS = """
SELECT 'fact_prices_daily' AS table_name, symbol AS series, date, close AS value FROM fact_prices_daily
UNION ALL SELECT 'fact_macro_market_daily', metric, date, value FROM fact_macro_market_daily
"""

MISSING_VALUES = f"SELECT table_name, series, count(*) - count(value) AS n_missing FROM ({_OBSERVATIONS}) GROUP BY ALL"

MISSING_MACRO_VALUES = """
SELECT metric, count(*) - count(value) AS missing_value FROM fact_macro_market_daily GROUP BY ALL
"""

_BITCOIN = (
    "SELECT date, close AS btc_close FROM fact_prices_daily WHERE symbol = 'BTC-USD'"
)

_MACRO_PAIRS = f"SELECT date, btc_close, metric, value FROM ({_BITCOIN}) JOIN fact_macro_market_daily USING (date)"

_FUND_PAIRS = f"""
SELECT date, symbol, close, btc_close FROM fact_prices_daily JOIN ({_BITCOIN}) USING (date)
WHERE symbol IN ('IBIT', 'FBTC')
"""

LATEST_MACRO_PAIRS = f"{_MACRO_PAIRS} ORDER BY date DESC, metric LIMIT 20"

LATEST_FUND_PAIRS = f"{_FUND_PAIRS} ORDER BY date DESC, symbol LIMIT 20"

LATEST_MACRO_ROWS = (
    "SELECT * FROM fact_macro_market_daily ORDER BY date DESC, metric LIMIT 20"
)

LATEST_ASSET_PRICES = """
SELECT symbol, date, close, volume FROM fact_prices_daily SEMI JOIN dim_asset USING (symbol)
ORDER BY date DESC, symbol LIMIT 10
"""

SMOKE_CHECK = f"SELECT *, (SELECT count(*) FROM fact_prices_daily) AS fact_rows FROM ({LATEST_ASSET_PRICES})"

QUALITY_REPORT = f"""
SELECT 'row_count' AS check_name, table_name AS subject, "rows" AS n,
       NULL::DATE AS start_date, NULL::DATE AS end_date, NULL::VARCHAR AS error
FROM ({ROW_COUNTS})
UNION ALL SELECT 'price_rows', symbol, n_rows, start_date, end_date, NULL FROM ({PRICE_COVERAGE})
UNION ALL SELECT 'macro_rows', metric, n_rows, start_date, end_date, NULL FROM ({MACRO_COVERAGE})
UNION ALL SELECT if(table_name = 'fact_prices_daily', 'missing_close', 'missing_value'),
                 series, n_missing, NULL, NULL, NULL
          FROM ({MISSING_VALUES})
UNION ALL SELECT 'btc_macro_join', 'BTC-USD', count(*), NULL, NULL, NULL FROM ({_MACRO_PAIRS})
UNION ALL SELECT 'etf_btc_join', 'BTC-USD', count(*), NULL, NULL, NULL FROM ({_FUND_PAIRS})
"""

STALE_SERIES = f"""
SELECT table_name, series, max(date) FILTER (NOT isnan(value)) AS last_date,
       (max(max(date)) OVER (PARTITION BY table_name) - last_date)::INT AS days_behind
FROM ({_OBSERVATIONS} UNION ALL SELECT 'fact_prices_daily', symbol, NULL, NULL FROM dim_asset)
GROUP BY table_name, series QUALIFY last_date IS NULL OR days_behind > 5
"""

MACRO_JOIN_COVERAGE = """
SELECT symbol, proxy AS metric, count(*) AS n_dates, count(m.date) AS n_matched,
       count(*) FILTER (NOT isnan(close) AND NOT isnan(value)) AS n_usable, max(m.date) AS last_matched
FROM (SELECT *, unnest(['US_10Y_TREASURY_YIELD', 'US_DOLLAR_INDEX', 'GOLD', 'OIL_WTI']) AS proxy
      FROM fact_prices_daily) p
LEFT JOIN fact_macro_market_daily m ON m.date = p.date AND m.metric = proxy
GROUP BY symbol, proxy
"""

ORPHAN_PRICES = f"""
SELECT * FROM (
    SELECT table_name, batch_id, row_no, date_text, symbol FROM ({RAW_ROWS}) WHERE table_name <> 'raw_macro'
    UNION SELECT 'fact_prices_daily', NULL, NULL, date::VARCHAR, symbol FROM fact_prices_daily)
ANTI JOIN dim_asset USING (symbol) WHERE symbol IS NOT NULL
"""

KEY_VIOLATIONS = f"""
SELECT table_name, batch_id, date_text, series, count(*) AS n_rows,
       count(DISTINCT (source, open, high, low, close, adj_close, volume, value)) AS n_versions,
       CASE WHEN date_text IS NULL OR series IS NULL THEN 'null_key' WHEN min(date) IS NULL THEN 'bad_date'
            WHEN n_versions > 1 THEN 'conflict' WHEN n_rows > 1 THEN 'duplicate' END AS problem
FROM ({RAW_ROWS}) GROUP BY table_name, batch_id, date_text, series HAVING problem IS NOT NULL
"""

RESPONSE_AUDIT = f"""
WITH steps AS (
    SELECT *, epoch_seconds - lag(epoch_seconds) OVER (PARTITION BY response_id ORDER BY epoch_seconds) AS step
    FROM ({CANDLES})
), measures AS (
    SELECT response_id, count(*) AS n_candles, min(epoch_seconds) AS first_time, max(epoch_seconds) AS last_time,
           count(*) FILTER (step = 0) AS n_repeated, count(*) FILTER (step > greatest(granularity, 0)) AS n_gaps
    FROM steps GROUP BY ALL
)
SELECT * FROM (SELECT response_id, product_id, granularity, outcome FROM ({RESPONSE_OUTCOMES}))
LEFT JOIN measures USING (response_id)
"""

DOWNLOAD_AUDIT = f"""
WITH downloads AS (
    SELECT table_name, download_id, count(DISTINCT row_no) FILTER (quote_time IS NOT NULL) AS n_frames,
           if(table_name = 'etf_frames', ['Close', 'High', 'Low', 'Open', 'Volume'], ['Close']) AS required
    FROM (SELECT 'etf_frames' AS table_name, * FROM etf_frames UNION ALL SELECT 'macro_frames', * FROM macro_frames)
    GROUP BY table_name, download_id
), counted AS (
    SELECT table_name, download_id, n_frames, required, count(symbol) AS n_cells,
           count(symbol) - count(value) AS n_missing, count(DISTINCT symbol) AS n_tickers,
           coalesce(list(DISTINCT field) FILTER (value IS NOT NULL), []) AS filled
    FROM downloads LEFT JOIN ({FRAME_CELLS}) USING (table_name, download_id)
    GROUP BY table_name, download_id, n_frames, required
)
SELECT * EXCLUDE (required, filled),
       coalesce(array_to_string([name FOR name IN required IF NOT list_contains(filled, name)], ','), '') AS lacking,
       CASE WHEN n_frames = 0 THEN 'empty' WHEN n_cells = 0 THEN 'no_value_columns'
            WHEN lacking <> '' THEN 'missing_fields' ELSE 'ok' END AS outcome
FROM counted
"""

_STORED_VALUES = {
    **{
        name: nan_to_null(f"kept.{name}")
        for name in ("open", "high", "low", "close", "adj_close", "volume")
    },
    "currency": "kept.currency",
    "source": "kept.source",
}
_CHANGED = ", ".join(
    f"if(fresh.{name} IS DISTINCT FROM {old}, '{name}', NULL)"
    for name, old in _STORED_VALUES.items()
)
_ERASED_COUNT = " + ".join(
    f"(fresh.{name} IS NULL AND {old} IS NOT NULL)::INT"
    for name, old in _STORED_VALUES.items()
)

LOAD_PREVIEW = f"""
SELECT fresh.date, fresh.symbol, batch_id,
       CASE WHEN kept.date IS NULL THEN 'insert' WHEN concat_ws(',', {_CHANGED}) <> '' THEN 'update'
            ELSE 'unchanged' END AS outcome,
       if(outcome = 'update', concat_ws(',', {_CHANGED}), '') AS changed_columns, {_ERASED_COUNT} AS n_erased
FROM ({latest_per_key_sql("*", "is_accepted AND table_name = 'raw_prices'")}) fresh
LEFT JOIN fact_prices_daily kept ON kept.date = fresh.date AND kept.symbol = fresh.symbol
"""

REVISION_HISTORY = f"""
WITH fetches AS (
    SELECT *, [open, high, low, close, adj_close, volume] AS bar
    FROM ({latest_per_key_sql("*", "table_name = 'raw_prices'", "date, symbol, batch_id")})
), marked AS (
    SELECT *, bar IS DISTINCT FROM lag(bar) OVER (PARTITION BY date, symbol ORDER BY batch_id) AS begins FROM fetches
), numbered AS (
    SELECT *, (count(*) FILTER (begins) OVER (PARTITION BY date, symbol ORDER BY batch_id))::INT AS version_no
    FROM marked
), versions AS (
    SELECT *, count(*) OVER (PARTITION BY date, symbol, version_no) AS n_batches FROM numbered QUALIFY begins
)
SELECT date, symbol, version_no, open, high, low, close, adj_close, volume, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY date, symbol ORDER BY version_no) AS valid_to, n_batches
FROM versions
"""

PRICES_AS_OF = f"""
WITH quotes AS (SELECT * FROM ({KEYED_ROWS}) WHERE table_name = 'raw_prices')
SELECT known_on, symbol, date, batch_id, close
FROM (SELECT DISTINCT fetched_at::DATE AS known_on FROM quotes) JOIN quotes ON fetched_at::DATE <= known_on
QUALIFY row_number() OVER (PARTITION BY known_on, symbol ORDER BY date DESC, batch_id DESC, row_no DESC) = 1
"""

SOURCE_DISCREPANCIES = f"""
SELECT symbol, count(*) AS n_dates, count(*) FILTER (gap > 0.005) AS n_mismatched, avg(gap) AS mean_gap,
       max(gap) AS max_gap, first(date ORDER BY gap DESC, date) AS worst_date
FROM (
    SELECT symbol, date, abs(quoted / traded - 1) AS gap
    FROM ({latest_per_key_sql("date, symbol, close AS quoted", "table_name = 'raw_prices'")})
    JOIN ({latest_per_key_sql("date, symbol, close AS traded", "table_name = 'raw_candles'")}) USING (date, symbol)
    WHERE isfinite(quoted) AND isfinite(traded) AND quoted > 0 AND traded > 0)
GROUP BY symbol
"""

RULE_VIOLATIONS = """
WITH bars AS (
    SELECT date, symbol, [open, high, low, close, adj_close, volume] AS given,
           [if(isfinite(x), x, NULL) FOR x IN given] AS sound,
           sound[1] AS o, sound[2] AS h, sound[3] AS l, sound[4] AS c, sound[5] AS a, sound[6] AS v
    FROM fact_prices_daily
)
SELECT date, symbol, 'not_finite' AS rule FROM bars WHERE list_count(given) > list_count(sound)
UNION ALL SELECT date, symbol, 'non_positive_price' FROM bars WHERE o <= 0 OR h <= 0 OR l <= 0 OR c <= 0 OR a <= 0
UNION ALL SELECT date, symbol, 'negative_volume' FROM bars WHERE v < 0
UNION ALL SELECT date, symbol, 'high_below_low' FROM bars WHERE h < l
UNION ALL SELECT date, symbol, 'open_outside_range' FROM bars WHERE o < l OR o > h
UNION ALL SELECT date, symbol, 'close_outside_range' FROM bars WHERE c < l OR c > h
"""

FROZEN_RUNS = """
SELECT symbol, min(date) AS start_date, max(date) AS end_date, count(*) AS n_rows, close
FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date)
            - row_number() OVER (PARTITION BY symbol, close ORDER BY date) AS island
    FROM fact_prices_daily)
WHERE NOT isnan(close) GROUP BY symbol, close, island HAVING n_rows >= 5
"""

SPIKES = f"""
WITH centred AS (
    SELECT *, daily_return - median(daily_return) OVER (PARTITION BY symbol) AS excess
    FROM ({RETURNS}) QUALIFY count(*) OVER (PARTITION BY symbol) >= 20
)
SELECT symbol, date, daily_return, excess / nullif(median(abs(excess)) OVER (PARTITION BY symbol), 0) AS score
FROM centred QUALIFY abs(score) > 10
"""

ADJUSTMENT_EVENTS = f"""
SELECT symbol, date, lag(date) OVER past AS previous_date, adj_close / close AS factor,
       factor / lag(adj_close / close) OVER past AS step
FROM ({VALID_PRICES}) WHERE isfinite(adj_close) AND adj_close > 0
WINDOW past AS (PARTITION BY symbol ORDER BY date) QUALIFY step > 1.002 OR step < 0.998
"""

COLUMN_PROFILE = """
SELECT coalesce(source, 'UNKNOWN') AS source, column_name, count(*) AS n_rows, count(*) - count(x) AS n_missing,
       count(*) FILTER (x <= 0) AS n_non_positive, count(DISTINCT x) AS n_distinct,
       min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value, median(x) AS median_value
FROM (
    SELECT *, if(isfinite(cell), cell, NULL) AS x
    FROM fact_prices_daily UNPIVOT INCLUDE NULLS (cell FOR column_name IN (open, high, low, close, adj_close, volume)))
GROUP BY 1, 2
"""

_TYPED_DATES = """
SELECT symbol, date, coalesce(asset_type, 'UNKNOWN') AS asset_type,
       lag(date) OVER (PARTITION BY symbol ORDER BY date) AS previous_date
FROM fact_prices_daily LEFT JOIN dim_asset USING (symbol)
"""

TRADING_CALENDAR = f"""
SELECT asset_type, date, n_present, count(*) AS n_living, 2 * n_present > count(*) AS is_trading_day
FROM (SELECT asset_type, date, count(*) AS n_present FROM ({_TYPED_DATES}) GROUP BY ALL)
JOIN (SELECT asset_type, symbol, min(date) AS born, max(date) AS ended FROM ({_TYPED_DATES}) GROUP BY ALL)
    USING (asset_type)
WHERE date BETWEEN born AND ended GROUP BY asset_type, date, n_present
"""

GAP_RANGES = f"""
SELECT symbol, min(day.date) AS gap_start, max(day.date) AS gap_end, count(*) AS n_missing
FROM ({_TYPED_DATES}) bar JOIN ({TRADING_CALENDAR}) AS day USING (asset_type)
WHERE is_trading_day AND day.date > previous_date AND day.date < bar.date GROUP BY symbol, bar.date
"""

REFETCH_REQUESTS = f"""
WITH days AS (
    SELECT symbol, gap_start AS repair, unnest(generate_series(gap_start, gap_end, INTERVAL 1 DAY))::DATE AS date
    FROM ({GAP_RANGES})
    UNION ALL SELECT symbol, date, date FROM fact_prices_daily ANTI JOIN ({VALID_PRICES}) USING (symbol, date)
)
SELECT symbol, min(date) AS "start", max(date) + 1 AS "end", count(DISTINCT repair) AS n_repairs
FROM (SELECT *, (date - min(date) OVER (PARTITION BY symbol)) // 300 AS span FROM days) GROUP BY symbol, span
"""
