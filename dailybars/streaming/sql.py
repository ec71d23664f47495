"""What the streams hold once everything has landed, stated in DuckDB SQL. The tests compare both."""

from dailybars.analytics.sql import LATEST_CANDLES
from dailybars.operators.sql import (
    BAR_AGGREGATES,
    KEYED_ROWS,
    PRICE_COLUMNS,
    TIDY_MACRO,
    latest_per_key_sql,
    upsert_sql,
)

STREAMED_PRICES = upsert_sql(
    "FROM fact_prices_daily",
    latest_per_key_sql(PRICE_COLUMNS, "table_name = 'raw_prices'"),
    "date, symbol",
)

REVISION_ALERTS = f"""
SELECT DISTINCT * FROM (
    SELECT batch_id, row_no, unnest(['close', 'adj_close']) AS column_name, date, symbol,
           unnest([kept.close, kept.adj_close]) AS stored_value, unnest([fresh.close, fresh.adj_close]) AS new_value
    FROM ({KEYED_ROWS}) fresh JOIN fact_prices_daily kept USING (date, symbol) WHERE table_name = 'raw_prices')
WHERE isfinite(stored_value) AND isfinite(new_value) AND abs(new_value - stored_value) > 0.005 * abs(stored_value)
"""

CANDLE_STORE = f"""
SELECT product_id, granularity, epoch_seconds, open, high, low, close, volume, response_id FROM ({LATEST_CANDLES})
"""

HOURLY_BARS = f"""
SELECT product_id, date_trunc('hour', moment) AS hour_start, {BAR_AGGREGATES}, count(*) AS n_candles
FROM ({LATEST_CANDLES}) WHERE granularity = 60 AND moment IS NOT NULL GROUP BY 1, 2
"""

HEALTH_WINDOWS = """
SELECT date_trunc('hour', fetched_at) - to_hours(back) AS span_start, count(*) AS n_responses,
       count(*) FILTER (http_status IS NULL OR http_status >= 400) AS n_failed,
       count(*) FILTER (http_status = 429) AS n_rate_limited, count(DISTINCT product_id) AS n_products
FROM (SELECT DISTINCT *, unnest(range(6)) AS back FROM candle_payloads) GROUP BY 1
"""

OUTAGES = """
WITH failures AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY product_id ORDER BY fetched_at)
                         + INTERVAL 600 SECOND AS begins
    FROM (SELECT DISTINCT * FROM candle_payloads WHERE http_status IS NULL OR http_status >= 400)
)
SELECT product_id, min(fetched_at) AS first_failure, max(fetched_at) AS last_failure, count(*) AS n_failures
FROM (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY product_id ORDER BY fetched_at) AS outage FROM failures)
GROUP BY product_id, outage
"""

MACRO_SNAPSHOT = f"""
SELECT *, lag(date) OVER past AS previous_date, lag(value) OVER past AS previous_value
FROM (
    SELECT metric, date, last(value ORDER BY download_id, quote_time, row_no, cell_no) AS value
    FROM ({TIDY_MACRO}) WHERE date >= '2024-01-01' GROUP BY metric, date)
WINDOW past AS (PARTITION BY metric ORDER BY date) QUALIFY lead(date) OVER past IS NULL
"""

BITCOIN_MACRO_PAIRS = f"""
SELECT date, metric, btc_close, value
FROM ({latest_per_key_sql("date, close AS btc_close", "table_name = 'raw_candles' AND symbol = 'BTC-USD'")})
JOIN ({latest_per_key_sql("date, metric, value", "table_name = 'raw_macro'")}) USING (date)
"""
