"""What the models with one right answer return, stated in DuckDB SQL. The tests compare both."""

from dailybars.operators.sql import VALID_PRICES, RETURNS

EWMA_TRENDS = f"""
WITH moves AS (
    SELECT *, (close / lag(close) OVER (PARTITION BY symbol ORDER BY date) - 1) ** 2 AS square FROM ({VALID_PRICES})
), pasts AS (
    SELECT symbol, date, list(close) OVER past AS closes, list(square) FILTER (square IS NOT NULL) OVER past AS squares
    FROM moves WINDOW past AS (PARTITION BY symbol ORDER BY date)
)
SELECT symbol, date,
       list_reduce(closes, lambda ema, x: 2 / 13 * x + 11 / 13 * ema) AS ema_12,
       list_reduce(closes, lambda ema, x: 2 / 27 * x + 25 / 27 * ema) AS ema_26,
       sqrt(list_reduce(squares, lambda variance, x: 0.94 * variance + 0.06 * x)) AS ewma_volatility
FROM pasts
"""

BEST_MACRO_PROXIES = f"""
WITH changes AS (
    SELECT metric, date, value - lag(value) OVER (PARTITION BY metric ORDER BY date) AS change
    FROM fact_macro_market_daily WHERE isfinite(value) QUALIFY change IS NOT NULL
), screened AS (
    SELECT symbol, metric, count(*) AS n_pairs, corr(daily_return, change) AS correlation
    FROM ({RETURNS}) JOIN changes USING (date) GROUP BY ALL
    HAVING n_pairs >= 60 AND min(daily_return) < max(daily_return) AND min(change) < max(change)
)
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY round(abs(correlation), 9) DESC, metric)::INT AS place,
       metric, n_pairs, correlation
FROM screened QUALIFY place <= 3
"""
