"""What the analyses return, stated in DuckDB SQL over views named after the tables. The tests compare both."""

from dailybars.operators.sql import BAR_AGGREGATES, VALID_PRICES, RETURNS
from dailybars.sources.sql import CANDLES

DAILY_PANEL = """
SELECT date,
       max(close) FILTER (symbol = 'BTC-USD') AS btc_usd, max(close) FILTER (symbol = 'IBIT') AS ibit,
       max(close) FILTER (symbol = 'FBTC') AS fbtc, max(close) FILTER (symbol = 'GBTC') AS gbtc,
       max(close) FILTER (symbol = 'BITB') AS bitb, max(close) FILTER (symbol = 'ARKB') AS arkb,
       max(value) FILTER (metric = 'US_10Y_TREASURY_YIELD') AS us_10y_treasury_yield,
       max(value) FILTER (metric = 'US_DOLLAR_INDEX') AS us_dollar_index,
       max(value) FILTER (metric = 'GOLD') AS gold, max(value) FILTER (metric = 'OIL_WTI') AS oil_wti
FROM (FROM fact_prices_daily UNION ALL BY NAME FROM fact_macro_market_daily)
WHERE symbol IN ('BTC-USD', 'IBIT', 'FBTC', 'GBTC', 'BITB', 'ARKB')
   OR metric IN ('US_10Y_TREASURY_YIELD', 'US_DOLLAR_INDEX', 'GOLD', 'OIL_WTI')
GROUP BY date
"""

CALENDAR_ALIGNED = """
WITH days AS (
    SELECT symbol, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM fact_prices_daily GROUP BY symbol
)
SELECT days.*, close, known.date AS close_date, coalesce(known.date < days.date, false) AS is_filled
FROM days ASOF LEFT JOIN (FROM fact_prices_daily WHERE NOT isnan(close)) known
    ON known.symbol = days.symbol AND known.date <= days.date
"""

PRICES_WITH_MACRO = """
WITH known AS (FROM fact_macro_market_daily WHERE NOT isnan(value))
SELECT p.date, symbol, close, y.value AS us_10y_treasury_yield, d.value AS us_dollar_index, g.value AS gold,
       o.value AS oil_wti, (p.date - least(y.date, d.date, g.date, o.date))::INT AS macro_age_days
FROM fact_prices_daily p
ASOF LEFT JOIN (FROM known WHERE metric = 'US_10Y_TREASURY_YIELD') y ON y.date <= p.date
ASOF LEFT JOIN (FROM known WHERE metric = 'US_DOLLAR_INDEX') d ON d.date <= p.date
ASOF LEFT JOIN (FROM known WHERE metric = 'GOLD') g ON g.date <= p.date
ASOF LEFT JOIN (FROM known WHERE metric = 'OIL_WTI') o ON o.date <= p.date
"""

PERIOD_BARS = f"""
SELECT symbol, period, date_trunc(period, moment)::DATE AS period_start, {BAR_AGGREGATES}, count(*) AS n_days
FROM (
    SELECT symbol, date AS moment, unnest(['week', 'month']) AS period,
           if(isfinite(open), open, NULL) AS open, if(isfinite(high), high, NULL) AS high,
           if(isfinite(low), low, NULL) AS low, if(isfinite(close), close, NULL) AS close,
           if(isfinite(volume), volume, NULL) AS volume
    FROM fact_prices_daily)
GROUP BY ALL
"""

LATEST_CANDLES = f"""
SELECT *, TRY(make_timestamp(epoch_seconds * 1000000)) AS moment FROM ({CANDLES})
QUALIFY row_number() OVER (
    PARTITION BY product_id, granularity, epoch_seconds ORDER BY response_id DESC, candle_no DESC) = 1
"""

INTRADAY_AS_DAILY = f"""
SELECT product_id AS symbol, granularity, moment::DATE AS date, {BAR_AGGREGATES},
       count(*) AS n_candles, count(*) * granularity >= 86400 AS is_complete
FROM ({LATEST_CANDLES}) WHERE granularity < 86400 AND moment IS NOT NULL GROUP BY 1, 2, 3
"""

DAILY_RETURNS = f"""
SELECT symbol, date, lag(date) OVER past AS previous_date, close / lag(close) OVER past - 1 AS simple_return,
       ln(close / lag(close) OVER past) AS log_return, adjusted / lag(adjusted) OVER past - 1 AS adjusted_return
FROM (SELECT *, if(isfinite(adj_close) AND adj_close > 0, adj_close, NULL) AS adjusted FROM ({VALID_PRICES}))
WINDOW past AS (PARTITION BY symbol ORDER BY date) QUALIFY previous_date IS NOT NULL
"""

ADJUSTED_BARS = f"""
WITH factors AS (
    SELECT symbol, date, adj_close / close AS own FROM ({VALID_PRICES}) WHERE isfinite(adj_close) AND adj_close > 0
), neighbours AS (
    SELECT p.*, earlier.own AS before, later.own AS after, later.date AS next_date,
           ln([x FOR x IN [close, open, high, low] IF isfinite(x) AND x > 0][1]) AS level
    FROM fact_prices_daily p
    ASOF LEFT JOIN factors earlier ON earlier.symbol = p.symbol AND earlier.date < p.date
    ASOF LEFT JOIN factors later ON later.symbol = p.symbol AND later.date >= p.date
), moves AS (
    SELECT *, (level - lag(level IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date)) * sign(after - before) AS jump
    FROM neighbours
), bars AS (
    SELECT *, first_value(date) OVER (PARTITION BY symbol, next_date ORDER BY jump NULLS LAST, date DESC) AS turn,
           coalesce(if(date >= turn, after, before), before, after, 1) AS factor
    FROM moves
)
SELECT symbol, date, open * factor AS open, high * factor AS high, low * factor AS low, close * factor AS close,
       volume, factor
FROM bars
"""

ROLLING_STATS = f"""
SELECT symbol, date,
       if(len(closes) >= 20, list_avg(closes[-20:]), NULL) AS mean_20,
       if(len(closes) >= 50, list_avg(closes), NULL) AS mean_50,
       if(len(closes) >= 20, list_max(closes[-20:]), NULL) AS high_20,
       if(len(closes) >= 20, list_min(closes[-20:]), NULL) AS low_20,
       if(len(closes) >= 21, list_stddev_samp([closes[-i] / closes[-i - 1] - 1 FOR i IN range(1, 21)]), NULL)
           AS volatility_20
FROM (SELECT *, list(close) OVER (PARTITION BY symbol ORDER BY date ROWS 49 PRECEDING) AS closes FROM ({VALID_PRICES}))
"""

LATEST_SNAPSHOT = f"""
SELECT symbol, asset_type, max(date) AS last_date, arg_max(price, date) AS close,
       arg_max(price, date) / arg_max(price, date) FILTER (age >= 1) - 1 AS change_1d,
       arg_max(price, date) / arg_max(price, date) FILTER (age >= 7) - 1 AS change_7d,
       arg_max(price, date) / arg_max(price, date) FILTER (age >= 30) - 1 AS change_30d,
       max(price) FILTER (age <= 364) AS high_365d, min(price) FILTER (age <= 364) AS low_365d
FROM dim_asset
LEFT JOIN (SELECT symbol, date, close AS price, max(date) OVER (PARTITION BY symbol) - date AS age FROM ({VALID_PRICES}))
    USING (symbol)
GROUP BY symbol, asset_type
"""

MAX_DRAWDOWNS = f"""
WITH priced AS ({VALID_PRICES}), falls AS (
    SELECT symbol, date, max(close) OVER (PARTITION BY symbol ORDER BY date) AS peak, 1 - close / peak AS fall
    FROM priced
), worst AS (
    SELECT symbol, peak, fall, if(fall > 0, date, NULL) AS trough
    FROM falls QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fall DESC, date) = 1
)
SELECT symbol, fall AS max_drawdown, max(date) FILTER (date < trough AND close = peak) AS peak_date,
       trough AS trough_date, min(date) FILTER (date > trough AND close >= peak) AS recovery_date
FROM worst JOIN priced USING (symbol) GROUP BY symbol, fall, trough
"""

TURNOVER_ROLLUP = f"""
SELECT grain, if(grain IN ('type_month', 'type'), kind, 'ALL') AS asset_type,
       if(grain IN ('type_month', 'month'), strftime(date, '%Y-%m'), 'ALL') AS year_month,
       count(*) AS n_rows, count(DISTINCT symbol) AS n_symbols, sum(close * volume) AS turnover
FROM (
    SELECT symbol, date, close, volume, coalesce(asset_type, 'UNKNOWN') AS kind,
           unnest(['type_month', 'type', 'month', 'total']) AS grain
    FROM ({VALID_PRICES}) LEFT JOIN dim_asset USING (symbol) WHERE isfinite(volume) AND volume >= 0)
GROUP BY 1, 2, 3
"""

TOP_MOVERS = f"""
SELECT date, asset_type, if(daily_return > 0, 'up', 'down') AS direction,
       row_number() OVER (PARTITION BY date, asset_type, daily_return > 0
                          ORDER BY abs(daily_return) DESC, symbol)::INT AS place,
       symbol, daily_return
FROM ({RETURNS}) WHERE daily_return <> 0 QUALIFY place <= 5
"""

BREADTH_INDEX = f"""
SELECT *, (sum(n_up - n_down) OVER past)::BIGINT AS advance_decline,
       100 * product(1 + mean_return) OVER past AS index_level
FROM (
    SELECT asset_type, date, count(*) FILTER (daily_return > 0) AS n_up, count(*) FILTER (daily_return < 0) AS n_down,
           count(*) FILTER (daily_return = 0) AS n_flat, avg(daily_return) AS mean_return
    FROM ({RETURNS}) GROUP BY ALL)
WINDOW past AS (PARTITION BY asset_type ORDER BY date)
"""

_BITCOIN = (
    f"SELECT date, close AS btc_close FROM ({VALID_PRICES}) WHERE symbol = 'BTC-USD'"
)

_PAIRED_RETURNS = f"""
SELECT symbol, date, close, btc_close,
       close / lag(close) OVER past - 1 AS own, btc_close / lag(btc_close) OVER past - 1 AS btc
FROM ({VALID_PRICES}) JOIN ({_BITCOIN}) USING (date) WHERE symbol <> 'BTC-USD'
WINDOW past AS (PARTITION BY symbol ORDER BY date)
"""

FUND_TRACKING = f"""
SELECT symbol, count(own) AS n_pairs, if(min(btc) < max(btc), regr_slope(own, btc), NULL) AS beta,
       if(min(btc) < max(btc) AND min(own) < max(own), corr(own, btc), NULL) AS correlation,
       stddev_samp(own - btc) AS tracking_error,
       arg_max(close, date) / arg_min(close, date) - arg_max(btc_close, date) / arg_min(btc_close, date)
           AS tracking_difference
FROM ({_PAIRED_RETURNS}) JOIN dim_asset USING (symbol) WHERE asset_type = 'ETF' GROUP BY symbol HAVING n_pairs >= 20
"""

REOPENING_GAPS = f"""
WITH funds AS (
    SELECT symbol, date, open, lag(date) OVER past AS previous_date, lag(close) OVER past AS previous_close
    FROM fact_prices_daily JOIN dim_asset USING (symbol) WHERE asset_type = 'ETF'
    WINDOW past AS (PARTITION BY symbol ORDER BY date)
)
SELECT f.symbol, f.date, previous_date, f.open / previous_close - 1 AS opening_gap, b.open / btc_close - 1 AS btc_move
FROM funds f
LEFT JOIN fact_prices_daily b ON b.symbol = 'BTC-USD' AND b.date = f.date AND isfinite(b.open) AND b.open > 0
LEFT JOIN ({_BITCOIN}) earlier ON earlier.date = previous_date
WHERE f.date - previous_date >= 2 AND isfinite(f.open) AND f.open > 0
  AND isfinite(previous_close) AND previous_close > 0
"""

ROLLING_CORRELATION = f"""
SELECT symbol, date,
       if(min(btc) OVER span < max(btc) OVER span AND min(own) OVER span < max(own) OVER span,
          corr(own, btc) OVER span, NULL) AS correlation,
       if(min(btc) OVER span < max(btc) OVER span, regr_slope(own, btc) OVER span, NULL) AS beta
FROM ({_PAIRED_RETURNS})
WINDOW span AS (PARTITION BY symbol ORDER BY date ROWS 29 PRECEDING) QUALIFY count(own) OVER span = 30
"""

MACRO_LEAD_LAG = f"""
WITH steps AS (
    SELECT metric, row_number() OVER past AS step, btc_close / lag(btc_close) OVER past - 1 AS btc,
           value - lag(value) OVER past AS change
    FROM fact_macro_market_daily JOIN ({_BITCOIN}) USING (date) WHERE isfinite(value)
    WINDOW past AS (PARTITION BY metric ORDER BY date) QUALIFY step > 1
)
SELECT here.metric, lag_steps::INT AS lag_steps, count(*) AS n_pairs,
       if(min(here.btc) < max(here.btc) AND min(there.change) < max(there.change), corr(here.btc, there.change), NULL)
           AS correlation
FROM (SELECT *, unnest(range(-5, 6)) AS lag_steps FROM steps) here
JOIN steps there ON there.metric = here.metric AND there.step = here.step - lag_steps
GROUP BY 1, 2 HAVING n_pairs >= 20
"""

_REGIMES = f"""
SELECT date,
       (sign(btc_usd - lag(btc_usd, 20) OVER past) + sign(oil_wti - lag(oil_wti, 20) OVER past)
        + sign(us_10y_treasury_yield - lag(us_10y_treasury_yield, 20) OVER past)
        - sign(us_dollar_index - lag(us_dollar_index, 20) OVER past)
        - sign(gold - lag(gold, 20) OVER past))::INT AS score,
       ['risk_off', 'neutral', 'risk_on'][sign(score) + 2] AS regime
FROM ({DAILY_PANEL}) WHERE isfinite(btc_usd + us_10y_treasury_yield + us_dollar_index + gold + oil_wti)
WINDOW past AS (ORDER BY date) QUALIFY score IS NOT NULL
"""

REGIME_DAYS = f"""
SELECT date, score, regime, min(date) OVER spell AS spell_start, (row_number() OVER spell)::INT AS spell_day
FROM (
    SELECT *, row_number() OVER (ORDER BY date) - row_number() OVER (PARTITION BY regime ORDER BY date) AS island
    FROM ({_REGIMES}))
WINDOW spell AS (PARTITION BY regime, island ORDER BY date)
"""

REGIME_RETURNS = f"""
SELECT symbol, regime, count(*) AS n_returns, count(*) FILTER (daily_return > 0) AS n_up,
       avg(daily_return) AS mean_return, stddev_samp(daily_return) AS volatility
FROM ({RETURNS}) moves ASOF JOIN ({_REGIMES}) regimes ON regimes.date < moves.date GROUP BY ALL
"""

ALIAS_GROUPS = """
WITH RECURSIVE bars AS (
    FROM fact_prices_daily
    WHERE isfinite(open + high + low + close + volume) AND least(open, high, low, close, volume) > 0
), links AS (
    SELECT a.symbol AS near, b.symbol AS far
    FROM bars a JOIN bars b USING (date, open, high, low, close, volume) GROUP BY ALL HAVING count(*) >= 5
), reach AS (
    SELECT symbol, symbol AS member FROM fact_prices_daily
    UNION SELECT symbol, far FROM reach JOIN links ON near = member
)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size FROM reach GROUP BY symbol
"""

CROSS_RATES = f"""
WITH RECURSIVE pairs AS (
    SELECT *, split_part(symbol, '-', 1) AS base, split_part(symbol, '-', 2) AS quote
    FROM ({VALID_PRICES}) WHERE regexp_full_match(symbol, '[A-Z]{{3,}}-[A-Z]{{3,}}')
), quotes AS (
    SELECT date, symbol, unnest([base, quote]) AS coin, unnest([quote, base]) AS unit,
           unnest([close, 1 / close]) AS worth
    FROM pairs
), rates(date, coin, hops, via_symbol, usd_rate) USING KEY (date, coin) AS (
    SELECT DISTINCT date, 'USD', 0, NULL::VARCHAR, 1::DOUBLE FROM pairs
    UNION ALL
    SELECT q.date, q.coin, min(r.hops) + 1, min(symbol), arg_min(worth * r.usd_rate, symbol)
    FROM rates r JOIN quotes q ON q.date = r.date AND q.unit = r.coin
    ANTI JOIN recurring.rates known ON known.date = q.date AND known.coin = q.coin
    GROUP BY q.date, q.coin
)
SELECT * FROM (SELECT DISTINCT date, coin FROM quotes WHERE coin <> 'USD') LEFT JOIN rates USING (date, coin)
"""

MOMENTUM_PORTFOLIOS = f"""
WITH ends AS (
    SELECT symbol, date_trunc('month', date) AS month, arg_max(close, date) AS price
    FROM ({ADJUSTED_BARS}) WHERE isfinite(close) AND close > 0 GROUP BY ALL
), holdings AS (
    SELECT known.symbol, coalesce(asset_type, 'UNKNOWN') AS asset_type, known.month + INTERVAL 1 MONTH AS month,
           round(known.price / old.price, 9) AS momentum, coalesce(held.price / known.price - 1, 0) AS gain
    FROM ends known JOIN ends old ON old.symbol = known.symbol AND old.month = known.month - INTERVAL 3 MONTH
    LEFT JOIN ends held ON held.symbol = known.symbol AND held.month = known.month + INTERVAL 1 MONTH
    LEFT JOIN dim_asset ON dim_asset.symbol = known.symbol
    WHERE known.month < (SELECT date_trunc('month', max(date)) FROM fact_prices_daily)
), placed AS (
    SELECT *,
           (5 * (row_number() OVER (peers ORDER BY momentum, symbol) - 1) // count(*) OVER peers + 1)::INT AS quintile
    FROM holdings WINDOW peers AS (PARTITION BY asset_type, month)
)
SELECT now.asset_type, strftime(now.month, '%Y-%m') AS year_month, now.quintile, count(*) AS n_symbols,
       count(*) - count(was.symbol) AS n_entered, avg(now.gain) AS mean_return,
       product(1 + avg(now.gain)) OVER (PARTITION BY now.asset_type, now.quintile ORDER BY now.month) AS growth
FROM placed now LEFT JOIN placed was
    ON was.symbol = now.symbol AND was.quintile = now.quintile AND was.month = now.month - INTERVAL 1 MONTH
GROUP BY now.asset_type, now.month, now.quintile
"""

RISK_LIMITS = f"""
SELECT symbol, date, daily_return, -past[5] AS value_at_risk, -list_avg(past[:5]) AS expected_shortfall,
       daily_return < past[5] AS is_breach,
       avg((daily_return < past[5])::INT) OVER (PARTITION BY symbol ORDER BY date) AS breach_rate
FROM (
    SELECT *, list_sort(list(daily_return) OVER earlier) AS past FROM ({RETURNS})
    WINDOW earlier AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING))
WHERE len(past) = 100
"""
