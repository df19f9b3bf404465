"""DuckDB reference queries for :mod:`marketflow.plans.coverage`."""

from marketflow.plans.macro_sql import TRACKED_CODES
from marketflow.plans.storage_sql import utc_date

WATCHLIST_COVERAGE = """
WITH held AS (SELECT symbol, count(*) AS bars, min(date) AS first_date, max(date) AS last_date
              FROM stock_prices GROUP BY symbol)
SELECT coalesce(w.symbol, h.symbol) AS symbol,
       CASE WHEN h.symbol IS NULL THEN 'missing' WHEN w.symbol IS NULL THEN 'unlisted' ELSE 'covered' END AS status,
       coalesce(bars, 0) AS bars, first_date, last_date,
       CASE WHEN h.symbol IS NOT NULL
            THEN (SELECT count(DISTINCT date) FROM stock_prices WHERE date > last_date) END AS sessions_behind
FROM watchlist w FULL JOIN held h ON w.symbol = h.symbol
"""

LOOKBACK_WINDOWS = f"""
WITH dated (lookback, series, date, period) AS (
    SELECT 'training', symbol, date, INTERVAL 24 MONTH FROM stock_prices
    UNION ALL SELECT 'live_daily', symbol, date, INTERVAL 12 MONTH FROM stock_prices
    UNION ALL SELECT 'live_macro', series, date, INTERVAL 6 MONTH FROM macro_closes
    UNION ALL SELECT 'minutes', symbol, {utc_date("ts")}, INTERVAL 1 DAY
              FROM (SELECT DISTINCT symbol, ts FROM minute_bars)
    UNION ALL SELECT 'news', symbol, {utc_date("published_date")}, INTERVAL 7 DAY FROM news_articles)
SELECT lookback, series, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date
FROM (SELECT *, (SELECT max(date) FROM stock_prices) AS as_of FROM dated)
WHERE series IS NOT NULL AND date > as_of - period AND date <= as_of
GROUP BY lookback, series
"""

HISTORY_SUFFICIENCY = f"""
WITH gates (kind, series, available, needed) AS (
    SELECT 'symbol', symbol, count(date), 50 FROM watchlist FULL JOIN stock_prices USING (symbol) GROUP BY symbol
    UNION ALL SELECT 'macro_series', series, count(*) FILTER (isfinite(close)), 15
              FROM (SELECT unnest({TRACKED_CODES}) AS series) LEFT JOIN macro_closes USING (series) GROUP BY series
    UNION ALL SELECT 'macro_frame', 'all', count(DISTINCT date), 10 FROM macro_closes WHERE series IN {TRACKED_CODES})
SELECT *, CASE WHEN available = 0 THEN 'unavailable' WHEN available < needed THEN 'insufficient_data'
               ELSE 'ok' END AS status
FROM gates
"""

REQUESTED_TICKERS = """
SELECT symbol AS requested, symbol || '.NS' AS ticker, replace(symbol, '.NS', '') AS bare_symbol,
       upper(symbol) AS display_symbol, count(DISTINCT seq) AS polls,
       upper(symbol) IN (SELECT symbol FROM stock_prices) AS has_history
FROM quote_polls GROUP BY symbol
"""
