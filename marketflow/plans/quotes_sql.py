"""DuckDB SQL for the results of :mod:`marketflow.plans.quotes`."""

from marketflow.plans.indicators_sql import with_indicators
from marketflow.plans.intraday_sql import SESSION_CANDLES
from marketflow.plans.macro_sql import SNAPSHOT
from marketflow.plans.storage_sql import CLEAN_BARS
from marketflow.schemas import MACRO_FEATURES

STITCHED_HISTORY = f"""
WITH stored AS (SELECT symbol, max(date) AS last_stored FROM stock_prices GROUP BY symbol)
SELECT b.*, false AS stitched FROM ({CLEAN_BARS}) b JOIN stored USING (symbol)
WHERE date > last_stored - INTERVAL 12 MONTH
UNION ALL
SELECT symbol, date, open, high, low, close, volume, true FROM ({SESSION_CANDLES}) JOIN stored USING (symbol)
WHERE date > last_stored QUALIFY date = max(date) OVER (PARTITION BY symbol)
"""

LIVE_INDICATORS = with_indicators(STITCHED_HISTORY)

HISTORY_RECORDS = f"SELECT symbol, date::VARCHAR AS date, open, high, low, close FROM ({STITCHED_HISTORY})"

CHART_SERIES = f"SELECT symbol, date, open, high, low, close, sma_50 AS ma50 FROM ({LIVE_INDICATORS})"

CURRENT_QUOTES = f"""
SELECT symbol, newest.date AS date, newest.close AS price,
       CASE WHEN newest.stitched THEN 'minute' ELSE 'daily' END AS price_source,
       newest.open AS open, newest.high AS high, newest.low AS low,
       CASE WHEN len(official) > 1 THEN official[2] ELSE price END AS prev_close,
       CASE WHEN len(closes) > 1 THEN closes[2] ELSE price END AS prior_bar_close
FROM (SELECT symbol, arg_max(h, date) AS newest, list(close ORDER BY date DESC) AS closes,
             list(close ORDER BY date DESC) FILTER (NOT stitched) AS official
      FROM ({STITCHED_HISTORY}) h GROUP BY symbol)
"""

DAY_CHANGES = f"""
WITH paise AS (
    SELECT symbol, (price::VARCHAR::DECIMAL(30, 2) * 100)::HUGEINT AS now,
           (prev_close::VARCHAR::DECIMAL(30, 2) * 100)::HUGEINT AS base, now - base AS step,
           (20000 * abs(step) + abs(base)) // nullif(2 * abs(base), 0) AS points
    FROM ({CURRENT_QUOTES}))
SELECT symbol, now / 100 AS price, base / 100 AS prev_close, step / 100 AS change,
       sign(step) * sign(base) * points / 100 AS change_pct, step >= 0 AS is_up,
       printf('₹%.2f', now / 100) AS price_text,
       printf('%+.2f (%s%.2f%%)', step / 100, if(step * base < 0, '-', '+'), points / 100) AS change_text
FROM paise
"""

LIVE_FEATURES = f"""
SELECT symbol, date, coalesce(rsi, 0) AS rsi, coalesce(rsi_slope, 0) AS rsi_slope,
       coalesce(live_pct_change, 0) AS pct_change, 0::DOUBLE AS daily_sentiment,
       {", ".join(f"coalesce(context.{name}, 0) AS {name}" for name in MACRO_FEATURES)}
FROM (SELECT *, (SELECT s FROM ({SNAPSHOT}) s) AS context FROM ({LIVE_INDICATORS}))
WHERE bar_no = bars AND bars >= 50
"""
