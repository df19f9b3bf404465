"""DuckDB SQL for the results of :mod:`marketflow.plans.intraday`."""

from marketflow.plans.indicators_sql import ALL_INDICATORS, rsi_sql
from marketflow.plans.storage_sql import CLEAN_BARS, FINITE_PRICES, utc_date

EXCHANGE_TIME = "(make_timestamp(epoch_us(ts)) + INTERVAL 330 MINUTE)"
IN_MARKET_HOURS = f"{EXCHANGE_TIME}::TIME BETWEEN TIME '09:15:00' AND TIME '15:30:00'"

CURRENT_MINUTE_BARS = f"""
SELECT symbol, ts, seq, {FINITE_PRICES}, volume, count(DISTINCT seq) OVER (PARTITION BY symbol, ts) AS versions,
       {IN_MARKET_HOURS} AS in_market_hours
FROM minute_bars QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY seq DESC) = 1
"""

SESSION_CANDLES = f"""
SELECT symbol, {utc_date("ts")} AS date, first(open ORDER BY ts) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY ts) AS close, coalesce(sum(volume), 0)::BIGINT AS volume, count(*) AS bars,
       max(ts) AS last_ts
FROM ({CURRENT_MINUTE_BARS}) GROUP BY ALL
"""

CANDLE_RECONCILIATION = f"""
SELECT symbol, date, c.close AS candle_close, b.close AS official_close, c.close / nullif(b.close, 0) - 1 AS close_gap,
       c.volume / nullif(b.volume, 0) AS volume_share, c.high > b.high OR c.low < b.low AS outside_range
FROM ({SESSION_CANDLES}) c JOIN ({CLEAN_BARS}) b USING (symbol, date)
"""

PRICE_JUMPS = f"""
SELECT *, abs(close - prev_close) / prev_close AS move
FROM (SELECT symbol, ts, close, lag(ts) OVER w AS prev_ts, lag(close) OVER w AS prev_close
      FROM ({CURRENT_MINUTE_BARS}) WHERE close IS NOT NULL WINDOW w AS (PARTITION BY symbol ORDER BY ts))
WHERE prev_close > 0 AND move > 0.2::DOUBLE
"""

FEATURE_REPLAY = f"""
WITH extended AS (
    SELECT m.symbol, ts, list_append(d.changes, m.close - d.close) AS changes, d.rsi AS rsi_before,
           m.close / nullif(d.close, 0) - 1 AS pct_change
    FROM (SELECT *, {utc_date("ts")} AS date FROM ({CURRENT_MINUTE_BARS})) m
    ASOF JOIN ({ALL_INDICATORS}) d ON m.symbol = d.symbol AND m.date > d.date
    WHERE d.bar_no >= 49)
SELECT symbol, ts, coalesce(strength, 0) AS rsi, coalesce(strength - rsi_before, 0) AS rsi_slope,
       coalesce(pct_change, 0) AS pct_change
FROM (SELECT *, {rsi_sql("changes")} AS strength FROM extended)
"""
