"""DuckDB SQL for the results of :mod:`marketflow.plans.prices`."""

from marketflow.plans.storage_sql import CLEAN_BARS, FINITE_PRICES, finite_or_null

FLAT_QUOTES = f"""
SELECT frame_id, slot::INT AS slot, date, ticker, {FINITE_PRICES}, {finite_or_null("volume")} AS volume
FROM (SELECT frame_id, slot, date, quote.*
      FROM (SELECT frame_id, date, unnest(quotes) AS quote, generate_subscripts(quotes, 1) AS slot
            FROM (SELECT DISTINCT ON (frame_id) * FROM quote_frames))
      WHERE quote IS NOT NULL)
"""

_QUOTES_WITH_STATUS = f"""
SELECT frame_id, slot, replace(ticker, '.NS', '') AS symbol, date, open, high, low, close,
       CASE WHEN abs(q.volume) < pow(2, 63) THEN trunc(q.volume)::BIGINT END AS volume,
       CASE WHEN w.symbol IS NULL THEN 'not_listed'
            WHEN length(w.symbol) > 20 THEN 'long_symbol'
            WHEN date IS NULL THEN 'no_date'
            WHEN q.volume IS NULL OR abs(q.volume) >= pow(2, 63) THEN 'bad_volume'
            ELSE 'ok' END AS status,
       ticker
FROM ({FLAT_QUOTES}) q LEFT JOIN watchlist w ON q.ticker = w.symbol || '.NS'
"""

VALIDATED_QUOTES = f"SELECT * EXCLUDE (ticker) FROM ({_QUOTES_WITH_STATUS})"

_DEDUPLICATED_QUOTES = f"""
SELECT *, count(*) OVER (PARTITION BY symbol, date) AS versions
FROM ({_QUOTES_WITH_STATUS}) WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY frame_id DESC, slot DESC) = 1
"""

UPSERT_CHANGES = f"""
SELECT n.symbol, n.date,
       CASE WHEN o.symbol IS NULL THEN 'insert'
            WHEN [n.open, n.high, n.low, n.close] IS NOT DISTINCT FROM [o.open, o.high, o.low, o.close]
                 AND n.volume = o.volume THEN 'unchanged'
            ELSE 'update' END AS action,
       frame_id, versions, o.close AS old_close, n.close AS new_close, o.volume AS old_volume, n.volume AS new_volume
FROM ({_DEDUPLICATED_QUOTES}) n LEFT JOIN ({CLEAN_BARS}) o ON n.symbol = o.symbol AND n.date = o.date
"""

LOADED_BARS = f"""
WITH winners AS (SELECT symbol, date, open, high, low, close, volume FROM ({_DEDUPLICATED_QUOTES}))
SELECT * FROM winners UNION ALL SELECT * FROM ({CLEAN_BARS}) ANTI JOIN winners USING (symbol, date)
"""

LOAD_REPORT = f"""
SELECT w.symbol, count(q.status) AS found, count(*) FILTER (status <> 'ok') AS rejected,
       count(DISTINCT q.date) FILTER (status = 'ok') AS saved,
       count(DISTINCT q.date) FILTER (status = 'ok' AND s.symbol IS NULL) AS inserted,
       max(q.date) FILTER (status = 'ok') AS last_date
FROM watchlist w
LEFT JOIN ({_QUOTES_WITH_STATUS}) q ON q.ticker = w.symbol || '.NS'
LEFT JOIN stock_prices s ON s.symbol = q.symbol AND s.date = q.date
GROUP BY w.symbol
"""
