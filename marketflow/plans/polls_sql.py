"""DuckDB SQL for the results of :mod:`marketflow.plans.polls`. The price guards are implemented as recursive CTEs."""

from marketflow.plans.intraday_sql import EXCHANGE_TIME, IN_MARKET_HOURS
from marketflow.plans.storage_sql import finite_or_null

MARKET_HOURS_FLAGS = f"""
SELECT DISTINCT seq, {EXCHANGE_TIME}::DATE AS local_date, strftime({EXCHANGE_TIME}, '%H:%M:%S') AS local_time,
       {IN_MARKET_HOURS} AS is_open
FROM quote_polls
"""

PRICE_POLLS = f"SELECT DISTINCT seq, symbol, ts, {finite_or_null('price')} AS price FROM quote_polls"
IS_JUMP = "coalesce(held.price > 0 AND abs(price - held.price) / held.price > 0.2::DOUBLE, false)"


def replay_polls_sql(
    verdict_expr: str, order_by: str = "ts, seq", polls_query: str = PRICE_POLLS
) -> str:
    """Build SQL that replays each symbol's polls in order.

    ``verdict_expr`` may reference the poll's columns, ``held``, ``streak`` and ``late``.
    """
    return f"""
    WITH RECURSIVE numbered AS MATERIALIZED (
        SELECT *, row_number() OVER w AS n, ts < max(ts) OVER w AS late
        FROM ({polls_query}) WINDOW w AS (PARTITION BY symbol ORDER BY {order_by})),
    steps AS (
        SELECT DISTINCT symbol, 0::BIGINT AS n, NULL::BIGINT AS seq, '' AS verdict,
               NULL::STRUCT(seq BIGINT, ts TIMESTAMPTZ, price DOUBLE) AS held, 0 AS streak
        FROM numbered
        UNION ALL
        SELECT symbol, n, seq, verdict, CASE WHEN taken THEN struct_pack(seq, ts, price) ELSE held END,
               CASE WHEN taken THEN 0 ELSE streak + (verdict = 'rejected')::INT END
        FROM (SELECT *, {verdict_expr} AS verdict, verdict IN ('accepted', 'reset', 'fresh') AS taken
              FROM (SELECT p.*, held, streak FROM steps s JOIN numbered p ON p.symbol = s.symbol AND p.n = s.n + 1)))
    SELECT * FROM steps WHERE n > 0
    """


def cache_verdict_sql(ttl_seconds: int, reject_predicate: str = IS_JUMP) -> str:
    """Build SQL for a poll's cache status under the given TTL."""
    return f"""
    CASE WHEN epoch_us(ts) - epoch_us(held.ts) < {ttl_seconds} * 1000000::BIGINT THEN 'cached'
         WHEN price IS NOT NULL AND NOT {reject_predicate} THEN 'fresh'
         WHEN held IS NOT NULL THEN 'stale' ELSE 'unavailable' END
    """


GUARDED_PRICES = f"""
SELECT seq, symbol, verdict, held.price AS held_price
FROM ({replay_polls_sql(f"CASE WHEN price IS NULL THEN 'failed' WHEN {IS_JUMP} THEN 'rejected' ELSE 'accepted' END")})
"""

_RESET_GUARD_VERDICT = f"""
CASE WHEN price IS NULL THEN 'failed' WHEN NOT {IS_JUMP} THEN 'accepted'
     WHEN streak = 3 THEN 'reset' ELSE 'rejected' END
"""

GUARDED_PRICES_WITH_RESET = f"SELECT seq, symbol, verdict, held.price AS held_price, streak FROM ({replay_polls_sql(_RESET_GUARD_VERDICT)})"

SERVED_PRICES = f"""
SELECT seq, symbol, verdict AS status, held.price AS served_price, held.ts AS accepted_at
FROM ({replay_polls_sql(cache_verdict_sql(60))})
"""
