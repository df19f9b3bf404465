"""DuckDB SQL for the final results of the streaming jobs that have no batch counterpart."""

from marketflow.plans.news_sql import FIRST_ARRIVALS
from marketflow.plans.polls_sql import IS_JUMP, cache_verdict_sql, replay_polls_sql
from marketflow.plans.sentiment_sql import headline_classes_sql

_GUARD_VERDICT = f"""
CASE WHEN late THEN 'late' WHEN price IS NULL THEN 'failed' WHEN {IS_JUMP} THEN 'rejected' ELSE 'accepted' END
"""

GUARDED_ARRIVALS = f"SELECT seq, symbol, verdict, held.price AS held_price FROM ({replay_polls_sql(_GUARD_VERDICT, 'seq')})"

QUOTE_SNAPSHOTS = f"""
SELECT symbol, arg_max(held.price, seq) AS price, arg_max(held.ts, seq) AS accepted_at,
       count(*) FILTER (verdict = 'fresh') AS fresh, count(*) FILTER (verdict = 'cached') AS cached,
       count(*) FILTER (verdict = 'stale') AS stale, count(*) FILTER (verdict = 'unavailable') AS unavailable
FROM ({replay_polls_sql(cache_verdict_sql(60), "seq")}) GROUP BY symbol
"""

_MACRO_POLLS = "SELECT DISTINCT seq, '' AS symbol, ts, if(macro_rows >= 10, 1.0, NULL) AS price FROM quote_polls"

MACRO_RESPONSES = f"""
SELECT seq, verdict AS status, held.seq AS snapshot_seq FROM ({replay_polls_sql(cache_verdict_sql(600, "false"), "seq", _MACRO_POLLS)})
"""

SCORED_ARRIVALS = f"""
WITH added AS (SELECT *, url AS id FROM ({FIRST_ARRIVALS}) WHERE NOT already_stored)
SELECT url, feed_id, symbol, title, published_date, source, signed_score AS sentiment_score
FROM added JOIN ({headline_classes_sql("added")}) USING (id)
"""
