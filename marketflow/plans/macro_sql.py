"""DuckDB SQL for the results of :mod:`marketflow.plans.macro`."""

from marketflow.plans.indicators_sql import with_indicators
from marketflow.plans.storage_sql import finite_or_null

TRACKED_CODES = "['^NSEI', 'INR=X', 'CL=F', '^GSPC']"

_TRACKED_CLOSES = f"SELECT series, date, {finite_or_null('close')} AS close FROM macro_closes WHERE series IN {TRACKED_CODES}"

WIDE_CLOSES = f"""
SELECT date, max(close) FILTER (series = 'CL=F') AS crude_oil, max(close) FILTER (series = 'INR=X') AS usd_inr,
       max(close) FILTER (series = '^GSPC') AS sp500, max(close) FILTER (series = '^NSEI') AS nifty50
FROM ({_TRACKED_CLOSES}) GROUP BY date
"""

_SHARED_CALENDAR = f"""
SELECT * FROM (SELECT DISTINCT unnest({TRACKED_CODES}) AS series, date FROM ({_TRACKED_CLOSES}))
LEFT JOIN ({_TRACKED_CLOSES}) USING (series, date)
"""

DAILY_FEATURES = f"""
SELECT date, coalesce(max(pct_change) FILTER (series = '^NSEI'), 0) AS nifty_pct,
       coalesce(max(rsi) FILTER (series = '^NSEI'), 0) AS nifty_rsi,
       max(trend) FILTER (series = '^NSEI') AS nifty_trend,
       coalesce(max(pct_change) FILTER (series = 'INR=X'), 0) AS usd_change,
       coalesce(max(pct_change) FILTER (series = 'CL=F'), 0) AS oil_change,
       coalesce(max(pct_change) FILTER (series = '^GSPC'), 0) AS sp500_change
FROM ({with_indicators(_SHARED_CALENDAR, "series")}) GROUP BY date
"""


def _own_calendar_indicators_sql(predicate: str) -> str:
    return f"""
    SELECT series, date, CASE WHEN bar_no > 14 THEN pct_change ELSE 0 END AS pct_change,
           CASE WHEN bar_no > 14 THEN rsi ELSE 50 END AS rsi, trend
    FROM ({with_indicators(f"SELECT * FROM macro_closes WHERE isfinite(close) AND {predicate}", "series")})
    """


OWN_CALENDAR_INDICATORS = _own_calendar_indicators_sql("true")


def _latest_indicator_sql(series_code: str, indicator: str, default: int) -> str:
    series_filter = f"FILTER (series = '{series_code}')"
    return f"CASE WHEN count(*) {series_filter} > 0 THEN arg_max_null({indicator}, date) {series_filter} ELSE {default} END"


SNAPSHOT = f"""
SELECT {_latest_indicator_sql("^NSEI", "pct_change", 0)} AS nifty_pct, {_latest_indicator_sql("^NSEI", "rsi", 50)} AS nifty_rsi,
       {_latest_indicator_sql("^NSEI", "trend", 0)} AS nifty_trend, {_latest_indicator_sql("INR=X", "pct_change", 0)} AS usd_change,
       {_latest_indicator_sql("CL=F", "pct_change", 0)} AS oil_change, {_latest_indicator_sql("^GSPC", "pct_change", 0)} AS sp500_change
FROM ({_own_calendar_indicators_sql(f"date > (SELECT max(date) - INTERVAL 6 MONTH FROM ({_TRACKED_CLOSES}))")})
"""


def with_macro(bars_query: str) -> str:
    """Build SQL that adds ``macro_date`` and the six macro features to ``bars_query``."""
    return f"""
    WITH features AS (SELECT * RENAME (date AS macro_date) FROM ({DAILY_FEATURES}))
    SELECT * FROM (SELECT b.*, max(macro_date) OVER (PARTITION BY symbol ORDER BY date) AS macro_date
                   FROM ({bars_query}) b LEFT JOIN features ON date = macro_date)
    LEFT JOIN features USING (macro_date)
    """


BARS_WITH_MACRO = with_macro("SELECT symbol, date FROM stock_prices")
