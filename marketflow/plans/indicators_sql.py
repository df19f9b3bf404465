"""DuckDB SQL for the results of :mod:`marketflow.plans.indicators`."""

from marketflow.plans.storage_sql import CLEAN_BARS


def rsi_sql(changes: str) -> str:
    """Build SQL that computes RSI directly from exponentially weighted sums over a list of price changes."""
    weighted_changes = (
        f"list_transform({changes}, lambda d, i: d * pow(13 / 14, len({changes}) - i))"
    )
    total_gain = (
        f"list_sum(list_transform({weighted_changes}, lambda d: greatest(d, 0)))"
    )
    total_abs_change = f"list_sum(list_transform({weighted_changes}, lambda d: abs(d)))"
    return f"CASE WHEN list_count({changes}) >= 14 THEN 100 * {total_gain} / nullif({total_abs_change}, 0) END"


def with_indicators(query: str, key: str = "symbol") -> str:
    """Build SQL that adds all indicators to ``query``, which must select the series ``key``, ``date`` and ``close``."""
    window_spec = f"PARTITION BY {key} ORDER BY date"
    return f"""
    WITH filled AS (
        SELECT *, row_number() OVER w AS bar_no, count(*) OVER (PARTITION BY {key}) AS bars,
               last_value(close IGNORE NULLS) OVER w AS filled_close, close - lag(close) OVER w AS change,
               close / nullif(lag(close) OVER w, 0) - 1 AS live_pct_change,
               CASE WHEN count(close) OVER recent = 50 THEN avg(close) OVER recent END AS sma_50
        FROM ({query}) WINDOW w AS ({window_spec}), recent AS ({window_spec} ROWS 49 PRECEDING)),
    strength AS (
        SELECT *, {rsi_sql("changes")} AS rsi FROM (SELECT *, list(change) OVER ({window_spec}) AS changes FROM filled))
    SELECT *, rsi - lag(rsi) OVER w AS rsi_slope, filled_close / nullif(lag(filled_close) OVER w, 0) - 1 AS pct_change,
           CASE WHEN close - sma_50 > 1e-9 THEN 1 ELSE 0 END AS trend
    FROM strength WINDOW w AS ({window_spec})
    """


ALL_INDICATORS = with_indicators(CLEAN_BARS)

DAILY_RETURNS = f"SELECT symbol, date, filled_close, pct_change, live_pct_change FROM ({ALL_INDICATORS})"

MOVING_AVERAGE_TREND = f"SELECT symbol, date, sma_50, trend FROM ({ALL_INDICATORS})"

RELATIVE_STRENGTH = f"SELECT symbol, date, rsi, rsi_slope FROM ({ALL_INDICATORS})"

LATEST_INDICATORS = f"""
SELECT symbol, date, bars, close, rsi, rsi_slope, sma_50, trend, pct_change FROM ({ALL_INDICATORS}) WHERE bar_no = bars
"""

COMPOUND_RETURNS = f"""
SELECT symbol, date, pct_change,
       100 * product(1 + coalesce(pct_change, 0)) OVER (PARTITION BY symbol ORDER BY date) AS growth
FROM ({ALL_INDICATORS})
"""


def _recursive_rsi_sql(seed_periods: int) -> str:
    avg_gain, avg_loss = (
        f"list_reduce([list_avg({column}[:{seed_periods}])] || {column}[{seed_periods + 1}:],"
        " lambda average, value: (13 * average + value) / 14)"
        for column in ("gains", "losses")
    )
    return f"CASE WHEN len(gains) >= 14 THEN 100 * {avg_gain} / nullif({avg_gain} + {avg_loss}, 0) END"


RSI_WARMUP_VARIANTS = f"""
WITH changes AS (
    SELECT symbol, date, close - lag(close) OVER (PARTITION BY symbol ORDER BY date) AS change
    FROM stock_prices WHERE isfinite(close)),
sides AS (
    SELECT symbol, date, (list(greatest(change, 0)) OVER w)[2:] AS gains,
           (list(greatest(-change, 0)) OVER w)[2:] AS losses
    FROM changes WINDOW w AS (PARTITION BY symbol ORDER BY date))
SELECT symbol, date, {_recursive_rsi_sql(1)} AS rsi_first, {_recursive_rsi_sql(14)} AS rsi_wilder FROM sides
"""
