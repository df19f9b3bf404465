"""DuckDB SQL for the exact result of :mod:`marketflow.plans.risk`."""

from marketflow.plans.quotes_sql import LIVE_INDICATORS

RETURN_VOLATILITY = f"""
SELECT symbol, count(pct_change) AS return_count, stddev_samp(pct_change) AS volatility
FROM ({LIVE_INDICATORS}) GROUP BY symbol
"""
