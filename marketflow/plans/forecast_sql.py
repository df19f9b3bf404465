"""DuckDB SQL for the results of :mod:`marketflow.plans.forecast` that do not require a fitted model."""

from marketflow.plans.quotes_sql import STITCHED_HISTORY
from marketflow.plans.training_sql import TRAINING_TABLE

SCALED_CLOSES = f"""
SELECT symbol, date, coalesce((close - least_close) / nullif(span, 0), 0) AS scaled,
       coalesce((close - own_least) / nullif(own_span, 0), 0) AS symbol_scaled, scaled * span + least_close AS restored
FROM (SELECT *, min(close) OVER () AS least_close, max(close) OVER () - least_close AS span,
             min(close) OVER own AS own_least, max(close) OVER own - own_least AS own_span
      FROM ({TRAINING_TABLE}) WINDOW own AS (PARTITION BY symbol))
"""

CLOSE_SEQUENCES = f"""
SELECT symbol, date,
       list(scaled) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS history,
       scaled AS target
FROM ({SCALED_CLOSES}) QUALIFY len(history) = 60
"""

LATEST_CLOSE_WINDOWS = f"""
WITH newest AS (
    SELECT * FROM ({STITCHED_HISTORY}) QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC) <= 60),
fitted AS (
    SELECT coalesce(min(close), 0) AS least_close, coalesce(nullif(max(close) - min(close), 0), 1) AS span
    FROM ({TRAINING_TABLE}))
SELECT symbol, min(date) AS first_date, max(date) AS last_date, list(close ORDER BY date) AS closes,
       list((close - (SELECT least_close FROM fitted)) / (SELECT span FROM fitted) ORDER BY date) AS scaled
FROM newest GROUP BY symbol HAVING count(close) = 60
"""
