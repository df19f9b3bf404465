"""DuckDB SQL for the results of :mod:`marketflow.plans.training` and :mod:`marketflow.plans.nightly`."""

from marketflow.plans.indicators_sql import ALL_INDICATORS, with_indicators
from marketflow.plans.macro_sql import with_macro
from marketflow.plans.news_sql import LOADED_ARTICLES
from marketflow.plans.prices_sql import LOADED_BARS, UPSERT_CHANGES
from marketflow.plans.sentiment_sql import daily_sentiment_sql, scored_articles_sql
from marketflow.plans.storage_sql import CLEAN_BARS


def _training_table_sql(bars_query: str, articles: str) -> str:
    return f"""
    SELECT * FROM (
        SELECT date, symbol, open, high, low, close, volume, rsi, sma_50, pct_change, rsi_slope, nifty_pct, nifty_rsi,
               nifty_trend, usd_change, oil_change, sp500_change, coalesce(daily_sentiment, 0) AS daily_sentiment
        FROM ({with_macro(with_indicators(bars_query))}) LEFT JOIN ({daily_sentiment_sql(articles)}) USING (symbol, date))
    WHERE COLUMNS(*) IS NOT NULL
    """


TRAINING_TABLE = _training_table_sql(CLEAN_BARS, "news_articles")

TRAINING_TABLE_AFTER_LOADS = _training_table_sql(
    LOADED_BARS, f"({scored_articles_sql(f'({LOADED_ARTICLES})')})"
)

AFFECTED_TRAINING_ROWS = f"""
SELECT t.*, changed_from
FROM ({_training_table_sql(LOADED_BARS, "news_articles")}) t
JOIN (SELECT symbol, min(date) AS changed_from FROM ({UPSERT_CHANGES}) WHERE action <> 'unchanged' GROUP BY symbol)
USING (symbol)
WHERE date >= changed_from
"""

ROW_ATTRITION = f"""
SELECT symbol, count(*) AS bars, count(*) FILTER (fate = 1) AS warm_up, count(*) FILTER (fate = 2) AS missing_values,
       count(*) FILTER (fate = 3) AS missing_indicators, count(*) FILTER (fate = 4) AS missing_macro,
       count(*) FILTER (fate = 5) AS kept
FROM (SELECT symbol, CASE WHEN bar_no < 50 THEN 1 WHEN open + high + low + close + volume IS NULL THEN 2
                          WHEN rsi + sma_50 + pct_change + rsi_slope IS NULL THEN 3
                          WHEN macro_date IS NULL THEN 4 ELSE 5 END AS fate
      FROM ({with_macro(ALL_INDICATORS)}))
GROUP BY symbol
"""
