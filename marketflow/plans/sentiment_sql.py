"""DuckDB SQL for the results of :mod:`marketflow.plans.sentiment`."""

from marketflow.plans.storage_sql import finite_or_null, utc_date

_IS_PENDING = f"coalesce({finite_or_null('sentiment_score')}, 0) = 0"
_SIGNED_SCORE = (
    "CASE label WHEN 'positive' THEN score WHEN 'negative' THEN -score ELSE 0 END"
)


def headline_classes_sql(articles: str) -> str:
    """Build SQL that classifies each headline in ``articles`` with the token-weight model."""
    return f"""
    WITH words AS (SELECT id, lower(unnest(regexp_extract_all(title, '[A-Za-z]+'))) AS token FROM {articles}),
    totals AS (
        SELECT id, coalesce(sum(w_positive), 0) AS up, coalesce(sum(w_negative), 0) AS down,
               coalesce(sum(w_neutral), 0) AS flat, greatest(up, down, flat) AS top
        FROM {articles} LEFT JOIN words USING (id) LEFT JOIN scorer_weights USING (token) GROUP BY id)
    SELECT id, CASE top WHEN flat THEN 'neutral' WHEN up THEN 'positive' ELSE 'negative' END AS label,
           1 / (exp((up - top) / 100) + exp((down - top) / 100) + exp((flat - top) / 100)) AS score,
           {_SIGNED_SCORE} AS signed_score
    FROM totals
    """


def scored_articles_sql(articles: str) -> str:
    """Build SQL that scores the pending rows in ``articles`` and leaves other scores unchanged."""
    return f"""
    SELECT id, symbol, published_date, url,
           CASE WHEN rescored THEN signed_score ELSE sentiment_score END AS sentiment_score, rescored
    FROM (SELECT *, {_IS_PENDING} AS rescored FROM {articles}) JOIN ({headline_classes_sql(articles)}) USING (id)
    """


def daily_sentiment_sql(articles: str) -> str:
    """Build SQL for the mean sentiment score of ``articles`` per symbol and UTC date."""
    return f"""
    SELECT symbol, {utc_date("published_date")} AS date, count(*) AS articles,
           count({finite_or_null("sentiment_score")}) AS scores, avg({finite_or_null("sentiment_score")}) AS daily_sentiment
    FROM {articles} WHERE symbol IS NOT NULL AND published_date IS NOT NULL GROUP BY ALL
    """


HEADLINE_CLASSES = headline_classes_sql("news_articles")

SCORED_ARTICLES = f"SELECT id, url, sentiment_score, rescored FROM ({scored_articles_sql('news_articles')})"

DAILY_SENTIMENT = daily_sentiment_sql("news_articles")

SCORING_BACKLOG = f"""
SELECT symbol, count(*) AS articles, count(*) - count({finite_or_null("sentiment_score")}) AS missing_scores,
       count(*) FILTER (sentiment_score = 0) AS zero_scores, missing_scores + zero_scores AS pending,
       min(published_date) FILTER ({_IS_PENDING}) AS oldest_pending
FROM news_articles GROUP BY symbol
"""

EXTERNAL_SCORES = f"""
WITH verdicts AS (
    SELECT url, {_SIGNED_SCORE} AS verdict FROM headline_labels WHERE isfinite(score)
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY label_id DESC) = 1)
SELECT id, url, coalesce(verdict, {finite_or_null("sentiment_score")}) AS sentiment_score, verdict IS NOT NULL AS updated
FROM news_articles LEFT JOIN verdicts USING (url)
"""

SENTIMENT_WITHOUT_BARS = f"""
SELECT symbol, date, articles, daily_sentiment,
       CASE WHEN symbol NOT IN (SELECT symbol FROM stock_prices) THEN 'unknown_symbol'
            WHEN date NOT IN (SELECT date FROM stock_prices) THEN 'market_closed' ELSE 'no_bar' END AS reason
FROM ({DAILY_SENTIMENT}) ANTI JOIN stock_prices USING (symbol, date)
"""
