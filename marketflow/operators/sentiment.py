"""Headline sentiment scores: the scoring backlog, external labels and daily means."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from marketflow.functions.dates import to_local_date
from marketflow.functions.numbers import finite
from marketflow.functions.signals import is_pending, signed_sentiment
from marketflow.operators.lookups import join_calendar
from marketflow.schemas import BAR_KEY


def aggregate_daily_sentiment(articles: DataFrame) -> DataFrame:
    """Average the finite scores, including zeros, per symbol and UTC date. Supports streaming."""
    score = finite("sentiment_score")
    return (
        articles.filter(col("symbol").isNotNull() & col("published_date").isNotNull())
        .groupBy("symbol", to_local_date("published_date").alias("date"))
        .agg(
            count("*").alias("articles"),
            count(score).alias("scores"),
            avg(score).alias("daily_sentiment"),
        )
    )


def find_days_without_bars(daily_sentiment: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the daily sentiment rows that have no matching bar, each with a ``reason``."""
    symbols = bars.select("symbol").distinct().withColumn("_has_bars", lit(True))
    sessions = bars.select("date").distinct().withColumn("_was_session", lit(True))
    reason = (
        when(col("_has_bars").isNull(), "unknown_symbol")
        .when(col("_was_session").isNull(), "market_closed")
        .otherwise("no_bar")
    )
    unmatched_df = daily_sentiment.join(bars, BAR_KEY, "left_anti").join(
        symbols, "symbol", "left"
    )
    return join_calendar(unmatched_df, sessions).select(
        *daily_sentiment.columns, reason.alias("reason")
    )


def summarize_scoring_backlog(articles: DataFrame) -> DataFrame:
    """Summarize each symbol's headlines that are pending for the next scoring run."""
    return articles.groupBy("symbol").agg(
        count("*").alias("articles"),
        count_if(finite("sentiment_score").isNull()).alias("missing_scores"),
        count_if(col("sentiment_score") == 0).alias("zero_scores"),
        count_if(is_pending()).alias("pending"),
        F.min(when(is_pending(), col("published_date"))).alias("oldest_pending"),
    )


def get_latest_labels(labels: DataFrame) -> DataFrame:
    """Return the latest ``label`` and ``score`` for each URL."""
    latest_label = max_by(struct("label", "score"), "label_id").alias("last")
    return (
        labels.filter(col("url").isNotNull())
        .groupBy("url")
        .agg(latest_label)
        .select("url", "last.*")
    )


def apply_label_scores(articles: DataFrame, labels: DataFrame) -> DataFrame:
    """Overwrite stored scores using each URL's latest label with a finite score; ``updated`` flags those rows."""
    latest_labels = get_latest_labels(labels.filter(finite("score").isNotNull()))
    signed_scores = latest_labels.select(
        "url", signed_sentiment("label", "score").alias("_verdict")
    )
    merged_df = articles.join(signed_scores, "url", "left").withColumn(
        "sentiment_score", coalesce("_verdict", finite("sentiment_score"))
    )
    return merged_df.select(
        *articles.columns, col("_verdict").isNotNull().alias("updated")
    )
