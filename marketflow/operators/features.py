"""Build the training table from bars, technical indicators, macro features and daily sentiment."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from marketflow.operators import macro
from marketflow.operators.rsi import with_rsi
from marketflow.operators.sentiment import aggregate_daily_sentiment
from marketflow.operators.series import (
    SMA_BARS,
    asof_join,
    with_moving_average,
    with_position,
    with_returns,
)
from marketflow.schemas import (
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    MACRO_FEATURES,
    TRAINING_TABLE,
)

INDICATORS = ["rsi", "sma_50", "pct_change", "rsi_slope"]


def _any_null(columns: Sequence[str]) -> Column:
    return reduce(or_, (col(name).isNull() for name in columns))


def with_indicators(bars: DataFrame) -> DataFrame:
    """Add the bar number and all technical indicators, computed from the symbol's full history up to each bar."""
    return with_rsi(with_moving_average(with_returns(with_position(bars))))


def with_sentiment(
    bars: DataFrame, daily_sentiment: DataFrame, in_symbol_order: bool = False
) -> DataFrame:
    """Add ``daily_sentiment`` for each bar's date, defaulting to 0. News on days without a bar is not forward-filled."""
    news = daily_sentiment.select(*BAR_KEY, "daily_sentiment")
    joined = asof_join(
        bars, news, "_news", in_symbol_order=in_symbol_order, row_count=bars.count()
    )
    same_day_sentiment = when(
        col("_news.date") == col("date"), col("_news.daily_sentiment")
    )
    return joined.select(
        *bars.columns, coalesce(same_day_sentiment, lit(0.0)).alias("daily_sentiment")
    )


def training_table(
    bars: DataFrame, closes: DataFrame, articles: DataFrame, ordered: bool = False
) -> DataFrame:
    """Build the training table, dropping bars with any missing feature.

    ``ordered`` sorts the table globally by symbol, then date. The bars are shuffled only once either way.
    """
    features = with_sentiment(
        bars, aggregate_daily_sentiment(articles), in_symbol_order=ordered
    )
    features = with_indicators(macro.with_macro(features, macro.daily_features(closes)))
    complete_rows = features.select(TRAINING_TABLE.names).dropna()
    return complete_rows.sortWithinPartitions(*BAR_KEY) if ordered else complete_rows


def attrition_report(bars: DataFrame, closes: DataFrame) -> DataFrame:
    """Count the bars kept for training and those dropped, per symbol. Each drop counts under its first matching reason."""
    conditions = {
        "warm_up": col("bar_no") < SMA_BARS,
        "missing_values": _any_null(BAR_VALUE_COLUMNS),
        "missing_indicators": _any_null(INDICATORS),
        "missing_macro": _any_null(MACRO_FEATURES),
        "kept": lit(True),
    }
    outcome = coalesce(
        *[when(condition, name) for name, condition in conditions.items()]
    )
    classified = with_indicators(
        macro.with_macro(bars, macro.daily_features(closes))
    ).withColumn("fate", outcome)
    counts = [count_if(col("fate") == name).alias(name) for name in conditions]
    return classified.groupBy("symbol").agg(count("*").alias("bars"), *counts)


def recompute_affected_rows(
    bars: DataFrame, closes: DataFrame, articles: DataFrame, change_dates: DataFrame
) -> DataFrame:
    """Recompute the training rows from each symbol's ``changed_from`` onwards, skipping unchanged symbols.

    Earlier bars only warm up the indicators, so their values other than the close are nulled to reduce shuffle size.
    """
    is_affected = col("date") >= col("changed_from")
    masked_columns = {
        name: when(is_affected, col(name))
        for name in BAR_VALUE_COLUMNS
        if name != "close"
    }
    recomputed = training_table(
        bars.join(change_dates, "symbol")
        .withColumns(masked_columns)
        .drop("changed_from"),
        closes,
        articles,
    )
    return (
        recomputed.join(change_dates, "symbol")
        .filter(is_affected)
        .select(*TRAINING_TABLE.names, "changed_from")
    )


def replace_affected_rows(
    existing: DataFrame, recomputed: DataFrame, change_dates: DataFrame
) -> DataFrame:
    """Replace the ``existing`` rows from each symbol's ``changed_from`` onwards with the ``recomputed`` rows."""
    is_unchanged = coalesce(col("date") < col("changed_from"), lit(True))
    return (
        existing.join(change_dates, "symbol", "left")
        .filter(is_unchanged)
        .unionByName(recomputed)
        .select(existing.columns)
    )
