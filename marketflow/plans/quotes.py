"""Live price history and quotes per symbol, built from daily bars and the current session."""

from pyspark.sql import DataFrame, SparkSession

from marketflow.operators import quotes
from marketflow.operators.series import get_latest_rows
from marketflow.plans.macro import macro_snapshot
from marketflow.schemas import BAR_KEY, MODEL_FEATURES
from marketflow.sources.landing import Source, read_daily_bars, read_table
from marketflow.sources.store import Store


def stitched_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each symbol's last year of bars, plus the current session's candle until the official bar arrives."""
    return quotes.build_live_history(
        read_daily_bars(spark, source), read_table(spark, source, "minute_bars")
    )


def current_quotes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each symbol's current price, daily range and previous close, without rounding."""
    latest_quotes = get_latest_rows(quotes.with_quote(stitched_history(spark, source)))
    return latest_quotes.select(
        *BAR_KEY, "price", "price_source", *quotes.DAY_STATS, "prior_bar_close"
    )


def day_change_board(spark: SparkSession, source: Source) -> DataFrame:
    """Return each symbol's change from its previous close as numeric values and display text."""
    day_changes = quotes.with_day_change(current_quotes(spark, source))
    return day_changes.select(
        "symbol",
        "price",
        "prev_close",
        "change",
        "change_pct",
        "is_up",
        "price_text",
        "change_text",
    )


def live_features(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the ten unscaled model features for each symbol with enough history for a signal."""
    features = quotes.with_live_inputs(
        quotes.get_latest_state(stitched_history(spark, source)),
        macro_snapshot(spark, source),
    )
    return quotes.filter_sufficient_history(features).select(*BAR_KEY, *MODEL_FEATURES)


def chart_series(spark: SparkSession, source: Source) -> DataFrame:
    """Return each symbol's candlestick history with its 50-bar moving average."""
    return quotes.build_chart_data(stitched_history(spark, source))


def export_price_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish each symbol's live history to ``price_history_json`` with explicit nulls, then read it back."""
    store = Store(spark, source, output)
    return store.publish(
        "price_history_json",
        quotes.to_history_records(stitched_history(spark, store.source)),
        "json",
    )
