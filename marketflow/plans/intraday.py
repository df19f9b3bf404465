"""Batch views of the minute bars."""

from pyspark.sql import DataFrame, SparkSession

from marketflow.functions.dates import in_market_hours
from marketflow.operators import candles, intraday
from marketflow.sources.landing import Source, read_daily_bars, read_table
from marketflow.sources.store import Store


def current_minute_bars(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Deduplicate landed minute bars, keeping the latest version of each, and write them to ``current_minute_bars``."""
    store = Store(spark, source, output)
    deduplicated = candles.deduplicate_minutes(store.read("minute_bars"))
    return store.publish(
        "current_minute_bars",
        deduplicated.withColumn("in_market_hours", in_market_hours("ts")),
    )


def session_candles(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate minute bars into one candle per symbol and session."""
    return candles.session_candles(read_table(spark, source, "minute_bars"))


def candle_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each session candle against its official daily bar to validate the minute feed."""
    return intraday.reconcile_candles(
        session_candles(spark, source), read_daily_bars(spark, source)
    )


def minute_price_jumps(spark: SparkSession, source: Source) -> DataFrame:
    """Find minute bars that close more than 20% from the previous close, suggesting a bad tick or stock split."""
    return intraday.find_price_jumps(read_table(spark, source, "minute_bars"))


def intraday_feature_replay(spark: SparkSession, source: Source) -> DataFrame:
    """Reconstruct the point-in-time price features a live signal would have used at each minute."""
    return intraday.replay_features(
        read_table(spark, source, "minute_bars"), read_daily_bars(spark, source)
    )
