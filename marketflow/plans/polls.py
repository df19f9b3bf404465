"""Replay the live request log through the price guard and the quote cache."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketflow.functions.dates import (
    EXCHANGE_OFFSET,
    format_local_time,
    to_local_date,
    in_market_hours,
)
from marketflow.operators import holds
from marketflow.operators.hold_tasks import HoldRule
from marketflow.sources.landing import Source, read_table


def _read_quote_polls(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "quote_polls")


def _replay_polls(spark: SparkSession, source: Source, rule: HoldRule) -> DataFrame:
    return holds.hold_last_accepted(
        holds.to_price_polls(_read_quote_polls(spark, source)).distinct(), rule
    )


def market_hours_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Return each request's exchange-local date and time, and whether it falls within trading hours."""
    requests = _read_quote_polls(spark, source).select("seq", "ts").distinct()
    return requests.select(
        "seq",
        to_local_date("ts", EXCHANGE_OFFSET).alias("local_date"),
        format_local_time("ts").alias("local_time"),
        in_market_hours("ts").alias("is_open"),
    )


def guard_polled_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Validate polled prices, rejecting any that deviate by more than 20% from the last accepted price."""
    return holds.select_guard_verdicts(_replay_polls(spark, source, holds.PRICE_GUARD))


def guard_with_reset(
    spark: SparkSession, source: Source, *, reset_after: int = 3
) -> DataFrame:
    """Apply the price guard, resetting it after ``reset_after`` consecutive rejections.

    The reset prevents a stock split from leaving a symbol's price permanently stale.
    """
    return holds.select_guard_verdicts(
        _replay_polls(
            spark, source, replace(holds.PRICE_GUARD, reset_after=reset_after)
        ),
        "streak",
    )


def replay_quote_cache(spark: SparkSession, source: Source) -> DataFrame:
    """Return the price served to each request, applying the 60-second cache, price guard and stale-data fallback."""
    return _replay_polls(spark, source, holds.QUOTE_CACHE).select(
        "seq",
        "symbol",
        holds.cache_status().alias("status"),
        col("held_value").alias("served_price"),
        col("held_ts").alias("accepted_at"),
    )
