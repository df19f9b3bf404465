"""Aggregate minute bars and their revisions into session candles.

Heavily traded symbols receive many revisions of the same minute. Every minute-bar operator first calls
:func:`deduplicate_minutes`, which partially aggregates before the shuffle and leaves at most 1,440 rows per symbol-day.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    max_by,
    min_by,
    try_sum,
    zeroifnull,
)

from marketflow.functions.dates import to_local_date
from marketflow.operators.prices import clean_prices
from marketflow.schemas import BAR_VALUE_COLUMNS


def deduplicate_minutes(minute_bars: DataFrame) -> DataFrame:
    """Return the latest bar per symbol and minute, including its nulls, and the number of ``versions`` received."""
    # One max_by per column keeps this a hash aggregate; a struct would force a sort.
    latest_values = [max_by(name, "seq").alias(name) for name in BAR_VALUE_COLUMNS]
    versions = count_distinct("seq").alias("versions")
    return clean_prices(
        minute_bars.groupBy("symbol", "ts").agg(
            F.max("seq").alias("seq"), *latest_values, versions
        )
    )


def session_candles(minute_bars: DataFrame) -> DataFrame:
    """Aggregate the latest version of each minute bar into one candle per symbol and UTC date."""
    return (
        deduplicate_minutes(minute_bars)
        .groupBy("symbol", to_local_date("ts").alias("date"))
        .agg(
            min_by("open", "ts").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", "ts").alias("close"),
            try_sum(zeroifnull("volume")).alias("volume"),
            count("*").alias("bars"),
            F.max("ts").alias("last_ts"),
        )
    )
