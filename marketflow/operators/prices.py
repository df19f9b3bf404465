"""Normalize, validate and deduplicate vendor downloads into daily bars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    struct,
    when,
)

from marketflow.functions.numbers import finite, truncate_volume
from marketflow.functions.text import to_symbol, to_ticker
from marketflow.operators.lookups import join_calendar, join_lookup
from marketflow.schemas import (
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    MAX_SYMBOL_LENGTH,
    PRICE_COLUMNS,
)


def clean_prices(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices with null. Spark orders NaN above all numbers, which would distort comparisons."""
    return df.withColumns({name: finite(name) for name in PRICE_COLUMNS})


def has_non_finite_price() -> Column:
    """Return a predicate matching the rows that :func:`clean_prices` would change."""
    return array_contains(
        array(*[isnotnull(name) & isnull(finite(name)) for name in PRICE_COLUMNS]), True
    )


def explode_quotes(frames: DataFrame) -> DataFrame:
    """Explode frames into one row per raw vendor quote; ``slot`` is its 1-based position in the download."""
    quotes = frames.select(
        "frame_id", "date", posexplode("quotes").alias("index", "quote")
    )
    slot = (col("index") + 1).alias("slot")
    return quotes.filter(col("quote").isNotNull()).select(
        "frame_id", slot, "date", "quote.*"
    )


def unpivot_quotes(download: DataFrame, frame_id: int) -> DataFrame:
    """Unpivot a wide download, with ``Date`` and columns like ``ABC.NS_Open``, to the :func:`explode_quotes` schema."""
    tickers = [
        name.removesuffix("_Close")
        for name in download.columns
        if name.endswith("_Close")
    ]

    def build_quote_struct(ticker: str) -> Column:
        fields = [
            col(f"`{ticker}_{name.title()}`").try_cast("double").alias(name)
            for name in BAR_VALUE_COLUMNS
        ]
        return struct(lit(ticker).alias("ticker"), *fields)

    quotes = array(*map(build_quote_struct, tickers))
    frames = download.select(
        lit(frame_id).cast("long"), col("Date").try_cast("date"), quotes
    )
    return explode_quotes(frames.toDF("frame_id", "date", "quotes"))


def validate_quotes(quotes: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Convert quotes to the storage schema and add a ``status``: ``ok`` or the rejection reason.

    The vendor's values are preserved in ``raw``, and ``listed_as`` is the watchlist symbol matching the ticker. A quote
    is never rejected for missing prices alone.
    """
    ticker_lookup = watchlist.select(
        to_ticker("symbol").alias("ticker"), col("symbol").alias("listed_as")
    )
    status = (
        when(col("listed_as").isNull(), "not_listed")
        .when(length("listed_as") > MAX_SYMBOL_LENGTH, "long_symbol")
        .when(col("date").isNull(), "no_date")
        .when(truncate_volume("volume").isNull(), "bad_volume")
        .otherwise("ok")
    )
    validated_quotes = join_lookup(
        quotes, ticker_lookup, "ticker", "left", salt_by="frame_id"
    ).withColumns(
        {
            "symbol": to_symbol("ticker"),
            "volume": truncate_volume("volume"),
            "status": status,
            "raw": struct(*BAR_VALUE_COLUMNS),
        }
    )
    return clean_prices(validated_quotes)


def get_valid_quotes(validated_quotes: DataFrame) -> DataFrame:
    """Return the quotes that passed validation, with their ``frame_id`` and ``slot``."""
    return validated_quotes.filter(col("status") == "ok").select(
        "frame_id", "slot", *BAR_KEY, *BAR_VALUE_COLUMNS
    )


def get_rejected_quotes(validated_quotes: DataFrame) -> DataFrame:
    """Return the quotes that failed validation, with their raw values and rejection ``reason``."""
    rejected_quotes = validated_quotes.filter(col("status") != "ok")
    return rejected_quotes.select(
        "frame_id", "slot", "date", "ticker", "raw.*", col("status").alias("reason")
    )


def get_latest_quotes(valid_quotes: DataFrame) -> DataFrame:
    """Deduplicate to the last quote received per symbol and date, and count the ``versions``. Supports streaming."""
    latest_quote = F.max(struct("frame_id", "slot", *BAR_VALUE_COLUMNS)).alias("last")
    return (
        valid_quotes.groupBy(*BAR_KEY)
        .agg(latest_quote, count("*").alias("versions"))
        .select(*BAR_KEY, "last.*", "versions")
    )


def filter_to_quote_dates(stored_bars: DataFrame, quotes: DataFrame) -> DataFrame:
    """Filter stored bars to the dates in ``quotes``, so that a load does not shuffle unaffected history."""
    return join_calendar(stored_bars, quotes.select("date").distinct(), how="left_semi")


def compare_with_stored(incoming_bars: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """Add the stored bar as the struct ``old``, and the upsert ``action``: insert, update or unchanged."""
    existing_values = clean_prices(stored_bars).select(
        *BAR_KEY, struct(*BAR_VALUE_COLUMNS).alias("old")
    )
    action = (
        when(col("old").isNull(), "insert")
        .when(col("old").eqNullSafe(struct(*BAR_VALUE_COLUMNS)), "unchanged")
        .otherwise("update")
    )
    return incoming_bars.join(existing_values, BAR_KEY, "left").withColumn(
        "action", action
    )


def load_report(
    validated_quotes: DataFrame, watchlist: DataFrame, stored_bars: DataFrame
) -> DataFrame:
    """Count the quotes found and rejected, and the dates saved and newly inserted, per watchlist symbol."""
    is_valid = col("status") == "ok"
    saved_date = col("date")
    daily_counts = (
        validated_quotes.filter(col("listed_as").isNotNull())
        .groupBy("listed_as", "symbol", when(is_valid, col("date")).alias("date"))
        .agg(count("*").alias("found"), count_if(~is_valid).alias("rejected"))
    )
    symbol_counts = (
        daily_counts.join(
            stored_bars.select(*BAR_KEY, lit(True).alias("stored")), BAR_KEY, "left"
        )
        .groupBy(col("listed_as").alias("symbol"))
        .agg(
            F.sum("found").alias("found"),
            F.sum("rejected").alias("rejected"),
            count(saved_date).alias("saved"),
            count_if(saved_date.isNotNull() & col("stored").isNull()).alias("inserted"),
            F.max(saved_date).alias("last_date"),
        )
    )
    return watchlist.select("symbol").join(symbol_counts, "symbol", "left").fillna(0)
