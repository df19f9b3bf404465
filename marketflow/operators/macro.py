"""Market-wide macro features from the Nifty 50, the USD/INR rate, crude oil and the S&P 500."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    explode,
    lit,
    struct,
    when,
    zeroifnull,
)

from marketflow.functions.numbers import finite
from marketflow.operators.lookups import join_calendar
from marketflow.operators.rsi import RSI_BARS, with_rsi
from marketflow.operators.series import (
    forward_fill,
    get_latest_rows,
    with_moving_average,
    with_position,
    with_returns,
)
from marketflow.schemas import MACRO_FEATURES

# The vendor's code for each series.
SERIES_CODES = {
    "crude_oil": "CL=F",
    "usd_inr": "INR=X",
    "sp500": "^GSPC",
    "nifty50": "^NSEI",
}

# Maps each feature to its source series and indicator.
_FEATURE_SOURCES = {
    "nifty_pct": ("nifty50", "pct_change"),
    "nifty_rsi": ("nifty50", "rsi"),
    "nifty_trend": ("nifty50", "trend"),
    "usd_change": ("usd_inr", "pct_change"),
    "oil_change": ("crude_oil", "pct_change"),
    "sp500_change": ("sp500", "pct_change"),
}

# Defaults used in live scoring when a series is missing or too short.
_NEUTRAL_DEFAULTS = {"pct_change": 0.0, "rsi": 50.0, "trend": 0}

MIN_SERIES_CLOSES = RSI_BARS + 1
MIN_MACRO_DATES = 10
LIVE_MACRO_MONTHS = 6


def filter_tracked_closes(closes: DataFrame) -> DataFrame:
    """Filter to the four tracked series and replace NaN and infinite closes with null."""
    return closes.filter(col("series").isin(*SERIES_CODES.values())).withColumn(
        "close", finite("close")
    )


def _is_series(name: str) -> Column:
    return col("series") == SERIES_CODES[name]


def _series_value(name: str, column: str) -> Column:
    """Build an aggregate that selects one series' value from a group with at most one row per series."""
    return F.max(when(_is_series(name), col(column)))


def _with_indicators(closes: DataFrame) -> DataFrame:
    return with_rsi(
        with_moving_average(with_returns(closes, "series"), "series"), "series"
    )


def pivot_closes(closes: DataFrame) -> DataFrame:
    """Pivot closes to one column per series over the union of their calendars, without filling gaps."""
    return (
        filter_tracked_closes(closes)
        .groupBy("date")
        .agg(*[_series_value(name, "close").alias(name) for name in SERIES_CODES])
    )


def daily_features(closes: DataFrame, own_calendars: bool = False) -> DataFrame:
    """Compute the six training features per date, defaulting undefined values to 0.

    All series use a shared calendar, so a market holiday is a missing close in that series, which zeroes its trend for
    50 rows. With ``own_calendars``, each series skips its holidays, as in live scoring, and its RSI and trend are
    forward-filled across them.
    """
    aligned_closes = (
        filter_tracked_closes(closes)
        .withColumnRenamed("series", "own")
        .withColumn("series", explode(lit([*SERIES_CODES.values()])))
        .repartition("series")
        .groupBy("series", "date")
        .agg(F.max(when(col("series") == col("own"), col("close"))).alias("close"))
    )
    if own_calendars:
        holidays = aligned_closes.filter(col("close").isNull())
        indicators = own_calendar_indicators(aligned_closes).unionByName(
            holidays, allowMissingColumns=True
        )
        indicators = forward_fill(indicators, ["rsi", "trend"], "series")
    else:
        indicators = _with_indicators(aligned_closes)
    features = [
        zeroifnull(_series_value(*source)).alias(name)
        for name, source in _FEATURE_SOURCES.items()
    ]
    return indicators.groupBy("date").agg(*features)


def own_calendar_indicators(closes: DataFrame) -> DataFrame:
    """Compute return, RSI and trend over each series' finite closes, using neutral defaults during warm-up."""
    valid_closes = with_position(closes.filter(finite("close").isNotNull()), "series")
    has_enough_history = col("bar_no") >= MIN_SERIES_CLOSES
    indicator_cols = {
        name: when(has_enough_history, col(name)).otherwise(default)
        for name, default in _NEUTRAL_DEFAULTS.items()
    }
    return _with_indicators(valid_closes).withColumns(indicator_cols)


def snapshot(closes: DataFrame, months: int = LIVE_MACRO_MONTHS) -> DataFrame:
    """Return exactly one row with the six features at each series' latest close, using the last ``months`` of data."""
    tracked_closes = filter_tracked_closes(closes)
    cutoff_date = tracked_closes.select(add_months(F.max("date"), -months)).scalar()
    latest_indicators = get_latest_rows(
        own_calendar_indicators(tracked_closes.filter(col("date") > cutoff_date))
    )
    features = [
        when(bool_or(_is_series(series)), _series_value(series, indicator))
        .otherwise(_NEUTRAL_DEFAULTS[indicator])
        .alias(name)
        for name, (series, indicator) in _FEATURE_SOURCES.items()
    ]
    return latest_indicators.agg(*features)


def with_macro(bars: DataFrame, features: DataFrame) -> DataFrame:
    """Join macro features and their ``macro_date`` to bars on date, then forward-fill them per symbol.

    This is not an as-of join: features dated on a day when the symbol had no bar are never used.
    """
    features_by_date = features.select(
        "date", struct(col("date").alias("macro_date"), *MACRO_FEATURES).alias("_macro")
    )
    return (
        forward_fill(join_calendar(bars, features_by_date), ["_macro"])
        .select("*", "_macro.*")
        .drop("_macro")
    )


def with_snapshot(df: DataFrame, macro_snapshot: DataFrame) -> DataFrame:
    """Add the snapshot's six features to every row, regardless of date."""
    features = macro_snapshot.select(struct(*MACRO_FEATURES)).scalar()
    return df.withColumn("_macro", features).select("*", "_macro.*").drop("_macro")
