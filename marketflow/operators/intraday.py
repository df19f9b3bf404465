"""Quality checks and features for minute bars: candle reconciliation, price jump detection and intraday indicators."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, max_by, min_by, struct, try_divide

from marketflow.functions.dates import to_local_date
from marketflow.functions.numbers import (
    JUMP_LIMIT,
    finite_or_zero,
    is_price_jump,
    abs_relative_change,
    simple_return,
)
from marketflow.operators.candles import deduplicate_minutes
from marketflow.operators.quotes import MIN_SIGNAL_BARS
from marketflow.operators.rsi import compute_next_rsi, with_rsi
from marketflow.operators.series import asof_join, date_ordered_window, with_position
from marketflow.schemas import BAR_KEY, BAR_VALUE_COLUMNS


def reconcile_candles(candles: DataFrame, bars: DataFrame) -> DataFrame:
    """Compare each session candle with the official bar for its date, skipping candles that have none yet."""
    official_bars = bars.select(*BAR_KEY, struct(*BAR_VALUE_COLUMNS).alias("official"))
    is_outside_range = (col("high") > col("official.high")) | (
        col("low") < col("official.low")
    )
    return candles.join(official_bars, BAR_KEY).select(
        *BAR_KEY,
        col("close").alias("candle_close"),
        col("official.close").alias("official_close"),
        simple_return("close", "official.close").alias("close_gap"),
        try_divide("volume", "official.volume").alias("volume_share"),
        is_outside_range.alias("outside_range"),
    )


def find_price_jumps(
    minute_bars: DataFrame, jump_limit: float = JUMP_LIMIT
) -> DataFrame:
    """Return the minute bars whose relative change from the symbol's previous close exceeds ``jump_limit``.

    The lag window is partitioned by session, and overnight changes use only each session's first and last bars, so no
    task sorts a symbol's entire minute history.
    """
    bars = (
        deduplicate_minutes(minute_bars)
        .filter(col("close").isNotNull())
        .withColumn("date", to_local_date("ts"))
    )
    window = Window.partitionBy(*BAR_KEY).orderBy("ts")
    intraday_pairs = bars.select(
        "symbol",
        "ts",
        "close",
        *[lag(name).over(window).alias(f"prev_{name}") for name in ("ts", "close")],
    )
    session_bounds = bars.groupBy(*BAR_KEY).agg(
        F.min("ts").alias("ts"),
        min_by("close", "ts").alias("close"),
        F.max("ts").alias("prev_ts"),
        max_by("close", "ts").alias("prev_close"),
    )
    overnight_pairs = session_bounds.withColumns(
        {
            name: lag(name).over(date_ordered_window())
            for name in ("prev_ts", "prev_close")
        }
    )
    pairs = intraday_pairs.unionByName(overnight_pairs.drop("date"))
    return pairs.filter(is_price_jump("close", "prev_close", jump_limit)).withColumn(
        "move", abs_relative_change("close", "prev_close")
    )


def replay_features(minute_bars: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Compute the live price features for each minute, treating its close as the daily close. Undefined features are 0.

    The RSI sums are computed once over the daily history, and each minute applies one update to the previous day's sums.
    """
    history = with_rsi(with_position(daily_bars)).select(
        *BAR_KEY, "bar_no", "close", "rsi", "rsi_sums"
    )
    dated_minutes = deduplicate_minutes(minute_bars).withColumn(
        "date", to_local_date("ts")
    )
    sessions = minute_bars.select(
        "symbol", to_local_date("ts").alias("date")
    ).distinct()
    sessions_with_history = asof_join(sessions, history, "before", same_day=False)
    eligible_sessions = sessions_with_history.filter(
        col("before.bar_no") + 1 >= MIN_SIGNAL_BARS
    )
    rsi = compute_next_rsi(col("before.rsi_sums"), col("close") - col("before.close"))
    return (
        dated_minutes.join(eligible_sessions, BAR_KEY)
        .withColumn("rsi", rsi)
        .select(
            "symbol",
            "ts",
            finite_or_zero("rsi").alias("rsi"),
            finite_or_zero(col("rsi") - col("before.rsi")).alias("rsi_slope"),
            finite_or_zero(simple_return("close", "before.close")).alias("pct_change"),
        )
    )
