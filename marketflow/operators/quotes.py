"""Live data per symbol: the last year of bars through the current session, the latest quote and the model inputs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    date_from_unix_date,
    lag,
    lit,
    octet_length,
    struct,
    unix_date,
    upper,
    when,
)

from marketflow.functions.dates import to_local_date, format_iso_date, start_of_day
from marketflow.functions.display import (
    day_change,
    format_percent,
    format_price,
    round_price,
)
from marketflow.functions.numbers import finite_or_zero, simple_return
from marketflow.functions.signals import signal_columns
from marketflow.operators.candles import session_candles
from marketflow.operators.lookups import fits_broadcast
from marketflow.operators.macro import with_snapshot
from marketflow.operators.partitions import partition_by_symbol
from marketflow.operators.rsi import compute_next_rsi, with_rsi
from marketflow.operators.series import (
    date_ordered_window,
    get_latest_rows,
    so_far,
    with_moving_average,
    with_position,
    with_returns,
)
from marketflow.schemas import BAR_KEY, BAR_VALUE_COLUMNS, MODEL_FEATURES, PRICE_COLUMNS
from marketflow.session import run_concurrently, materialize

LIVE_HISTORY_MONTHS = 12
MIN_SIGNAL_BARS = 50

DAY_STATS = ["open", "high", "low", "prev_close"]


def append_live_candle(
    bars: DataFrame, candles: DataFrame | None = None, months: int = LIVE_HISTORY_MONTHS
) -> DataFrame:
    """Return each symbol's last ``months`` of bars, plus its latest candle if that is newer than its last official bar.

    ``stitched`` flags the appended candle. The result is partitioned by symbol and sorted, ready for series operators.
    """
    date, is_live = col("date"), col("stitched")
    history = bars.select(*BAR_KEY, *BAR_VALUE_COLUMNS, lit(False).alias("stitched"))
    if candles is not None:
        history = history.unionByName(
            candles.select(*BAR_KEY, *BAR_VALUE_COLUMNS, lit(True).alias("stitched"))
        )
    unbounded_window = so_far(until=Window.unboundedFollowing)
    last_stored_date = F.max(when(~is_live, date)).over(unbounded_window)
    is_current_session = (date == F.max(date).over(unbounded_window)) & (
        date > last_stored_date
    )
    should_keep = when(is_live, is_current_session).otherwise(
        date > add_months(last_stored_date, -months)
    )
    return (
        partition_by_symbol(history, bars.count())
        .withColumn("_keep", should_keep)
        .filter("_keep")
        .drop("_keep")
    )


def build_live_history(
    bars: DataFrame, minute_bars: DataFrame, months: int = LIVE_HISTORY_MONTHS
) -> DataFrame:
    """Apply :func:`append_live_candle` to daily and minute bars, reading only the lookback period and current session.

    A narrow aggregate finds each symbol's last stored date and current session. The earliest bounds are pushed down to
    the scans, so stale symbols keep their rows. Per-symbol bounds are then applied before the wide shuffles, if they
    are small enough to broadcast; :func:`append_live_candle` returns the same rows either way.
    """
    dates = bars.select("symbol", "date").unionByName(
        minute_bars.select("symbol", "ts"), allowMissingColumns=True
    )
    latest_dates = dates.groupBy("symbol").agg(
        F.max("date").alias("last_stored"), to_local_date(F.max("ts")).alias("session")
    )
    bounds = materialize(
        latest_dates.dropna(subset="last_stored").select(
            "symbol",
            add_months("last_stored", -months).alias("after"),
            when(col("session") > col("last_stored"), col("session")).alias("session"),
        )
    )
    min_bounds, can_broadcast = run_concurrently(
        bars.sparkSession,
        lambda: bounds.agg(
            unix_date(F.min("after")), unix_date(F.min("session"))
        ).first(),
        lambda: fits_broadcast(bounds, octet_length("symbol")),
    )
    cutoff_date, session_date = (
        date_from_unix_date(lit(day).cast("int")) for day in min_bounds
    )
    bars = bars.filter(col("date") > cutoff_date)
    minute_bars = minute_bars.filter(col("ts") >= start_of_day(session_date))
    if can_broadcast:
        bars = bars.join(broadcast(bounds), "symbol").filter(col("date") > col("after"))
        minute_bars = minute_bars.join(broadcast(bounds), "symbol").filter(
            col("ts") >= start_of_day("session")
        )
    return append_live_candle(bars, session_candles(minute_bars), months)


def with_quote(history: DataFrame) -> DataFrame:
    """Add quote columns as of each row of a history from :func:`append_live_candle`.

    ``prev_close`` is the second-latest official close, so for a live candle it is two rows back.
    ``prior_bar_close`` is always one row back. Both fall back to the price when there is no such row.
    """
    bar_no = col("bar_no")
    is_live = col("stitched")
    price = col("close")
    close_lag_1, close_lag_2 = (
        when(bar_no > n, lag(price, n).over(date_ordered_window())).otherwise(price)
        for n in (1, 2)
    )
    return with_position(history).withColumns(
        {
            "price": price,
            "price_source": when(is_live, "minute").otherwise("daily"),
            "prev_close": when(is_live, close_lag_2).otherwise(close_lag_1),
            "prior_bar_close": close_lag_1,
        }
    )


def with_day_change(quotes: DataFrame) -> DataFrame:
    """Round ``price`` and ``prev_close`` for display, and add the change between them as numbers and as text."""
    display_cols = {name: round_price(name) for name in ("price", "prev_close")} | {
        "price_text": format_price("price")
    }
    return quotes.withColumns({**display_cols, **day_change("price", "prev_close")})


def get_latest_state(history: DataFrame) -> DataFrame:
    """Return each symbol's latest row with its quote, number of ``bars`` and price features."""
    return get_latest_rows(with_rsi(with_returns(with_quote(history))))


def get_official_state(bars: DataFrame) -> DataFrame:
    """Return :func:`get_latest_state` for daily bars only, with just the columns that :func:`advance_state` needs."""
    state_cols = [
        "bars",
        "price",
        *DAY_STATS,
        "rsi",
        "rsi_slope",
        "rsi_sums",
        "live_pct_change",
    ]
    return get_latest_state(append_live_candle(bars)).select(*BAR_KEY, *state_cols)


def advance_state(official_state: DataFrame, candles: DataFrame) -> DataFrame:
    """Incrementally update the state of each symbol in ``candles`` from its latest candle, without reading history."""
    latest_candles = candles.groupBy("symbol").agg(
        F.max(struct("date", *PRICE_COLUMNS)).alias("candle")
    )
    candle = col("candle")
    close = col("candle.close")
    rsi = compute_next_rsi(col("rsi_sums"), close - col("price"))
    updates = {
        **{name: candle[name] for name in ("date", "open", "high", "low")},
        "bars": col("bars") + 1,
        "price": close,
        "prev_close": when(col("bars") > 1, col("prev_close")).otherwise(close),
        "rsi": rsi,
        "rsi_slope": rsi - col("rsi"),
        "live_pct_change": simple_return(close, "price"),
    }
    is_newer = candle["date"] > col("date")
    state_cols = {
        name: when(is_newer, value).otherwise(col(name))
        for name, value in updates.items()
    }
    return (
        official_state.join(latest_candles, "symbol")
        .withColumns(state_cols)
        .drop("candle", "rsi_sums")
    )


def with_live_inputs(
    latest_state: DataFrame,
    macro_snapshot: DataFrame,
    sentiment: DataFrame | None = None,
) -> DataFrame:
    """Add the ten model inputs to the latest state, 0 where undefined. Sentiment is 0 unless daily means are given."""
    if sentiment is None:
        latest_state = latest_state.withColumn("daily_sentiment", lit(0.0))
    else:
        latest_state = latest_state.join(
            sentiment.select(*BAR_KEY, "daily_sentiment"), BAR_KEY, "left"
        )
    feature_cols = {
        name: finite_or_zero(name) for name in MODEL_FEATURES if name != "nifty_trend"
    }
    feature_cols["pct_change"] = finite_or_zero("live_pct_change")
    return with_snapshot(latest_state, macro_snapshot).withColumns(feature_cols)


def filter_sufficient_history(df: DataFrame) -> DataFrame:
    """Filter to symbols with enough history for a signal."""
    return df.filter(col("bars") >= MIN_SIGNAL_BARS)


def build_signal_board(symbols: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return each row of ``symbols`` with a ``status``; the quote and signal are null unless the status is ``ok``.

    ``predictions`` is the output of :func:`with_live_inputs` plus the model's ``p_up``.
    """
    has_enough_history = col("bars") >= MIN_SIGNAL_BARS
    status = (
        when(has_enough_history, "ok")
        .when(col("bars").isNull(), "unavailable")
        .otherwise("insufficient_data")
    )
    output_cols = {
        "current_price": round_price("price"),
        **signal_columns(),
        **{n: round_price(n) for n in DAY_STATS},
    }
    return symbols.join(predictions, "symbol", "left").select(
        *symbols.columns,
        status.alias("status"),
        *[
            when(has_enough_history, value).alias(name)
            for name, value in output_cols.items()
        ]
    )


def to_signal_records(board: DataFrame) -> DataFrame:
    """Convert the signal board to the client-facing JSON schema."""
    return board.select(
        upper("symbol").alias("symbol"),
        "status",
        "current_price",
        "prediction",
        format_percent("confidence").alias("confidence"),
        struct(*DAY_STATS).alias("stats"),
    )


def build_chart_data(history: DataFrame) -> DataFrame:
    """Return a live history's prices with their moving average ``ma50``, which is null during warm-up."""
    return with_moving_average(history).select(
        *BAR_KEY, *PRICE_COLUMNS, col("sma_50").alias("ma50")
    )


def to_history_records(history: DataFrame) -> DataFrame:
    """Convert a live history to the client-facing JSON schema, sorted by symbol and date within each partition."""
    return history.sortWithinPartitions(*BAR_KEY).select(
        "symbol", format_iso_date("date").alias("date"), *PRICE_COLUMNS
    )
