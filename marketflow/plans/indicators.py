"""Technical indicators computed from each symbol's stored price history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketflow.operators import series
from marketflow.operators.features import with_indicators
from marketflow.operators.rsi import with_rsi
from marketflow.schemas import BAR_KEY
from marketflow.sources.landing import Source, read_daily_bars


def daily_returns(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily returns from forward-filled closes (for training) and unfilled closes (for live scoring)."""
    returns = series.with_returns(read_daily_bars(spark, source))
    return returns.select(*BAR_KEY, "filled_close", "pct_change", "live_pct_change")


def moving_average_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the 50-bar simple moving average and flag bars that close above it."""
    return series.with_moving_average(read_daily_bars(spark, source)).select(
        *BAR_KEY, "sma_50", "trend"
    )


def relative_strength(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI) and its change from the previous bar."""
    return with_rsi(read_daily_bars(spark, source)).select(*BAR_KEY, "rsi", "rsi_slope")


def rsi_warmup_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Compute RSI over finite closes with the two recursive warm-up methods used by other charting tools."""
    bars = read_daily_bars(spark, source).filter(col("close").isNotNull())
    for warmup in ("first", "wilder"):
        bars = with_rsi(bars, warmup=warmup, name=f"rsi_{warmup}")
    return bars.select(*BAR_KEY, "rsi_first", "rsi_wilder")


def latest_indicators(spark: SparkSession, source: Source) -> DataFrame:
    """Return each symbol's latest bar and indicators for screening."""
    latest_bars = series.get_latest_rows(
        with_indicators(read_daily_bars(spark, source))
    )
    return latest_bars.select(
        *BAR_KEY, "bars", "close", "rsi", "rsi_slope", "sma_50", "trend", "pct_change"
    )


def compound_returns(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the cumulative value of 100 invested in each symbol at its first close."""
    return series.with_growth(
        series.with_returns(read_daily_bars(spark, source))
    ).select(*BAR_KEY, "pct_change", "growth")
