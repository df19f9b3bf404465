"""Completeness and freshness reports for the landing data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from marketflow.functions.dates import to_local_date
from marketflow.operators import coverage
from marketflow.operators.macro import LIVE_MACRO_MONTHS
from marketflow.operators.quotes import LIVE_HISTORY_MONTHS
from marketflow.sources.landing import Source, read_table

# Lookback window per job: (table, series column, time column, period).
_LOOKBACKS = {
    "training": ("stock_prices", "symbol", "date", {"months": 24}),
    "live_daily": ("stock_prices", "symbol", "date", {"months": LIVE_HISTORY_MONTHS}),
    "live_macro": ("macro_closes", "series", "date", {"months": LIVE_MACRO_MONTHS}),
    "minutes": ("minute_bars", "symbol", "ts", {"days": 1}),
    "news": ("news_articles", "symbol", "published_date", {"days": 7}),
}


def watchlist_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Report watchlist symbols without prices, stored symbols not on the watchlist, and how far each history lags."""
    return coverage.watchlist_coverage(
        *(read_table(spark, source, name) for name in ("watchlist", "stock_prices"))
    )


def lookback_windows(spark: SparkSession, source: Source) -> DataFrame:
    """Report the row count and date range per series in each job's lookback window, as of the latest stored bar."""
    (as_of,) = read_table(spark, source, "stock_prices").agg(F.max("date")).first()
    lookback_dfs = []
    for lookback, (table, series_col, time_col, period) in _LOOKBACKS.items():
        df = coverage.filter_trailing_period(
            read_table(spark, source, table).select(series_col, time_col),
            time_col,
            as_of,
            **period
        )
        if table == "minute_bars":
            df = df.distinct()
        date = col(time_col) if time_col == "date" else to_local_date(time_col)
        lookback_dfs.append(
            df.select(lit(lookback), series_col, date).toDF(
                "lookback", "series", "date"
            )
        )
    return (
        reduce(DataFrame.union, lookback_dfs)
        .filter(col("series").isNotNull())
        .groupBy("lookback", "series")
        .agg(
            count("*").alias("row_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def history_sufficiency(spark: SparkSession, source: Source) -> DataFrame:
    """Report which symbols and macro series have enough stored history for a signal."""
    tables = (
        read_table(spark, source, name)
        for name in ("watchlist", "stock_prices", "macro_closes")
    )
    return coverage.history_sufficiency(*tables)


def requested_tickers(spark: SparkSession, source: Source) -> DataFrame:
    """Report user-requested symbols, their vendor tickers and display names, and whether any history is stored."""
    return coverage.requested_tickers(
        *(read_table(spark, source, name) for name in ("quote_polls", "stock_prices"))
    )
