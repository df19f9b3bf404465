"""Coverage checks that compare the stored data with what the jobs require."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    date_add,
    explode,
    lit,
    upper,
    when,
    zeroifnull,
)
from pyspark.sql.types import TimestampType

from marketflow.functions.dates import start_of_day
from marketflow.functions.text import to_symbol, to_ticker
from marketflow.operators import macro
from marketflow.operators.lookups import join_calendar
from marketflow.operators.ordering import number_rows
from marketflow.operators.quotes import MIN_SIGNAL_BARS


def watchlist_coverage(watchlist: DataFrame, bars: DataFrame) -> DataFrame:
    """Report the bar count, date range and lag in trading sessions for every watchlist or stored symbol."""
    bar_stats = bars.groupBy("symbol").agg(
        count("*").alias("bars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    calendar, session_count = number_rows(
        bars.select(col("date").alias("last_date")).distinct(), ["last_date"], "session"
    )
    status = (
        when(col("bars").isNull(), "missing")
        .when(col("listed"), "covered")
        .otherwise("unlisted")
    )
    return (
        watchlist.select("symbol", lit(True).alias("listed"))
        .join(join_calendar(bar_stats, calendar, "last_date"), "symbol", "full")
        .select(
            "symbol",
            status.alias("status"),
            zeroifnull("bars").alias("bars"),
            "first_date",
            "last_date",
            (session_count - col("session")).alias("sessions_behind"),
        )
    )


def filter_trailing_period(
    df: DataFrame, column: str, as_of: date | None, months: int = 0, days: int = 0
) -> DataFrame:
    """Return the rows dated in ``(as_of - period, as_of]``. Timestamps are filtered by their UTC date.

    The column is compared with literals, so the predicate is pushed down to the file scan.
    """
    last_date = lit(as_of).cast("date")
    start = date_add(add_months(last_date, -months), 1 - days)
    end = date_add(last_date, 1)
    if isinstance(df.schema[column].dataType, TimestampType):
        start = start_of_day(start)
        end = start_of_day(end)
    return df.filter((col(column) >= start) & (col(column) < end))


def history_sufficiency(
    watchlist: DataFrame, bars: DataFrame, closes: DataFrame
) -> DataFrame:
    """Report whether each symbol, each macro series and the overall macro download have enough rows for a signal."""
    tracked_closes = macro.filter_tracked_closes(closes)
    codes = closes.sparkSession.range(1).select(
        explode(lit([*macro.SERIES_CODES.values()]))
    )

    def count_rows(expected: DataFrame, actual: DataFrame) -> DataFrame:
        combined = (
            expected.toDF("series")
            .withColumn("rows", lit(0))
            .union(actual.withColumn("rows", lit(1)))
        )
        return combined.groupBy("series").agg(F.sum("rows").alias("available"))

    def build_check(kind: str, counts: DataFrame, min_rows: int) -> DataFrame:
        return counts.select(
            lit(kind).alias("kind"),
            "series",
            "available",
            lit(min_rows).alias("needed"),
        )

    date_counts = tracked_closes.agg(
        lit("all").alias("series"), count_distinct("date").alias("available")
    )
    checks = (
        build_check(
            "symbol",
            count_rows(watchlist.select("symbol"), bars.select("symbol")),
            MIN_SIGNAL_BARS,
        )
        .union(
            build_check(
                "macro_series",
                count_rows(codes, tracked_closes.dropna().select("series")),
                macro.MIN_SERIES_CLOSES,
            )
        )
        .union(build_check("macro_frame", date_counts, macro.MIN_MACRO_DATES))
    )
    return checks.withColumn(
        "status", _sufficiency_status(col("available"), col("needed"))
    )


def _sufficiency_status(available: Column, required: Column) -> Column:
    return (
        when(available == 0, "unavailable")
        .when(available < required, "insufficient_data")
        .otherwise("ok")
    )


def requested_tickers(polls: DataFrame, bars: DataFrame) -> DataFrame:
    """Return each symbol as users entered it, with its normalized forms, poll count and whether it has stored bars."""
    requests = polls.groupBy(col("symbol").alias("requested")).agg(
        count_distinct("seq").alias("polls")
    )
    normalized = requests.select(
        "requested",
        to_ticker("requested").alias("ticker"),
        to_symbol("requested").alias("bare_symbol"),
        upper("requested").alias("display_symbol"),
        "polls",
    )
    joined = normalized.join(
        bars.select("symbol").distinct(), col("display_symbol") == col("symbol"), "left"
    )
    return joined.select(
        *normalized.columns, col("symbol").isNotNull().alias("has_history")
    )
