"""Window operators on daily series.

A series has at most one row per date, so its length is bounded regardless of trading activity. Windows count rows
(trading days), not calendar days. All operators partition by the series key, so chaining them requires only one shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    lag,
    last,
    lit,
    product,
    row_number,
    struct,
    when,
)

from marketflow.functions.numbers import simple_return
from marketflow.operators.partitions import partition_by_symbol

SMA_BARS = 50

# A close must exceed its moving average by more than this margin, so floating-point error does not count as a trend.
TREND_MARGIN = 1e-9


def date_ordered_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` (``symbol`` by default) and ordered by ascending date."""
    return Window.partitionBy(*keys or ["symbol"]).orderBy("date")


def so_far(*keys: str, until: int = 0) -> WindowSpec:
    """Return an expanding window from the first row of a series to the current row, offset by ``until``."""
    return date_ordered_window(*keys).rowsBetween(Window.unboundedPreceding, until)


def bar_number(key: str = "symbol") -> Column:
    """Return the 1-based row number within each series."""
    return row_number().over(date_ordered_window(key)).cast("long")


def series_length(key: str = "symbol") -> Column:
    """Return the total number of rows in each series."""
    return F.count("*").over(so_far(key, until=Window.unboundedFollowing))


def with_position(df: DataFrame, key: str = "symbol") -> DataFrame:
    """Add ``bar_no``, the row number within the series, and ``bars``, the length of the series."""
    return df.withColumns({"bar_no": bar_number(key), "bars": series_length(key)})


def get_latest_rows(df: DataFrame, count: int = 1) -> DataFrame:
    """Return the latest ``count`` rows of each series. Requires the columns added by :func:`with_position`."""
    return df.filter(col("bars") - col("bar_no") < count)


def forward_fill(
    df: DataFrame, columns: Sequence[str], key: str = "symbol"
) -> DataFrame:
    """Fill nulls with the series' last preceding non-null value, regardless of age. Leading nulls remain null."""
    return df.withColumns(
        {name: last(name, ignorenulls=True).over(so_far(key)) for name in columns}
    )


def with_returns(df: DataFrame, key: str = "symbol") -> DataFrame:
    """Add the training and live variants of the return relative to the previous row.

    ``pct_change`` is used in training: it is based on ``filled_close``, so a missing close gives 0.
    ``live_pct_change`` is used in live scoring: it is null if the current or previous close is missing.
    """
    prev_valid_close = last("close", ignorenulls=True).over(so_far(key, until=-1))
    filled_close = coalesce("close", prev_valid_close)
    return df.withColumns(
        {
            "filled_close": filled_close,
            "pct_change": simple_return(filled_close, prev_valid_close),
            "live_pct_change": simple_return(
                "close", lag("close").over(date_ordered_window(key))
            ),
        }
    )


def with_moving_average(
    df: DataFrame, key: str = "symbol", length: int = SMA_BARS
) -> DataFrame:
    """Add ``sma_<length>``, null unless the window has ``length`` closes, and ``trend``, 1 for a close above the SMA."""
    rolling_sum = F.sum("close").over(
        date_ordered_window(key).rowsBetween(1 - length, 0)
    )
    # Spark re-evaluates a sliding frame for every row, whereas two running counts are updated incrementally.
    non_null_count = F.count("close").over(so_far(key)) - F.count("close").over(
        so_far(key, until=-length)
    )
    sma = when(non_null_count == length, rolling_sum / length)
    trend = when(col("close") - sma > TREND_MARGIN, 1).otherwise(0)
    return df.withColumns({f"sma_{length}": sma, "trend": trend})


def with_growth(
    df: DataFrame, initial_value: float = 100.0, key: str = "symbol"
) -> DataFrame:
    """Add ``growth``: ``initial_value`` compounded by the ``pct_change`` returns to date. Null returns count as 0."""
    growth_factor = product(1 + coalesce("pct_change", lit(0.0))).over(so_far(key))
    return df.withColumn("growth", initial_value * growth_factor)


def asof_join(
    left_df: DataFrame,
    right_df: DataFrame,
    name: str,
    *,
    same_day: bool = True,
    in_symbol_order: bool = False,
    row_count: int = 0,
) -> DataFrame:
    """Add the symbol's latest ``right_df`` row as of each date as the struct ``name``; ``same_day`` allows equal dates.

    Both sides are unioned to share the shuffle by symbol that later windows need anyway; a join on symbol and date
    would add another. ``in_symbol_order`` uses range partitioning for that shuffle, for results that are written sorted.
    ``row_count``, the number of rows in ``left_df`` if known, is used to limit the rows per task.
    """
    lookup_df = right_df.select(
        "symbol", "date", struct(*right_df.drop("symbol").columns).alias(name)
    )
    combined_df = left_df.withColumn("_own", lit(True)).unionByName(
        lookup_df.withColumn("_own", lit(False)), allowMissingColumns=True
    )
    combined_df = partition_by_symbol(combined_df, row_count, in_symbol_order)
    window = Window.partitionBy("symbol").orderBy(
        "date", asc("_own") if same_day else desc("_own")
    )
    latest_match = last(name, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return combined_df.withColumn(name, latest_match).filter("_own").drop("_own")
