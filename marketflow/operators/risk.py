"""Volatility, Monte Carlo price paths and return quantiles."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    cos,
    count,
    explode,
    floor,
    lit,
    log,
    max_by,
    min_by,
    percentile_approx,
    product,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    stddev_samp,
    when,
    xxhash64,
)

from marketflow.functions.display import round_price
from marketflow.operators.series import with_returns
from marketflow.session import repartition_by_key

PATHS, DAYS, SEED = 50, 30, 42

CONE_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
RETURN_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def volatility(history: DataFrame) -> DataFrame:
    """Compute each symbol's sample standard deviation of daily returns (not annualized) and rounded latest ``price``."""
    return (
        with_returns(history)
        .groupBy("symbol")
        .agg(
            count("pct_change").alias("return_count"),
            stddev_samp("pct_change").alias("volatility"),
            round_price(max_by("close", "date")).alias("price"),
        )
    )


def _seeded_standard_normal(seed: int, *key_cols: str) -> Column:
    """Draw a deterministic standard normal sample (Box and Muller, 1958) from the seed and the row's key columns.

    ``randn`` depends on the partitioning, so a retried task or an added symbol would change every symbol's paths.
    """
    u1, u2 = (
        (shiftrightunsigned(xxhash64(lit(seed), *key_cols, lit(salt)), 12) + 0.5)
        / 2.0**52
        for salt in (0, 1)
    )
    return sqrt(-2 * log(u1)) * cos(2 * math.pi * u2)


def simulate_price_paths(
    symbol_stats: DataFrame,
    num_paths: int = PATHS,
    num_days: int = DAYS,
    seed: int = SEED,
) -> DataFrame:
    """Simulate random walks from each symbol's ``price``, using zero-mean normal daily returns with its ``volatility``."""
    daily_return = when(
        col("step") > 0,
        col("volatility") * _seeded_standard_normal(seed, "symbol", "path", "step"),
    )
    path_window = (
        Window.partitionBy("symbol", "path")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    price = product(coalesce(1 + col("daily_return"), "price")).over(path_window)
    return (
        repartition_by_key(
            symbol_stats.select("symbol", "price", "volatility").dropna(), "symbol"
        )
        .withColumn("path", explode(sequence(lit(0), lit(num_paths - 1))))
        .withColumn("step", explode(sequence(lit(0), lit(num_days))))
        .withColumn("daily_return", daily_return)
        .select(
            "symbol", "path", "step", "volatility", "daily_return", price.alias("price")
        )
    )


def _interpolate_quantile(array_col: str, quantile: float) -> Column:
    """Compute a quantile of a sorted array by linear interpolation between the two nearest elements."""
    position = (size(array_col) - 1) * quantile
    lower = col(array_col)[floor(position)]
    upper = col(array_col)[ceil(position)]
    return lower + (position - floor(position)) * (upper - lower)


def compute_quantile_cone(paths: DataFrame) -> DataFrame:
    """Compute the exact 5th, 50th and 95th percentiles of simulated prices per symbol and step."""
    # Each group has one price per path. Sorting such a small array is twice as fast as the percentile aggregate.
    sorted_prices = paths.groupBy("symbol", "step").agg(
        sort_array(collect_list("price")).alias("prices")
    )
    return sorted_prices.withColumns(
        {name: _interpolate_quantile("prices", q) for name, q in CONE_QUANTILES.items()}
    ).drop("prices")


def with_start_price(cones: DataFrame) -> DataFrame:
    """Add the price at step 0, which is the same for all paths, to every step of a cone."""
    return cones.withColumn(
        "start_price", min_by("p50", "step").over(Window.partitionBy("symbol"))
    )


def estimate_return_quantiles(bars: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate return quantiles across all symbols per date, with a relative rank error of at most ``1 / accuracy``.

    Each date covers the whole market, so its returns are merged as quantile sketches rather than collected in one task.
    """
    quantiles = percentile_approx(
        "pct_change", list(RETURN_QUANTILES.values()), accuracy
    )
    return (
        with_returns(bars)
        .filter(col("pct_change").isNotNull())
        .groupBy("date")
        .agg(count("*").alias("symbols"), quantiles.alias("cuts"))
        .select(
            "date",
            "symbols",
            *[
                col("cuts")[index].alias(name)
                for index, name in enumerate(RETURN_QUANTILES)
            ],
        )
    )
