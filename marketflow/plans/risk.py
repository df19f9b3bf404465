"""Per-symbol and market-wide risk metrics."""

from pyspark.sql import DataFrame, SparkSession

from marketflow.operators import risk
from marketflow.plans.quotes import stitched_history
from marketflow.sources.landing import Source, read_daily_bars


def return_volatility(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each symbol's daily volatility over its trailing year, including the current session."""
    return risk.volatility(stitched_history(spark, source)).drop("price")


def price_scenarios(
    spark: SparkSession,
    source: Source,
    *,
    paths: int = risk.PATHS,
    days: int = risk.DAYS,
    seed: int = risk.SEED
) -> DataFrame:
    """Simulate price paths from each symbol's current price and volatility. The seed makes them reproducible."""
    return risk.simulate_price_paths(
        risk.volatility(stitched_history(spark, source)), paths, days, seed
    )


def scenario_cone(
    spark: SparkSession,
    source: Source,
    *,
    paths: int = risk.PATHS,
    days: int = risk.DAYS,
    seed: int = risk.SEED
) -> DataFrame:
    """Summarize each symbol's price scenarios as a quantile cone: the median and central 90% interval per day ahead."""
    cones = risk.compute_quantile_cone(
        price_scenarios(spark, source, paths=paths, days=days, seed=seed)
    )
    return risk.with_start_price(cones).select(
        "symbol", "step", "start_price", *risk.CONE_QUANTILES
    )


def approx_return_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate quantiles of returns across all symbols for each trading day."""
    return risk.estimate_return_quantiles(read_daily_bars(spark, source))
