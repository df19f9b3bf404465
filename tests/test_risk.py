"""Tests for Monte Carlo price paths and approximate quantiles."""

import math

import numpy as np
import pytest

from marketflow.operators import risk
from marketflow.plans import indicators_sql, quotes_sql, risk_sql
from marketflow.plans.risk import (
    approx_return_quantiles,
    price_scenarios,
    scenario_cone,
)
from tests.support import assert_same_rows, records, run_sql

STARTS_SCHEMA = "symbol string, price double, volatility double"


def to_path_array(paths, column: str) -> np.ndarray:
    """Return a column as an array indexed by symbol, path and step."""
    return (
        paths.orderBy("symbol", "path", "step")
        .toArrow()[column]
        .to_numpy()
        .reshape(-1, 50, 31)
    )


def test_draws_are_independent_standard_normals(spark):
    paths = risk.simulate_price_paths(
        spark.createDataFrame(
            [(f"S{n}", 100.0, 0.02) for n in range(200)], STARTS_SCHEMA
        )
    )
    draws = to_path_array(paths, "daily_return")[..., 1:] / 0.02
    tolerance = 4 / math.sqrt(draws.size)
    assert abs(draws.mean()) < tolerance and abs(draws.std() - 1) < tolerance
    assert abs((abs(draws) > 1.959964).mean() - 0.05) < tolerance / 4
    assert all(
        abs((draws * np.roll(draws, 1, axis)).mean()) < tolerance for axis in range(3)
    )


def test_paths_depend_on_seed_but_not_on_other_symbols(spark, settings):
    start_df = spark.createDataFrame(
        [("B", 5.0, 0.1), ("A", 100.0, 0.02)], STARTS_SCHEMA
    )
    baseline_paths = risk.simulate_price_paths(start_df).where("symbol = 'A'").toArrow()
    settings({"spark.sql.shuffle.partitions": 3})
    single_symbol_df = start_df.where("symbol = 'A'")
    assert_same_rows(risk.simulate_price_paths(single_symbol_df), baseline_paths)
    reseeded_paths = risk.simulate_price_paths(single_symbol_df, seed=7).toArrow()
    assert set(reseeded_paths["price"].to_pylist()) & set(
        baseline_paths["price"].to_pylist()
    ) == {100}


def test_paths_compound_from_displayed_price_and_cone_matches_path_quantiles(
    spark, awkward_market
):
    start_values = f"""
        SELECT symbol, price, volatility
        FROM ({quotes_sql.DAY_CHANGES}) JOIN ({risk_sql.RETURN_VOLATILITY}) USING (symbol)
        WHERE price + volatility IS NOT NULL ORDER BY symbol
    """
    start_values = run_sql(awkward_market, start_values).to_pandas()
    paths = price_scenarios(spark, awkward_market)
    prices = to_path_array(paths, "price")
    returns = to_path_array(paths, "daily_return")
    assert (
        np.isnan(returns[..., 0]).all()
        and (prices[..., 0] == start_values.price.to_numpy()[:, None]).all()
    )
    np.testing.assert_array_equal(
        prices[..., 1:], prices[..., :-1] * (1 + returns[..., 1:])
    )

    cone = (
        scenario_cone(spark, awkward_market)
        .orderBy("symbol", "step")
        .toArrow()
        .to_pandas()
    )
    np.testing.assert_array_equal(cone.start_price, start_values.price.repeat(31))
    for name, quantile in risk.CONE_QUANTILES.items():
        np.testing.assert_allclose(
            cone[name], np.quantile(prices, quantile, axis=1).ravel(), rtol=1e-9
        )


def test_cone_widens_with_square_root_of_time(spark):
    start_df = spark.createDataFrame(
        [(f"S{n}", 100.0, 0.002 + n / 2500) for n in range(100)], STARTS_SCHEMA
    )
    cone = (
        risk.compute_quantile_cone(risk.simulate_price_paths(start_df))
        .where("step > 0")
        .join(start_df, "symbol")
        .toPandas()
    )
    horizon_volatility = cone.volatility * np.sqrt(cone.step)
    assert (
        (np.log(cone.p95 / cone.p05) / (3.29 * horizon_volatility))
        .groupby(cone.step)
        .mean()
        .between(0.85, 1.05)
        .all()
    )
    assert (
        (np.log(cone.p50 / cone.price) / horizon_volatility)
        .groupby(cone.step)
        .mean()
        .between(-0.25, 0.15)
        .all()
    )


def test_zero_volatility_gives_flat_cone(spark):
    start_df = spark.createDataFrame(
        [("A", 100.1, 0.0), ("B", None, 0.1), ("C", 1.0, None)], STARTS_SCHEMA
    )
    cone = risk.compute_quantile_cone(risk.simulate_price_paths(start_df))
    assert sorted(map(tuple, cone.collect())) == [
        ("A", step, 100.1, 100.1, 100.1) for step in range(31)
    ]


def test_approx_return_quantiles_are_within_one_rank_of_exact(spark, market):
    exact_sql = f"""
        SELECT date, list(pct_change ORDER BY pct_change) AS returns FROM ({indicators_sql.DAILY_RETURNS})
        WHERE pct_change IS NOT NULL GROUP BY date ORDER BY date
    """
    estimates = records(approx_return_quantiles(spark, market).orderBy("date"))
    for estimate, expected in zip(
        estimates, records(run_sql(market, exact_sql)), strict=True
    ):
        returns = expected["returns"]
        assert (estimate["date"], estimate["symbols"]) == (
            expected["date"],
            len(returns),
        )
        for name, quantile in risk.RETURN_QUANTILES.items():
            rank = math.ceil(quantile * len(returns)) - 1
            assert pytest.approx(estimate[name]) in returns[max(0, rank - 1) : rank + 2]
