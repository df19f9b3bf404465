"""Regression tests for the physical plan properties that let queries scale."""

import re

import pytest

from marketflow import cli
from marketflow.operators import coverage as coverage_operators
from marketflow.operators import lookups
from marketflow.operators.prices import validate_quotes
from marketflow.plans import (
    indicators,
    quotes,
    quotes_sql,
    training,
)
from marketflow.schemas import STOCK_PRICES
from marketflow.sources.landing import read_table
from tests.support import assert_same_rows, day, run_sql


@pytest.fixture
def plan_of(settings, capsys):
    """Disable automatic broadcast joins and return a function that captures a DataFrame's physical plan."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1000,
        }
    )

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_sorted_training_table_shuffles_bars_once(spark, small_market, plan_of):
    plan = plan_of(training.training_rows(spark, small_market, ordered=True))
    plan_above_scan = plan[: plan.index("FileScan")]
    assert re.findall(r"Exchange (\w+)\((\w+)", plan_above_scan) == [
        ("rangepartitioning", "symbol")
    ]
    assert plan_above_scan.count("Window [") == 3
    assert not re.search("Python|SortMergeJoin|SinglePartition", plan)


def test_indicators_prune_unused_price_columns(spark, small_market, plan_of):
    assert "struct<symbol:string,date:date,close:double>" in plan_of(
        indicators.relative_strength(spark, small_market)
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_live_history_pushes_down_year_and_session_filters(
    spark, awkward_market, plan_of, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", broadcast_bytes)
    history = quotes.stitched_history(spark, awkward_market)
    pushed_filters = "".join(re.findall(r"PushedFilters: \[.*?\]", plan_of(history)))
    assert (
        "GreaterThan(date," in pushed_filters
        and "GreaterThanOrEqual(ts," in pushed_filters
    )
    assert_same_rows(history, run_sql(awkward_market, quotes_sql.STITCHED_HISTORY))


def test_trailing_period_filter_is_pushed_down(spark, small_market, plan_of):
    recent_bars = coverage_operators.filter_trailing_period(
        read_table(spark, small_market, "minute_bars"), "ts", day(0), days=1
    )
    assert re.search(
        r"PushedFilters: \[IsNotNull\(ts\), GreaterThanOrEqual\(ts,.*LessThan\(ts,",
        plan_of(recent_bars),
    )


@pytest.mark.parametrize("job", [[]])
def test_cli_help_describes_jobs(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*job, "--help"])
    assert "landing folder" in capsys.readouterr().out or not job
