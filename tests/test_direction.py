"""Tests for the direction model: train/validation splits, hyperparameter search, training and serving."""

import inspect
import json
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from marketflow import cli
from marketflow.operators import labels, ordering
from marketflow.operators.features import training_table
from marketflow.plans.quotes import current_quotes, live_features
from marketflow.streaming.context import stream_live_context
from marketflow.streaming.minutes import stream_live_signals
from tests.support import assert_same_rows, day, records, run_sql, write_landing


def test_row_numbers_and_running_totals_are_global_across_slices(spark, many_slices):
    df = spark.createDataFrame(
        [(n * 37 % 101, 2) for n in range(101)], "key long, weight long"
    )
    numbered_df, count = ordering.number_rows(df, ["key"], "place")
    running_total_df, total = ordering.with_running_total(
        numbered_df, ["key"], "weight", "so_far"
    )
    assert (count, total) == (101, 202)
    assert_same_rows(
        running_total_df, [(key, 2, key + 1, 2 * key + 2) for key in range(101)]
    )


def test_position_split_holds_out_last_symbol_and_date_split_holds_out_last_dates(
    spark, many_slices
):
    bars = [(symbol, day(n), 1.0) for symbol in "ABCDE" for n in range(10)]
    df, _ = labels.with_row_numbers(
        labels.with_labels(spark.createDataFrame(bars, ["symbol", "date", "close"]))
    )
    rows = records(
        df.withColumns(
            {"split": labels.position_split(df), "by_date": labels.date_split(df)}
        )
    )
    assert all((row["split"] == "validation") == (row["symbol"] == "E") for row in rows)
    assert all(
        (row["by_date"] == "validation") == (row["date"] >= day(8)) for row in rows
    )
    assert sorted(row["row_no"] for row in rows) == list(range(1, 51))


def test_calibration_groups_signals_by_side_and_confidence(spark):
    scored = [(0.61, 1), (0.63, 0), (0.38, 0), (1.0, 1), (0.5, 1), (None, 1)]
    buys = [("BUY", 60, 2, 0.62, 0.5), ("BUY", 95, 1, 1.0, 1.0)]
    sells = [("SELL", 50, 1, 0.5, 0.0), ("SELL", 60, 1, 0.62, 1.0)]
    assert_same_rows(
        labels.calibration(spark.createDataFrame(scored, "p_up double, target int")),
        buys + sells,
    )


@pytest.fixture
def guarded_market(awkward_market, tmp_path) -> tuple[str, dict]:
    """Filter minute bars with a sequential price guard; return the landing folder and dropped counts per symbol."""
    bars = run_sql(awkward_market, "SELECT DISTINCT * FROM minute_bars ORDER BY seq")
    last_accepted = {}
    dropped_counts = {}
    keep_mask = []
    for bar in records(bars):
        symbol = bar["symbol"]
        close = bar["close"]
        baseline = last_accepted.get(bar["symbol"], 0)
        is_finite = close is not None and abs(close) < float("inf")
        keep_mask.append(
            is_finite and not (baseline > 0 and abs(close - baseline) / baseline > 0.2)
        )
        last_accepted[symbol] = close if keep_mask[-1] else baseline
        dropped_counts[symbol] = dropped_counts.get(symbol, 0) + (not keep_mask[-1])
    landing_dir = write_landing(
        tmp_path, awkward_market, watchlist=[("ONLYMINUTES", 0, None)]
    )
    pq.write_table(bars.filter(keep_mask), tmp_path / "minute_bars.parquet")
    return landing_dir, dropped_counts


def test_live_context_uses_stored_history_when_stream_is_empty(spark, tmp_path):
    source = write_landing(
        tmp_path, stock_prices=[("A", day(n), 1.0, 1.0, 1.0, 2.0, 1) for n in range(50)]
    )
    result_df = stream_live_context(spark, source).select(
        "symbol", "price", "price_source", "prediction"
    )
    assert_same_rows(result_df, [("A", 2.0, "daily", None)])


def test_all_jobs_default_to_full_tree_count():
    parameters = [
        parameter
        for job in cli.discover_jobs().values()
        for parameter in inspect.signature(job).parameters.values()
    ]
    assert {(p.name, p.default) for p in parameters if "trees" in p.name} == {
        ("trees", 100),
        ("max_trees", 500),
    }
