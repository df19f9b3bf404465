"""Tests that a micro-batch incurs slicing and compaction overhead only for hot symbols."""

from datetime import timedelta
from unittest import mock

import pytest

from marketflow.operators import holds, partitions
from marketflow.operators.candles import session_candles
from marketflow.sources.store import Store
from marketflow.streaming import minutes
from marketflow.streaming.holds import judge_batch
from tests.support import assert_same_rows, utc_timestamp, read_written_rows


def test_only_hot_symbols_are_sliced_and_outcomes_match_batch_mode(
    spark, store_folder, monkeypatch, many_slices
):
    monkeypatch.setattr(holds, "BUSY_POLLS", 50)
    polls = spark.range(120).selectExpr(
        "if(id % 3 = 0, string(id % 4), 'BUSY') AS symbol",
        "id AS seq",
        "timestamp_seconds(id) AS ts",
        "double(100 + id * 37 % 60) AS value",
    )
    expected = holds.hold_last_accepted(
        polls, holds.PRICE_GUARD, holds.ARRIVAL_ORDER
    ).toArrow()
    store = Store(spark, store_folder, store_folder)
    with mock.patch.object(
        holds, "ordered_slices", wraps=holds.ordered_slices
    ) as ordered_slices_spy:
        with judge_batch(
            store, "guard", holds.PRICE_GUARD, polls.union(polls), 0
        ) as result_df:
            assert_same_rows(result_df, expected)
    assert ordered_slices_spy.call_args.args[0].select(
        "symbol"
    ).distinct().collect() == [("BUSY",)]


@pytest.mark.parametrize("least_file_rows", [1, 10_000])
def test_only_large_sessions_are_compacted(
    spark, frame, store_folder, monkeypatch, least_file_rows
):
    monkeypatch.setattr(minutes, "LEAST_FILE_ROWS", least_file_rows)
    monkeypatch.setattr(partitions, "TASK_ROWS", 100)
    start = utc_timestamp("2024-01-02 04:00")
    rows = [
        (
            seq,
            "BUSY" if seq < 1_500 else "QUIET",
            start + timedelta(minutes=seq % 5),
            *[float(seq % 97)] * 4,
            seq,
        )
        for seq in range(1_700)
    ]
    bars = frame("minute_bars", rows)
    candles = minutes.update_session_candles(
        Store(spark, store_folder, store_folder), "live", bars, 0
    )
    assert_same_rows(candles, session_candles(bars).toArrow())
    assert read_written_rows(store_folder, "live_minutes").num_rows == 5 + 200
