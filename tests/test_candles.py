"""Tests for reconciling session candles with official daily bars, using hand-computed expected values."""

from marketflow.plans.intraday import candle_reconciliation
from tests.support import assert_same_rows, day, utc_timestamp, write_landing


def test_reconciles_candle_with_official_bar_for_same_date(spark, tmp_path):
    first_ts = utc_timestamp("2024-01-01 04:00")
    second_ts = utc_timestamp("2024-01-01 04:01")
    minute_bars = [
        (1, "A", first_ts, 100.0, 130.0, 99.0, 100.0, 500),
        (2, "A", first_ts, 100.0, 101.0, 99.0, 100.0, 10),
        (3, "A", second_ts, 100.0, 103.0, 100.0, 102.0, 20),
        (4, "B", first_ts, 50.0, 50.0, 39.0, 45.0, 7),
        (5, "NO_BAR_YET", first_ts, 1.0, 1.0, 1.0, 1.0, 1),
    ]
    daily_bars = [
        ("A", day(0), 100.0, 103.0, 98.0, 100.0, 40),
        ("B", day(0), 50.0, 55.0, 40.0, 50.0, 0),
    ]
    report = candle_reconciliation(
        spark, write_landing(tmp_path, minute_bars=minute_bars, stock_prices=daily_bars)
    )
    assert_same_rows(
        report,
        [
            ("A", day(0), 102.0, 100.0, 0.02, 0.75, False),
            ("B", day(0), 45.0, 50.0, -0.1, None, True),
        ],
    )
