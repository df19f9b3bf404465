"""Streaming jobs match their batch equivalents despite restarts, duplicates and late data."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from marketflow.plans import intraday_sql, news_sql, prices_sql, sentiment_sql
from marketflow.streaming import changes, minutes, news, polls, prices, results_sql
from marketflow.streaming.runner import Intake
from tests.support import (
    assert_same_rows,
    day,
    utc_timestamp,
    make_landing_table,
    run_sql,
    write_landing,
    read_written_rows,
)

NOON = utc_timestamp("2025-06-17 06:30")


@pytest.mark.parametrize(
    ("job", "table", "write", "statement"),
    [
        (polls.stream_price_guard, "refused_polls", 2, results_sql.GUARDED_ARRIVALS),
        (
            polls.stream_quote_cache,
            "quote_snapshot_changes",
            2,
            results_sql.QUOTE_SNAPSHOTS,
        ),
        (polls.stream_macro_cache, "macro_cache_carry", 1, results_sql.MACRO_RESPONSES),
        (
            minutes.stream_session_candles,
            "session_candle_changes",
            2,
            intraday_sql.SESSION_CANDLES,
        ),
        (
            news.stream_daily_sentiment,
            "daily_sentiment_changes",
            2,
            sentiment_sql.DAILY_SENTIMENT,
        ),
    ],
    ids=["guard", "quote_cache", "macro_cache", "candles", "sentiment"],
)
def test_mid_batch_restart_does_not_lose_or_duplicate_rows(
    spark, small_market, store_folder, stop_before, job, table, write, statement
):
    intake = Intake(replay_batches=2)
    with stop_before(table, write):
        job(spark, small_market, store_folder, intake=intake)
    assert_same_rows(
        job(spark, small_market, store_folder, intake=intake),
        run_sql(small_market, statement),
    )


def test_streamed_articles_are_written_exactly_once_after_restart(
    spark, small_market, store_folder, stop_before
):
    intake = Intake(replay_batches=2)
    with stop_before("news_articles", write=2):
        news.stream_news_ingest(spark, small_market, store_folder, intake=intake)
    inserted_df = news.stream_news_ingest(
        spark, small_market, store_folder, intake=intake
    )
    assert_same_rows(inserted_df, run_sql(small_market, results_sql.SCORED_ARRIVALS))
    stored_df = spark.read.parquet(f"{store_folder}/news_articles").select("id", "url")
    assert_same_rows(
        stored_df, run_sql(small_market, news_sql.LOADED_ARTICLES).select(["id", "url"])
    )


def test_streamed_quotes_are_upserted_or_rejected_exactly_once_after_restart(
    spark, awkward_market, store_folder, stop_before
):
    intake = Intake(replay_batches=2)
    with stop_before("stock_prices", write=3):
        prices.stream_price_upserts(spark, awkward_market, store_folder, intake=intake)
    bars = prices.stream_price_upserts(
        spark, awkward_market, store_folder, intake=intake
    )
    assert_same_rows(bars, run_sql(awkward_market, prices_sql.LOADED_BARS))
    rejected_df = spark.read.parquet(f"{store_folder}/rejected_quote_log").select(
        "frame_id", "slot", "reason"
    )
    expected_sql = f"SELECT frame_id, slot, status AS reason FROM ({prices_sql.VALIDATED_QUOTES}) WHERE status <> 'ok'"
    assert_same_rows(rejected_df, run_sql(awkward_market, expected_sql))


@pytest.fixture
def deliver(spark, tmp_path, store_folder):
    """Provide a function that writes batches to inbox files, runs the job after each and returns the last result."""

    def run_batches(job, table_name: str, *batches: list, **static_tables):
        source = write_landing(tmp_path / "landing", **static_tables)
        inbox = tmp_path / "inbox"
        inbox.mkdir()
        for batch_index, rows in enumerate(batches):
            pq.write_table(
                make_landing_table(table_name, rows), inbox / f"{batch_index}.parquet"
            )
            result = job(
                spark,
                source,
                store_folder,
                intake=Intake(str(inbox), batch_bytes=2**20),
            )
        return result

    return run_batches


def test_candle_applies_downward_revision_and_ignores_stale_version(deliver):
    def make_bar(seq: int, price: float, volume: int) -> tuple:
        return (seq, "A", NOON, price, price, price, price, volume)

    batches = [make_bar(2, 50.0, 9)], [make_bar(3, 40.0, 4)], [make_bar(1, 99.0, 99)]
    candles = deliver(minutes.stream_session_candles, "minute_bars", *batches)
    assert_same_rows(candles, [("A", NOON.date(), 40.0, 40.0, 40.0, 40.0, 4, 1, NOON)])


def test_late_arriving_stale_download_is_ignored(deliver):
    def make_download(frame_id: int, price: float) -> list:
        quote = {
            "ticker": "A.NS",
            "open": price,
            "high": price,
            "low": price,
            "close": price,
            "volume": 1.0,
        }
        return [(frame_id, NOON, day(0), [quote])]

    batches = make_download(2, 20.0), make_download(1, 10.0)
    bars = deliver(
        prices.stream_price_upserts, "quote_frames", *batches, watchlist=[("A", 1, "")]
    )
    assert_same_rows(bars, [("A", day(0), 20.0, 20.0, 20.0, 20.0, 1)])


def test_price_guard_retains_state_for_symbols_absent_from_batch(deliver):
    first = (1, "A", NOON, 100.0, None)
    failed = (2, "A", utc_timestamp("2025-06-17 08:00"), None, None)
    other = (3, "B", NOON, 7.0, None)
    late = (4, "A", utc_timestamp("2025-06-17 07:00"), 101.0, None)
    spike = (5, "A", utc_timestamp("2025-06-17 08:00"), 150.0, None)
    result_df = deliver(
        polls.stream_price_guard,
        "quote_polls",
        [first, failed],
        [failed, other],
        [first, late, spike],
    )
    expected = [
        (1, "A", "accepted", 100.0),
        (2, "A", "failed", 100.0),
        (3, "B", "accepted", 7.0),
    ]
    assert_same_rows(
        result_df, [*expected, (4, "A", "late", 100.0), (5, "A", "rejected", 100.0)]
    )


def write_to_inbox(inbox: Path, file_stem: str, table_name: str, rows: list) -> Intake:
    inbox.mkdir(exist_ok=True)
    pq.write_table(make_landing_table(table_name, rows), inbox / f"{file_stem}.parquet")
    return Intake(str(inbox), batch_bytes=1)


def test_price_guard_processes_interleaved_files_and_skips_late_or_duplicate_polls(
    spark, tmp_path, store_folder
):
    source = write_landing(tmp_path / "landing")
    inbox = tmp_path / "inbox"
    for first_seq in (10, 11):
        intake = write_to_inbox(
            inbox,
            str(first_seq),
            "quote_polls",
            [(seq, "A", NOON, 9.0, None) for seq in range(first_seq, 110, 2)],
        )
    assert (
        polls.stream_price_guard(spark, source, store_folder, intake=intake).count()
        == 100
    )
    write_to_inbox(
        inbox,
        "late",
        "quote_polls",
        [(seq, "A", NOON, 9.0, None) for seq in (5, 109, 110)],
    )
    assert (
        polls.stream_price_guard(spark, source, store_folder, intake=intake).count()
        == 101
    )
    skipped = read_written_rows(store_folder, "price_guard_skipped").select(
        ["seq", "reason"]
    )
    assert_same_rows(skipped, [(5, "repeat_or_out_of_order"), (109, "repeat")])


def test_batch_writes_only_updated_symbols_and_state_survives_compaction(
    deliver, store_folder, monkeypatch
):
    monkeypatch.setattr(changes, "RESTATE_EVERY", 2)
    batches = [[(1, "A", NOON, 1.0, None), (2, "B", NOON, 2.0, None)]]
    batches += [[(seq, symbol, NOON, 5.0, None)] for seq, symbol in enumerate("AAB", 3)]
    snapshots = deliver(polls.stream_quote_cache, "quote_polls", *batches)
    assert_same_rows(
        snapshots, [("A", 1.0, NOON, 1, 2, 0, 0), ("B", 2.0, NOON, 1, 1, 0, 0)]
    )
    for table_name in ("quote_snapshot_changes", "quote_cache_carry"):
        assert [
            read_written_rows(store_folder, f"{table_name}/batch={n}")[
                "symbol"
            ].to_pylist()
            for n in (1, 3)
        ] == [["A"], ["B"]]


def test_stream_uses_rocksdb_state_store(deliver, store_folder):
    deliver(
        news.stream_daily_sentiment,
        "news_articles",
        [(1, "A", "t", NOON, "s", "u", 0.5)],
    )
    assert (
        "RocksDBStateStoreProvider"
        in Path(store_folder, "checkpoints/daily_sentiment/offsets/0").read_text()
    )
