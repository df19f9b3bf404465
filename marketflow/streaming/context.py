"""Compute live features and signals from streams of daily downloads, macro closes and minute bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, struct
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from marketflow.functions.signals import signal_columns
from marketflow.models.direction import DEFAULT_TREES
from marketflow.operators import macro, prices, quotes
from marketflow.plans.direction import saved_direction_model
from marketflow.plans.prices import merge_quotes
from marketflow.schemas import (
    BAR_KEY,
    DATE,
    DOUBLE,
    INT,
    LONG,
    MACRO_CLOSES,
    MODEL_FEATURES,
    STOCK_PRICES,
    STRING,
    TRAINING_TABLE,
    struct_of,
)
from marketflow.session import run_concurrently, materialize
from marketflow.sources.landing import Source
from marketflow.sources.store import Store
from marketflow.sources.tables import Table
from marketflow.streaming.changes import BatchTable, SymbolState
from marketflow.streaming.minutes import GuardedCandles
from marketflow.streaming.runner import Intake, foreach_batch_sink, run_stream

_INPUT_TABLES = ["quote_frames", "macro_closes", "minute_bars"]
_LATEST_QUOTES_SCHEMA = StructType([*struct_of(frame_id=LONG, slot=INT), *STOCK_PRICES])
_LIVE_ROWS_SCHEMA = struct_of(
    symbol=STRING,
    date=DATE,
    price=DOUBLE,
    price_source=STRING,
    **{name: TRAINING_TABLE[name].dataType for name in MODEL_FEATURES},
    prediction=STRING,
    confidence=DOUBLE,
    bars=LONG,
)


def _upsert_downloads(store: Store, frames: DataFrame, batch: int) -> DataFrame:
    """Upsert downloads into the price table and return the symbols with valid quotes.

    The latest quote for each bar is persisted, so a late-arriving older download cannot overwrite a newer one.
    """
    raw_df = prices.explode_quotes(frames.dropDuplicates(["frame_id"]))
    validated_df = materialize(prices.validate_quotes(raw_df, store.read("watchlist")))
    valid_df = prices.get_valid_quotes(validated_df)
    rejected_df = prices.get_rejected_quotes(validated_df)
    BatchTable(store, "live_context_rejected_quotes", rejected_df.schema).write(
        rejected_df, batch
    )
    table = store.dated_table("live_context_quotes", _LATEST_QUOTES_SCHEMA)
    if partitions := table.partitions_of(valid_df):
        existing_df = table.read(partitions).join(valid_df, BAR_KEY, "left_semi")
        latest_df = materialize(
            prices.get_latest_quotes(valid_df.unionByName(existing_df))
        )
        run_concurrently(
            store.spark,
            lambda: table.upsert(latest_df, BAR_KEY),
            lambda: merge_quotes(store, latest_df),
        )
    return valid_df.select("symbol")


def _merge_macro_closes(table: Table, closes: DataFrame) -> bool:
    """Upsert tracked macro closes and return whether there were any.

    The table holds only four series, so it is small enough to overwrite in full.
    """
    new_df = macro.filter_tracked_closes(closes)
    key = ["series", "date"]
    if has_new_closes := not new_df.isEmpty():
        table.overwrite(
            table.read()
            .join(new_df, key, "left_anti")
            .union(new_df.groupBy(key).agg(F.max("close")))
        )
    return has_new_closes


def stream_live_context(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    intake: Intake = Intake(),
    trees: int = DEFAULT_TREES,
) -> DataFrame:
    """Stream downloads, macro closes and minute bars together, and return each symbol's features and signal.

    The inbox has the subdirectories ``quote_frames``, ``macro_closes`` and ``minute_bars``. Downloads are upserted into
    the price table, where an official bar takes precedence over the live candle for the same session. Each batch writes
    its affected symbols to ``live_context_changes``: those with new quotes or minute bars, or all symbols if the batch
    contains a macro close. The model is loaded once at startup; if the store has none, one is trained with ``trees``
    trees.
    """
    store = Store(spark, source, output)
    model = saved_direction_model(store, trees)
    candles = GuardedCandles(store, "live_context")
    state = SymbolState(store, "live_context_changes", _LIVE_ROWS_SCHEMA)
    macro_table = store.table("live_context_closes", MACRO_CLOSES)

    def compute_signals(batch: int, symbols: DataFrame | None = None) -> DataFrame:
        bars = (
            store.bars()
            if symbols is None
            else store.bars().join(symbols, "symbol", "left_semi")
        )
        latest_df = quotes.get_latest_state(
            quotes.append_live_candle(
                bars, candles.before(batch + 1, symbols).dropna(subset="date")
            )
        )
        scored_df = model.score(
            quotes.with_live_inputs(latest_df, macro.snapshot(macro_table.read()))
        )
        return scored_df.withColumns(signal_columns()).to(_LIVE_ROWS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        frames, closes, minute_bars = (
            batch_df.filter(isnotnull(name)).select(f"{name}.*")
            for name in _INPUT_TABLES
        )
        quote_symbols, has_new_closes, candle_symbols = run_concurrently(
            spark,
            lambda: _upsert_downloads(store, frames, batch),
            lambda: _merge_macro_closes(macro_table, closes),
            lambda: candles.add(minute_bars, batch).select("symbol"),
        )
        full_refresh = has_new_closes or batch == 0
        state.write(
            compute_signals(
                batch,
                (
                    None
                    if full_refresh
                    else quote_symbols.union(candle_symbols).distinct()
                ),
            ),
            batch,
        )

    def build_writer(*streams: DataFrame) -> DataStreamWriter:
        frames, closes, minute_bars = (
            df.select(struct("*").alias(name))
            for name, df in zip(_INPUT_TABLES, streams)
        )
        return foreach_batch_sink(
            frames.unionByName(closes, True).unionByName(minute_bars, True),
            process_batch,
        )

    run_stream(store, _INPUT_TABLES, intake.undivided(), {"live_context": build_writer})
    return quotes.filter_sufficient_history(
        state.now() if state.has_batch(0) else compute_signals(-1)
    ).drop("bars")
