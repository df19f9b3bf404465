"""Running candles and live signals from a stream of minute bars."""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    lit,
    max_by,
    octet_length,
    size,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from marketflow.functions.dates import to_local_date, day_number
from marketflow.functions.numbers import finite
from marketflow.models.direction import DEFAULT_TREES
from marketflow.operators import holds, macro, quotes
from marketflow.operators.candles import deduplicate_minutes, session_candles
from marketflow.operators.hold_tasks import ACCEPTED
from marketflow.operators.lookups import broadcast_if_small, split_by_key_range
from marketflow.operators.partitions import partition_by_symbol, task_count
from marketflow.plans.direction import saved_direction_model
from marketflow.schemas import (
    BAR_KEY,
    DOUBLE,
    INSTANT,
    LONG,
    MINUTE_BARS,
    STOCK_PRICES,
    STRING,
    struct_of,
)
from marketflow.session import run_concurrently, materialize
from marketflow.sources.files import create_small_dataframe
from marketflow.sources.landing import Source
from marketflow.sources.store import Store
from marketflow.sources.tables import LEAST_FILE_ROWS, Table
from marketflow.streaming.changes import BatchTable, SymbolState
from marketflow.streaming.holds import judge_batch
from marketflow.streaming.runner import Intake, foreach_batch_sink, run_stream

_MINUTES_PER_DAY = 1_440

_CANDLES_SCHEMA = StructType([*STOCK_PRICES, *struct_of(bars=LONG, last_ts=INSTANT)])
_LATEST_CANDLES_SCHEMA = StructType([*STOCK_PRICES, *struct_of(dropped_bars=LONG)])
_SIGNALS_SCHEMA = struct_of(
    symbol=STRING,
    dropped_bars=LONG,
    status=STRING,
    current_price=DOUBLE,
    prediction=STRING,
    confidence=DOUBLE,
    **dict.fromkeys(quotes.DAY_STATS, DOUBLE),
)


def _store_minute_bars(
    minutes: Table, bars: DataFrame, session_counts: DataFrame, batch: int
) -> None:
    """Write a batch of minute bars, deduplicating any session that has more bars than there are minutes in a day."""
    oversized_sessions = broadcast_if_small(
        session_counts.filter(col("count") > _MINUTES_PER_DAY), octet_length("symbol")
    )
    deduplicated_bars, other_bars = (
        df.select(*MINUTE_BARS.names, lit(batch).alias("batch"))
        for df in (
            deduplicate_minutes(bars.join(oversized_sessions, BAR_KEY, "semi")),
            bars.join(oversized_sessions, BAR_KEY, "anti"),
        )
    )
    row_count, day_count = session_counts.agg(
        zeroifnull(F.sum("count")), size(collect_set("date"))
    ).first()
    if row_count > LEAST_FILE_ROWS * task_count(minutes.spark, row_count) * day_count:
        minutes.replace_partitions(deduplicated_bars, grouped=other_bars)
    else:
        minutes.replace_partitions(deduplicated_bars.union(other_bars))


def update_session_candles(
    store: Store, name: str, bars: DataFrame, batch: int, newest_only: bool = False
) -> DataFrame:
    """Add a batch of minute bars to ``<name>_minutes`` and return the candles of the affected sessions.

    A revised bar can lower a high or a volume, which a running aggregate cannot retract, so the candles are recomputed.
    Minute bars are partitioned by day, and only the affected days and symbol range are scanned. ``newest_only`` returns
    only the latest affected session per symbol.
    """
    schema = StructType([*MINUTE_BARS, *struct_of(batch=LONG)])
    minutes = store.table(
        f"{name}_minutes",
        schema,
        {"day": day_number(to_local_date("ts")), "batch": col("batch")},
    )
    bars = bars.withColumn("date", to_local_date("ts"))
    session_counts = materialize(bars.groupBy(*BAR_KEY).count())
    target_sessions = (
        session_counts.groupBy("symbol").agg(F.max("date").alias("date"))
        if newest_only
        else session_counts
    )
    _, (days, min_symbol, max_symbol) = run_concurrently(
        store.spark,
        lambda: _store_minute_bars(minutes, bars, session_counts, batch),
        lambda: target_sessions.agg(
            collect_set(day_number("date")), F.min("symbol"), F.max("symbol")
        ).first(),
    )
    stored_bars = (
        minutes.read(days)
        .filter(col("symbol").between(min_symbol, max_symbol))
        .withColumn("date", to_local_date("ts"))
    )
    bars_in_range, _ = split_by_key_range(stored_bars, target_sessions, BAR_KEY)
    return session_candles(
        partition_by_symbol(bars_in_range, bars_in_range.count())
    ).join(target_sessions, BAR_KEY, "left_semi")


class GuardedCandles(SymbolState):
    """Per-symbol state: the latest candle built from bars that pass the price guard, and the count of dropped bars."""

    def __init__(self, store: Store, name: str):
        super().__init__(store, f"{name}_candles", _LATEST_CANDLES_SCHEMA)
        self._store, self._name = store, name

    def add(self, bars: DataFrame, batch: int) -> DataFrame:
        """Process a batch of minute bars and return the updated state of its symbols."""
        polls = bars.withColumn("value", finite("close"))
        is_accepted = col("outcome") == ACCEPTED
        latest_candle = max_by(
            struct(*STOCK_PRICES.names), struct("date", "is_new")
        ).alias("candle")
        with judge_batch(
            self._store, self._name, holds.PRICE_GUARD, polls, batch
        ) as evaluated:
            dropped_counts = materialize(
                evaluated.groupBy("symbol").agg(
                    count_if(~is_accepted).alias("dropped_bars")
                )
            )
            updated_candles = update_session_candles(
                self._store,
                self._name,
                evaluated.filter(is_accepted),
                batch,
                newest_only=True,
            )
            candles = updated_candles.withColumn("is_new", lit(True)).unionByName(
                self.before(batch, dropped_counts), True
            )
            combined = candles.unionByName(dropped_counts, True)
            new_state = combined.groupBy("symbol").agg(
                latest_candle, F.sum("dropped_bars").alias("dropped_bars")
            )
            self.write(new_state.select("candle.*", "dropped_bars"), batch)
        return self.read(range(batch, batch + 1))


class _DailyContextCache:
    """Cache of the daily history (one row per symbol) and the macro snapshot, recomputed only after a load."""

    def __init__(self, store: Store):
        self._store, self.version = store, None
        self.refresh()

    def refresh(self) -> None:
        """Reload if the daily bars or macro closes changed. ``version`` is a hash of their file names."""
        bars = self._store.bars()
        closes = self._store.read("macro_closes")
        version = sha256(
            "\n".join(sorted([*bars.inputFiles(), *closes.inputFiles()])).encode()
        ).hexdigest()
        if version != self.version:
            self.official, self.snapshot = run_concurrently(
                self._store.spark,
                lambda: materialize(quotes.get_official_state(bars)),
                lambda: materialize(macro.snapshot(closes)),
            )
            self.version = version


def stream_session_candles(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    intake: Intake = Intake(),
) -> DataFrame:
    """Consume a stream of possibly out-of-order minute bars and return every symbol's session candles.

    Each batch writes its updated candles to ``session_candle_changes``.
    """
    store = Store(spark, source, output)
    changes = BatchTable(store, "session_candle_changes", _CANDLES_SCHEMA)

    def process_batch(bars: DataFrame, batch: int) -> None:
        changes.write(
            update_session_candles(store, "session_candles", bars, batch), batch
        )

    run_stream(
        store,
        ["minute_bars"],
        intake,
        {"session_candles": lambda bars: foreach_batch_sink(bars, process_batch)},
    )
    return changes.current(BAR_KEY)


def stream_live_signals(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    intake: Intake = Intake(),
    trees: int = DEFAULT_TREES,
) -> DataFrame:
    """Consume a stream of minute bars and return the current signal for each of its symbols.

    Each bar is checked by the price guard, accepted bars update the running candles, and the symbols in the batch are
    rescored and written to ``signal_changes``. The daily history is pre-aggregated to one row per symbol, so batches
    do not scan it. After a load of daily bars or macro closes, the next batch reloads them and rescores all symbols.
    The model is loaded once at startup; if the store has none, one is trained with ``trees`` trees.
    """
    store = Store(spark, source, output)
    model, daily_context = run_concurrently(
        spark,
        lambda: saved_direction_model(store, trees),
        lambda: _DailyContextCache(store),
    )
    candles = GuardedCandles(store, "live_signals")
    signals = SymbolState(store, "signal_changes", _SIGNALS_SCHEMA)
    version_table = store.table("signal_context", struct_of(version=STRING))

    def process_batch(bars: DataFrame, batch: int) -> None:
        candles_to_score, _ = run_concurrently(
            spark, lambda: candles.add(bars, batch), daily_context.refresh
        )
        if context_changed := version_table.read().collect() != [
            (daily_context.version,)
        ]:
            candles_to_score = candles.before(batch + 1)
        inputs = quotes.with_live_inputs(
            quotes.advance_state(daily_context.official, candles_to_score),
            daily_context.snapshot,
        )
        signals.write(
            quotes.build_signal_board(
                candles_to_score.select("symbol", "dropped_bars"), model.score(inputs)
            ),
            batch,
        )
        if context_changed:
            version_table.overwrite(
                create_small_dataframe(
                    spark, [(daily_context.version,)], version_table.schema
                )
            )

    run_stream(
        store,
        ["minute_bars"],
        intake.undivided(),
        {"live_signals": lambda bars: foreach_batch_sink(bars, process_batch)},
    )
    return signals.now()
