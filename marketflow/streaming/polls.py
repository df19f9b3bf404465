"""Streaming jobs that apply the price guard, quote cache and macro cache to live requests.

A request that arrives after a later one for the same symbol was processed is written to ``<stream>_skipped``.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, max_by, struct, zeroifnull

from marketflow.operators import holds
from marketflow.operators.hold_tasks import ACCEPTED
from marketflow.schemas import DOUBLE, INSTANT, LONG, STRING, struct_of
from marketflow.sources.landing import Source
from marketflow.sources.store import Store
from marketflow.streaming.changes import BatchTable, SymbolState
from marketflow.streaming.holds import judge_batch
from marketflow.streaming.runner import (
    BatchHandler,
    Intake,
    foreach_batch_sink,
    run_stream,
)

_CACHE_STATUSES = ["fresh", "cached", "stale", "unavailable"]

_GUARDED_PRICES_SCHEMA = struct_of(
    seq=LONG, symbol=STRING, verdict=STRING, held_price=DOUBLE, ts=INSTANT, price=DOUBLE
)
_SNAPSHOTS_SCHEMA = struct_of(
    symbol=STRING,
    price=DOUBLE,
    accepted_at=INSTANT,
    **dict.fromkeys(_CACHE_STATUSES, LONG),
)
_MACRO_RESPONSES_SCHEMA = struct_of(seq=LONG, status=STRING, snapshot_seq=LONG)


def _run_poll_stream(
    store: Store, name: str, intake: Intake, handler: BatchHandler
) -> None:
    run_stream(
        store,
        ["quote_polls"],
        intake.undivided(),
        {name: lambda requests: foreach_batch_sink(requests, handler)},
    )


def stream_price_guard(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    intake: Intake = Intake(),
) -> DataFrame:
    """Check a stream of prices for jumps and return the verdict for each poll.

    Accepted prices are appended to ``accepted_prices``; rejected, failed and late polls to ``refused_polls``.
    """
    store = Store(spark, source, output)
    accepted_table, refused_table = (
        BatchTable(store, name, _GUARDED_PRICES_SCHEMA)
        for name in ("accepted_prices", "refused_polls")
    )

    def process_batch(requests: DataFrame, batch: int) -> None:
        rule = replace(holds.PRICE_GUARD, flag_late=True)
        with judge_batch(
            store, "price_guard", rule, holds.to_price_polls(requests), batch
        ) as evaluated:
            verdicts = holds.select_guard_verdicts(
                evaluated, "ts", col("value").alias("price")
            )
            accepted_table.write(verdicts.filter(col("verdict") == ACCEPTED), batch)
            refused_table.write(verdicts.filter(col("verdict") != ACCEPTED), batch)

    _run_poll_stream(store, "price_guard", intake, process_batch)
    return accepted_table.read().union(refused_table.read()).drop("ts", "price")


def stream_quote_cache(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    intake: Intake = Intake(),
) -> DataFrame:
    """Consume a stream of requests and return each symbol's last accepted price and request counts by cache status.

    Each batch writes the snapshots of its symbols to ``quote_snapshot_changes``.
    """
    store = Store(spark, source, output)
    snapshots = SymbolState(store, "quote_snapshot_changes", _SNAPSHOTS_SCHEMA)

    def process_batch(requests: DataFrame, batch: int) -> None:
        with judge_batch(
            store,
            "quote_cache",
            holds.QUOTE_CACHE,
            holds.to_price_polls(requests),
            batch,
        ) as evaluated:
            batch_summary = evaluated.groupBy("symbol").agg(
                max_by("held_value", "seq").alias("price"),
                max_by("held_ts", "seq").alias("accepted_at"),
                *[
                    count_if(holds.cache_status() == status).alias(status)
                    for status in _CACHE_STATUSES
                ],
            )
            previous_counts = snapshots.before(batch, batch_summary).select(
                "symbol", struct(*_CACHE_STATUSES).alias("earlier")
            )
            totals = {
                status: col(status) + zeroifnull(f"earlier.{status}")
                for status in _CACHE_STATUSES
            }
            snapshots.write(
                batch_summary.join(previous_counts, "symbol", "left").withColumns(
                    totals
                ),
                batch,
            )

    _run_poll_stream(store, "quote_cache", intake, process_batch)
    return snapshots.now()


def stream_macro_cache(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    intake: Intake = Intake(),
) -> DataFrame:
    """Record the macro snapshot served for each request in ``macro_answers``.

    All symbols share one snapshot. It is refreshed at most every ten minutes, and kept when a refresh fails.
    """
    store = Store(spark, source, output)
    responses = BatchTable(store, "macro_answers", _MACRO_RESPONSES_SCHEMA)

    def process_batch(requests: DataFrame, batch: int) -> None:
        with judge_batch(
            store,
            "macro_cache",
            holds.MACRO_CACHE,
            holds.to_macro_polls(requests),
            batch,
        ) as evaluated:
            response_columns = {
                "status": holds.cache_status(),
                "snapshot_seq": col("held_seq"),
            }
            responses.write(evaluated.withColumns(response_columns), batch)

    _run_poll_stream(store, "macro_cache", intake, process_batch)
    return responses.read()
