"""Persist the state of :mod:`marketflow.operators.holds` across micro-batches.

Spark's keyed streaming state would send all of a key's rows in a batch to one task, and the macro cache has a single
key. Instead, each micro-batch runs the parallel batch operator, initialized from one state row per symbol in the batch.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from marketflow.operators.hold_tasks import HoldRule
from marketflow.operators.holds import ARRIVAL_ORDER, hold_last_accepted
from marketflow.operators.lookups import join_lookup
from marketflow.schemas import DOUBLE, INSTANT, LONG, STRING, struct_of
from marketflow.session import cached, run_concurrently, materialize
from marketflow.sources.store import Store
from marketflow.streaming.changes import BatchTable, SymbolState

_POLL_SCHEMA = struct_of(seq=LONG, ts=INSTANT, value=DOUBLE)

# Replaying two polls restores a symbol's state: the last accepted poll (held), and a synthetic failed poll with the
# maximum seq and timestamp so far (seen).
_STATE_SCHEMA = struct_of(symbol=STRING, held=_POLL_SCHEMA, seen=_POLL_SCHEMA)


@contextmanager
def judge_batch(
    store: Store, name: str, rule: HoldRule, polls: DataFrame, batch: int
) -> Iterator[DataFrame]:
    """Apply ``rule`` to a batch of polls, resuming from the saved state of the stream ``name``.

    Yields the result, cached for the duration of the ``with`` block.

    Decisions are final, so a poll is skipped unless its ``seq`` exceeds the highest already processed for its symbol.
    Skipped polls are written to ``<name>_skipped`` with a ``reason`` and that high-water mark as ``last_seq``.
    """
    state = SymbolState(store, f"{name}_carry", _STATE_SCHEMA)
    symbol_counts = materialize(polls.groupBy("symbol").count())
    state_df = materialize(state.before(batch, symbol_counts))
    joined_df = join_lookup(
        polls, state_df, "symbol", "left", salt_by="seq"
    ).withColumn("last_seq", col("seen.seq"))
    is_stale = coalesce(col("seq") <= col("last_seq"), lit(False))
    reason = (
        when(col("seq") == col("last_seq"), "repeat")
        .otherwise("repeat_or_out_of_order")
        .alias("reason")
    )
    skipped_df = (
        joined_df.filter(is_stale).select(*polls.columns, reason, "last_seq").distinct()
    )

    new_df = (
        joined_df.filter(~is_stale)
        .select(polls.columns)
        .withColumn("is_new", lit(True))
    )
    restored_df = state_df.select("symbol", inline(array("held", "seen"))).dropna(
        subset="seq"
    )
    combined_df = new_df.unionByName(restored_df, allowMissingColumns=True)
    last_accepted = F.max(struct("held_seq", "held_ts", "held_value")).cast(
        _POLL_SCHEMA
    )
    max_seen = struct(F.max("seq"), F.max("ts"), lit(None)).cast(_POLL_SCHEMA)
    with cached(
        hold_last_accepted(combined_df, rule, ARRIVAL_ORDER, symbol_counts)
    ) as result_df:
        run_concurrently(
            store.spark,
            lambda: BatchTable(store, f"{name}_skipped", skipped_df.schema).write(
                skipped_df, batch
            ),
            lambda: state.write(
                result_df.groupBy("symbol").agg(
                    last_accepted.alias("held"), max_seen.alias("seen")
                ),
                batch,
            ),
        )
        yield result_df.filter("is_new").drop("is_new")
