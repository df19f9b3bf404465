"""Track each symbol's last accepted (held) value across its polls, for the price guard and the quote and macro caches.

Whether a poll is accepted depends on the last accepted poll, so this is a stateful fold that window functions cannot
express. One task per symbol would put the most skewed symbol, or the single macro key, on one core. Instead:

1. The polls are range-partitioned evenly, so a skewed symbol spans many partitions.
2. An accepted poll overwrites all earlier state. A partition can therefore be summarized without its initial state: by
   its entry candidates, the few polls that could be the first accepted, each with the resulting end state.
3. One pass over a symbol's summaries resolves the initial state of every partition.
4. All partitions are evaluated in parallel, streaming through their rows.

The result is identical to the sequential fold. Steps 2 and 3 run only for symbols that cross a partition boundary.
With a TTL, any poll within one TTL period could be the first accepted, so a densely polled partition has a large summary.
Step 3 reads only its min/max envelope, and loads the full summary if the cache expires within that partition.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    create_map,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from marketflow.functions.dates import to_micros
from marketflow.functions.numbers import JUMP_LIMIT, finite
from marketflow.operators import hold_tasks
from marketflow.operators.hold_tasks import (
    ACCEPTED,
    CACHED,
    HeldState,
    HoldRule,
    BoundaryState,
)
from marketflow.operators.macro import MIN_MACRO_DATES
from marketflow.operators.ordering import PARTITION_ID_COLUMN, ordered_slices
from marketflow.operators.partitions import task_count
from marketflow.sources.scratch import Scratch

cloudpickle.register_pickle_by_value(hold_tasks)

PRICE_GUARD = HoldRule(jump_limit=JUMP_LIMIT)
QUOTE_CACHE = HoldRule(
    jump_limit=JUMP_LIMIT, ttl_micros=to_micros(timedelta(seconds=60))
)
MACRO_CACHE = HoldRule(ttl_micros=to_micros(timedelta(seconds=600)))

EVENT_ORDER = ("ts", "seq")
ARRIVAL_ORDER = ("seq",)

# A symbol with more polls than this is treated as a skewed key and split across tasks.
BUSY_POLLS = 100_000


def to_price_polls(polls: DataFrame) -> DataFrame:
    """Convert requests to per-symbol price polls."""
    return polls.select("symbol", "seq", "ts", finite("price").alias("value"))


def to_macro_polls(polls: DataFrame) -> DataFrame:
    """Convert requests to polls of the macro snapshot shared by all symbols. Downloads with too few rows count as failed."""
    date_count = when(
        col("macro_rows") >= MIN_MACRO_DATES, col("macro_rows").cast("double")
    )
    return polls.select(
        lit("macro").alias("symbol"), "seq", "ts", date_count.alias("value")
    )


def hold_last_accepted(
    polls: DataFrame,
    rule: HoldRule,
    order_by: Sequence[str] = EVENT_ORDER,
    poll_counts: DataFrame | None = None,
) -> DataFrame:
    """Evaluate each symbol's polls against ``rule``, sorted by ``order_by``.

    ``polls`` must have ``symbol``, ``seq``, ``ts`` and ``value`` (null for a failed refresh), and no duplicate rows.
    The result adds each poll's ``outcome`` and the held state after it: ``held_seq``, ``held_ts`` and ``held_value``.
    A rule with ``reset_after`` also adds ``streak``, the number of consecutive rejections.

    If ``poll_counts`` gives an approximate ``count`` per symbol, only skewed symbols are range-partitioned. The others
    are evaluated unsplit after a single shuffle. In this mode, duplicate rows are allowed and are deduplicated.
    """
    if poll_counts is None:
        return _evaluate_partitioned(polls, rule, order_by)
    symbol_hash = xxhash64("symbol")
    total, skewed_hashes = poll_counts.agg(
        F.sum("count"), collect_list(when(col("count") > BUSY_POLLS, symbol_hash))
    ).first()
    unskewed = polls.where(~symbol_hash.isin(skewed_hashes)).repartition(
        task_count(polls.sparkSession, total or 0), "symbol"
    )
    partitioned = _with_epoch_micros(
        unskewed.distinct()
        .sortWithinPartitions("symbol", *order_by)
        .withColumn("slice", lit(0))
    )
    evaluated = _apply_hold_rule(partitioned, rule, {}, polls.columns)
    return (
        evaluated.union(
            _evaluate_partitioned(
                polls.where(symbol_hash.isin(skewed_hashes)).distinct(), rule, order_by
            )
        )
        if skewed_hashes
        else evaluated
    )


def _with_epoch_micros(polls: DataFrame) -> DataFrame:
    return polls.withColumn("time", unix_micros("ts"))


def _evaluate_partitioned(
    polls: DataFrame, rule: HoldRule, order_by: Sequence[str]
) -> DataFrame:
    partitioned = _with_epoch_micros(
        ordered_slices(polls, ["symbol", *order_by]).withColumnRenamed(
            PARTITION_ID_COLUMN, "slice"
        )
    )
    boundaries = _find_partition_boundaries(partitioned)
    if boundaries:
        boundaries = _resolve_boundary_states(partitioned, rule, boundaries)
    return _apply_hold_rule(partitioned, rule, boundaries, polls.columns)


def _apply_hold_rule(
    partitioned: DataFrame,
    rule: HoldRule,
    boundaries: dict[int, BoundaryState],
    columns: list[str],
) -> DataFrame:
    """Evaluate all partitions in parallel (step 4), keeping the given input ``columns``."""
    schema = StructType(
        [*partitioned.schema, *from_arrow_schema(hold_tasks.EVALUATION_COLUMNS)]
    )
    evaluated = partitioned.mapInArrow(
        partial(hold_tasks.judge_slice, rule, boundaries), schema
    )
    held_columns = [
        "held_seq",
        timestamp_micros("held_time").alias("held_ts"),
        "held_value",
    ]
    streak_columns = [] if rule.reset_after is None else [col("streak").cast("int")]
    return evaluated.select(*columns, "outcome", *held_columns, *streak_columns)


def _find_partition_boundaries(partitioned: DataFrame) -> dict[int, BoundaryState]:
    """Find the partitions that continue the previous partition's last symbol. Collects one small row per partition."""
    partition_stats = (
        partitioned.groupBy("slice")
        .agg(F.min("symbol"), F.max(struct("symbol", "time")))
        .collect()
    )
    boundaries, previous = {}, None
    for partition_id, first_symbol, (last_symbol, latest_time) in sorted(
        partition_stats
    ):
        if previous and previous.symbol == first_symbol:
            boundaries[partition_id] = previous
        if previous and previous.symbol == last_symbol:
            latest_time = max(latest_time, previous.latest_time)
        previous = BoundaryState(partition_id, last_symbol, latest_time)
    return boundaries


def _relay(
    summaries: DataFrame, rule: HoldRule, starts: dict[str, HeldState]
) -> list[Row]:
    """Propagate the held state through the summaries (step 3). Collects at most one small row per partition."""
    by_symbol = summaries.select("symbol", "slice", "piece", "openers").repartition(
        "symbol"
    )
    propagate = partial(hold_tasks.relay_summaries, rule, starts)
    return (
        by_symbol.sortWithinPartitions("slice", "piece")
        .mapInArrow(propagate, hold_tasks.END_STATE_SCHEMA)
        .collect()
    )


def _resolve_boundary_states(
    partitioned: DataFrame, rule: HoldRule, boundaries: dict[int, BoundaryState]
) -> dict[int, BoundaryState]:
    """Compute the held state at each partition boundary."""
    polls, held_states, initial_states = (
        partitioned.select("slice", "symbol", "seq", "time", "value"),
        {},
        {},
    )
    with Scratch(partitioned.sparkSession) as scratch:
        summarize = partial(hold_tasks.summarize_slice, rule, boundaries)
        summaries = scratch.table(
            polls.mapInArrow(summarize, hold_tasks.SUMMARY_SCHEMA)
        )
        remaining = envelopes = summaries.withColumn("openers", col("outline"))
        while True:
            end_states = _relay(remaining, rule, initial_states)
            held_states |= {row.slice: HeldState(*row[3:]) for row in end_states}
            if not (
                unresolved := [row for row in end_states if row.waits_for is not None]
            ):
                return {
                    partition_id: state._replace(held=held_states[state.previous_slice])
                    for partition_id, state in boundaries.items()
                }
            initial_states = {row.symbol: held_states[row.slice] for row in unresolved}
            resume_keys = create_map(
                *[
                    lit(item)
                    for row in unresolved
                    for item in (row.symbol, [row.slice, row.waits_for])
                ]
            )
            chunk_key, resume_key = array("slice", "piece"), resume_keys[
                col("symbol")
            ].cast("array<long>")
            full_summaries = summaries.where(
                col("slice").isin([row.slice for row in unresolved])
                & (chunk_key == resume_key)
            )
            remaining = full_summaries.union(envelopes.where(chunk_key > resume_key))


def select_guard_verdicts(
    evaluated: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Select the price guard output from evaluated polls: each poll's ``verdict`` and the resulting ``held_price``."""
    verdict = col("outcome").alias("verdict")
    held_price = col("held_value").alias("held_price")
    return evaluated.select("seq", "symbol", verdict, held_price, *extra_columns)


def cache_status() -> Column:
    """Classify an evaluated poll as ``fresh``, ``cached``, ``stale`` (served an expired value) or ``unavailable``."""
    outcome = col("outcome")
    return (
        when(outcome == ACCEPTED, "fresh")
        .when(outcome == CACHED, "cached")
        .when(col("held_seq").isNotNull(), "stale")
        .otherwise("unavailable")
    )
