"""Executor-side steps of :mod:`marketflow.operators.holds`, operating on Arrow batches.

This module is pickled by value and sent to the workers, so it imports nothing from the rest of the package.

In the schemas, ``slice`` is a range partition ID and ``piece`` is a chunk ID within that partition. ``openers`` holds a
chunk's entry candidates (polls that could be the first accepted), and ``outline`` holds their min/max envelope, or the
candidates themselves if there are few.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

ACCEPTED = "accepted"
RESET = "reset"
CACHED = "cached"
LATE = "late"
FAILED = "failed"
REJECTED = "rejected"

EVALUATION_COLUMNS = pa.schema(
    {
        "outcome": "string",
        "held_seq": "int64",
        "held_time": "int64",
        "held_value": "double",
        "streak": "int64",
    }
)
_HELD_STATE_SCHEMA = "seq long, time long, value double, streak long"
_ENTRY_CANDIDATES_TYPE = (
    f"array<struct<time long, value double, exit struct<{_HELD_STATE_SCHEMA}>>>"
)
SUMMARY_SCHEMA = f"symbol string, slice long, piece long, openers {_ENTRY_CANDIDATES_TYPE}, outline {_ENTRY_CANDIDATES_TYPE}"
END_STATE_SCHEMA = f"symbol string, slice long, waits_for long, {_HELD_STATE_SCHEMA}"

# A chunk with more entry candidates gets an envelope, and its candidates are read only if one of them may be accepted.
MAX_OUTLINE = 64

# Number of Arrow batches a task summarizes at once, which bounds its memory usage.
_BATCHES_PER_PIECE = 25
_NEARBY = 16
_MIN_TIMESTAMP = np.iinfo(np.int64).min

Batches = Iterator[pa.RecordBatch]


class HeldState(NamedTuple):
    """The last accepted poll, if any, and the number of polls rejected since."""

    seq: int | None = None
    time: int | None = None
    value: float | None = None
    streak: int = 0


class BoundaryState(NamedTuple):
    """The initial state of a partition whose first symbol continues from an earlier partition."""

    previous_slice: int
    symbol: str
    latest_time: int
    held: HeldState = HeldState()


@dataclass(frozen=True)
class HoldRule:
    """The conditions under which a polled value replaces the held value.

    Attributes:
        jump_limit: reject a value whose relative change from a positive held value exceeds this fraction.
        ttl_micros: serve the held value, ignoring new polls, until it reaches this age.
        reset_after: accept a jump after this many consecutive rejections.
        flag_late: ignore a poll that is older than a previously seen poll.
    """

    jump_limit: float | None = None
    ttl_micros: int | None = None
    reset_after: int | None = None
    flag_late: bool = False

    def __post_init__(self):
        if self.jump_limit is not None and not 0 < self.jump_limit < 1:
            raise ValueError("jump_limit must lie between 0 and 1")
        if self.ttl_micros is not None and self.reset_after is not None:
            raise ValueError("a rule takes a time to live or a reset, not both")

    def expired(self, held_time, times: np.ndarray) -> np.ndarray:
        """Return a mask of the ``times`` at which a value accepted at ``held_time`` has expired."""
        return (
            np.full(len(times), True)
            if self.ttl_micros is None
            else times - held_time >= self.ttl_micros
        )

    def plausible(self, base, values: np.ndarray) -> np.ndarray:
        """Return a mask of the ``values`` within the jump limit of ``base``."""
        if self.jump_limit is None:
            return np.full(len(values), True)
        with np.errstate(all="ignore"):
            return (base <= 0) | (abs(values - base) / base <= self.jump_limit)

    def bands(self, values: np.ndarray) -> np.ndarray:
        """Assign values to log-scale buckets that are narrower than the accepted range of any base.

        A set of values from one bucket therefore contains a plausible value only if its min or max is plausible.
        """
        with np.errstate(divide="ignore"):
            return np.floor(np.log(np.maximum(values, 0)) / math.log1p(self.jump_limit))


def _find_accepted_polls(
    rule: HoldRule,
    symbols: np.ndarray,
    times: np.ndarray,
    values: np.ndarray,
    streak: int,
) -> np.ndarray:
    """Return an acceptance mask for valid polls, assuming the first is accepted and has had ``streak`` rejections since.

    A short vectorized lookahead searches for each poll's successor, the next poll to be accepted after it. The accepted
    polls form the successor chain from the first poll; traversing it takes one iteration per gap in the chain.
    """
    size, indices = len(times), np.arange(len(times))
    max_rejections = np.full(
        size, size if rule.reset_after is None else rule.reset_after
    )
    max_rejections[:1] -= 0 if rule.reset_after is None else streak

    def is_acceptable(held: np.ndarray | int, candidates: np.ndarray) -> np.ndarray:
        passes_rule = rule.expired(times[held], times[candidates]) & rule.plausible(
            values[held], values[candidates]
        )
        return (
            passes_rule
            | (symbols[candidates] != symbols[held])
            | (candidates - held > max_rejections[held])
        )

    def find_successor_beyond_lookahead(held: int) -> int:
        start = held + _NEARBY + 1
        while start < size:
            candidates = indices[start : 4 * start - 3 * held]
            if (matches := candidates[is_acceptable(held, candidates)]).size:
                return matches[0]
            start += len(candidates)
        return size

    successors = np.zeros(size, np.int64)
    pending = indices
    for offset in range(1, _NEARBY + 1):
        pending = pending[pending + offset < size]
        found = is_acceptable(pending, pending + offset)
        successors[pending[found]], pending = pending[found] + offset, pending[~found]
    run_ends = np.minimum.accumulate(
        np.where(successors == indices + 1, size, indices)[::-1]
    )[::-1]
    is_accepted, start = np.zeros(size, bool), 0
    while start < size:
        end = run_ends[start]
        is_accepted[start : end + 1], start = True, successors[
            end
        ] or find_successor_beyond_lookahead(end)
    return is_accepted


def _evaluate_batch(
    rule: HoldRule, state: BoundaryState, batch: pa.RecordBatch
) -> tuple[list[pa.Array], BoundaryState]:
    """Return a batch's ``EVALUATION_COLUMNS`` and the updated state. The held poll is prepended internally as row 0."""
    seqs, times, values = (
        np.append(
            default if held_field is None else held_field,
            batch[name].to_numpy(zero_copy_only=False),
        )
        for name, held_field, default in zip(
            ("seq", "time", "value"), state.held, (0, state.latest_time, np.nan)
        )
    )
    symbols = pa.concat_arrays(
        [pa.array([state.symbol], batch["symbol"].type), batch["symbol"]]
    )
    symbol_ids = symbols.dictionary_encode("encode").indices.to_numpy()
    indices = np.arange(len(symbols))
    latest_times = (
        pd.Series(np.append(state.latest_time, times[1:]))
        .groupby(symbol_ids)
        .cummax()
        .to_numpy()
    )
    is_late = (times < latest_times) & (indices > 0) & rule.flag_late
    is_valid = ~np.isnan(values) & ~is_late
    is_accepted = np.zeros(len(indices), bool)
    is_accepted[is_valid] = _find_accepted_polls(
        rule, symbol_ids[is_valid], times[is_valid], values[is_valid], state.held.streak
    )

    held_idx = np.maximum.accumulate(np.where(is_accepted, indices, 0))
    has_held = is_accepted[held_idx] & (symbol_ids[held_idx] == symbol_ids)
    prev_held_idx = np.roll(held_idx, 1)
    is_jump = (
        is_accepted[prev_held_idx]
        & (symbol_ids[prev_held_idx] == symbol_ids)
        & ~rule.plausible(values[prev_held_idx], values)
    )
    conditions = {
        RESET: is_accepted & is_jump,
        ACCEPTED: is_accepted,
        LATE: is_late,
        CACHED: has_held & ~rule.expired(times[held_idx], times),
        FAILED: ~is_valid,
    }
    outcomes = np.select(
        list(conditions.values()), range(len(conditions)), len(conditions)
    )
    rejections = np.cumsum(outcomes == len(conditions))
    streaks = np.where(
        has_held,
        rejections - rejections[held_idx] + (held_idx == 0) * state.held.streak,
        0,
    )
    columns = [pa.array([*conditions, REJECTED]).take(outcomes)]
    columns += [
        *(
            pa.array(column[held_idx], mask=~has_held)
            for column in (seqs, times, values)
        ),
        pa.array(streaks),
    ]
    last_held = HeldState(*(column[-1].as_py() for column in columns[1:]))
    return [column[1:] for column in columns], BoundaryState(
        state.previous_slice, symbols[-1].as_py(), latest_times[-1], last_held
    )


def judge_slice(
    rule: HoldRule, seams: Mapping[int, BoundaryState], batches: Batches
) -> Batches:
    """Evaluate one partition's polls in order, appending ``EVALUATION_COLUMNS``.

    Each poll gets the first matching outcome: late, cached, failed (no value), rejected or reset (a jump), or accepted.
    An accepted or reset poll becomes the held poll. ``seams`` maps partition IDs to their initial states.
    """
    state = None
    for batch in batches:
        state = state or seams.get(
            batch["slice"][0].as_py(), BoundaryState(-1, None, _MIN_TIMESTAMP)
        )
        columns, state = _evaluate_batch(rule, state, batch)
        yield pa.record_batch(
            [*batch.columns, *columns], pa.schema([*batch.schema, *EVALUATION_COLUMNS])
        )


def _find_entry_candidates(
    rule: HoldRule,
    times: np.ndarray,
    values: np.ndarray,
    exit_idx: np.ndarray,
    prev_latest_time: int,
) -> np.ndarray:
    """Return the indices of a chunk's entry candidates. For any initial state, the first accepted gives the correct exit.

    A poll cannot be the first accepted if earlier polls with the same time and bucket have both lower and higher prices.
    Among adjacent candidates with the same ``exit_idx``, only the min and max price per time and bucket are needed.
    """
    if rule.reset_after is not None:
        return np.arange(min(len(times), rule.reset_after + 1))
    polls = pd.DataFrame({"time": 0, "band": 0.0, "price": np.zeros(len(times))})
    if rule.ttl_micros is not None:
        # Any value held on entry has expired by this time, so all later times are equivalent.
        polls["time"] = np.minimum(times, prev_latest_time + rule.ttl_micros)
    if rule.jump_limit is not None:
        polls["band"], polls["price"] = rule.bands(values), np.maximum(values, 0)
    grouped_prices = polls.groupby(["time", "band"], sort=False)["price"]
    is_extreme = (polls["price"] == grouped_prices.cummin()) | (
        polls["price"] == grouped_prices.cummax()
    )
    candidates = polls[is_extreme & ~polls.duplicated()]
    exit_run_ids = np.cumsum(np.diff(exit_idx[candidates.index], prepend=-1) != 0)
    candidate_groups = candidates.groupby([exit_run_ids, "time", "band"], sort=False)[
        "price"
    ]
    return np.union1d(candidate_groups.idxmin(), candidate_groups.idxmax())


def _find_first_matches(
    values: np.ndarray, starts: np.ndarray, predicate: Callable
) -> np.ndarray:
    """Return the first index at or after each start whose value matches ``predicate``, or ``len(values)`` if none does.

    The vectorized search walks up, then down, a segment tree, skipping blocks whose min and max both fail the predicate.
    """
    num_levels = len(values).bit_length()
    min_max_tree = [
        (np.pad(values, (0, 2**num_levels - len(values)), mode="edge"),) * 2
    ]
    for _ in range(num_levels):
        mins, maxes = min_max_tree[-1]
        min_max_tree.append(
            (np.minimum(mins[::2], mins[1::2]), np.maximum(maxes[::2], maxes[1::2]))
        )
    positions = starts.copy()
    for step, level in enumerate([*range(num_levels), *reversed(range(num_levels))]):
        width = 2**level
        is_aligned = (
            positions & (2 * width - 1) == width
            if step < num_levels
            else positions & (width - 1) == 0
        )
        block_min, block_max = (
            bounds.take(positions >> level, mode="clip")
            for bounds in min_max_tree[level]
        )
        positions += width * (
            is_aligned & ~predicate(block_min) & ~predicate(block_max)
        )
    return np.minimum(positions, len(values))


def _find_next_within_limit(
    rule: HoldRule, values: np.ndarray, bases: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """For each base, return the first index at or after its start that is within the jump limit, or ``len(values)``."""
    next_idx = np.full(len(bases), len(values))
    buckets = rule.bands(values)
    for poll_idx in pd.Series(buckets).groupby(buckets).indices.values():
        bucket_values = values[poll_idx]
        base_idx = np.flatnonzero(
            rule.plausible(bases, bucket_values.min())
            | rule.plausible(bases, bucket_values.max())
        )
        if base_idx.size:
            matches = _find_first_matches(
                bucket_values,
                poll_idx.searchsorted(starts[base_idx]),
                partial(rule.plausible, bases[base_idx]),
            )
            next_idx[base_idx] = np.minimum(
                next_idx[base_idx], np.append(poll_idx, len(values))[matches]
            )
    return next_idx


def _find_last_accepted(
    rule: HoldRule, times: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """For each poll, assume it is accepted and return the index of the poll held at the end of the chunk."""
    size, indices = len(times), np.arange(len(times))
    successors, pending = indices + 1, indices[:-1]
    while pending.size:
        cached = pending[~rule.expired(times[pending], times[successors[pending]])]
        jumps = pending[~rule.plausible(values[pending], values[successors[pending]])]
        if cached.size:
            successors[cached] = _find_first_matches(
                times, successors[cached], partial(rule.expired, times[cached])
            )
        if jumps.size:
            successors[jumps] = _find_next_within_limit(
                rule, values, values[jumps], successors[jumps]
            )
        updated = np.union1d(cached, jumps)
        pending = updated[successors[updated] < size]
    if rule.reset_after is not None:
        successors = np.minimum(successors, indices + rule.reset_after + 1)
    exit_idx = np.where(successors < size, successors, indices)
    for _ in range(size.bit_length()):
        exit_idx = exit_idx[exit_idx]
    return exit_idx


def _summarize_chunk(
    rule: HoldRule, piece: pa.Table, prev_latest_time: int
) -> dict[str, pa.Array]:
    seqs, times, values = (piece[name].to_numpy() for name in ("seq", "time", "value"))
    is_valid = ~np.isnan(values)
    if rule.flag_late:
        is_valid &= times >= np.maximum(np.maximum.accumulate(times), prev_latest_time)
    seqs = seqs[is_valid]
    times = times[is_valid]
    values = values[is_valid]
    exit_idx = _find_last_accepted(rule, times, values)
    candidates = _find_entry_candidates(rule, times, values, exit_idx, prev_latest_time)
    exit_idx = exit_idx[candidates]
    exit_states = pa.StructArray.from_arrays(
        [seqs[exit_idx], times[exit_idx], values[exit_idx], len(seqs) - 1 - exit_idx],
        HeldState._fields,
    )
    candidates = pa.StructArray.from_arrays(
        [times[candidates], values[candidates], exit_states], ["time", "value", "exit"]
    )
    summary = {
        "openers": candidates,
        "outline": (
            candidates
            if len(candidates) <= MAX_OUTLINE
            else _build_envelope(rule, candidates)
        ),
    }
    return {
        name: pa.ListArray.from_arrays([0, len(items)], items)
        for name, items in summary.items()
    }


def _build_envelope(rule: HoldRule, openers: pa.StructArray) -> pa.StructArray:
    """Reduce the entry candidates to each bucket's min and max value at its latest time, with null exit states.

    If any candidate would be accepted, so would at least one envelope entry.
    """
    if rule.reset_after is not None:
        return openers
    polls = pd.DataFrame(
        {name: openers.field(name).to_numpy() for name in ("time", "value")}
    )
    buckets = polls.groupby(
        rule.bands(polls["value"].to_numpy())
        if rule.jump_limit
        else np.zeros(len(polls))
    )
    times = np.tile(buckets["time"].max(), 2)
    values = np.append(buckets["value"].min(), buckets["value"].max())
    exit_states = pa.nulls(len(times), openers.type["exit"].type)
    return pa.StructArray.from_arrays([times, values, exit_states], openers.type.names)


def summarize_slice(
    rule: HoldRule, seams: Mapping[int, BoundaryState], batches: Batches
) -> Batches:
    """Yield each chunk's entry candidates and exit states for the symbol that continues into the next partition."""
    continuing_symbols = {
        boundary.previous_slice: boundary.symbol for boundary in seams.values()
    }
    latest_time = None
    for chunk_id, chunk in enumerate(
        iter(lambda: list(islice(batches, _BATCHES_PER_PIECE)), [])
    ):
        partition_id = chunk[0]["slice"][0].as_py()
        if partition_id not in continuing_symbols:
            continue
        symbol = continuing_symbols[partition_id]
        initial_state = seams.get(partition_id)
        if latest_time is None:
            latest_time = (
                initial_state.latest_time
                if initial_state and initial_state.symbol == symbol
                else _MIN_TIMESTAMP
            )
        polls = pa.Table.from_batches(chunk)
        polls = polls.filter(pc.equal(polls["symbol"], symbol))
        if polls.num_rows:
            summary = _summarize_chunk(rule, polls, latest_time)
            yield pa.record_batch(
                {
                    "symbol": [symbol],
                    "slice": [partition_id],
                    "piece": [chunk_id],
                    **summary,
                }
            )
            latest_time = max(latest_time, pc.max(polls["time"]).as_py())


def _advance_held_state(
    rule: HoldRule, held: HeldState, openers: pa.StructArray
) -> HeldState | None:
    """Advance ``held`` through a chunk. Return None if the chunk's envelope is not enough to determine the new state."""
    is_accepted = np.full(len(openers), True)
    if held.seq is not None:
        times, values = (openers.field(name).to_numpy() for name in ("time", "value"))
        is_accepted = rule.expired(held.time, times) & rule.plausible(
            held.value, values
        )
    if rule.reset_after is not None:
        is_accepted[rule.reset_after - held.streak :] = True
    if not is_accepted.any():
        return held._replace(streak=held.streak + len(openers))
    return (
        exit_state := openers.field("exit")[is_accepted.argmax()].as_py()
    ) and HeldState(**exit_state)


def relay_summaries(
    rule: HoldRule, starts: Mapping[str, HeldState], batches: Batches
) -> Batches:
    """Propagate each symbol's held state through its chunk summaries, in order, to get each partition's end state.

    A symbol stops at an inconclusive envelope. In its last row, ``waits_for`` then identifies the chunk whose full list
    of entry candidates is required.
    """
    current_symbol, end_states = None, {}
    for batch in batches:
        chunk_keys = zip(
            *batch.select(["symbol", "slice", "piece"]).to_pydict().values()
        )
        for (symbol, partition_id, chunk_id), candidates in zip(
            chunk_keys, batch["openers"]
        ):
            if symbol != current_symbol:
                current_symbol = symbol
                held = starts.get(symbol, HeldState())
            if prev_held := held:
                held = _advance_held_state(rule, prev_held, candidates.values)
                end_states[partition_id] = (
                    (symbol, partition_id, None, *held)
                    if held
                    else (symbol, partition_id, chunk_id, *prev_held)
                )
    if end_states:
        column_types = ["string", "int64", "int64", "int64", "int64", "double", "int64"]
        schema = pa.schema(
            zip(["symbol", "slice", "waits_for", *HeldState._fields], column_types)
        )
        yield pa.record_batch(list(map(list, zip(*end_states.values()))), schema)
