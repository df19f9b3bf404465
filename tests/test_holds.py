"""The sliced guard and caches equal a plain loop, wherever the slices are cut."""

import random
from dataclasses import replace
from datetime import timedelta
from itertools import pairwise
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from marketflow.operators import hold_tasks, holds
from marketflow.operators.hold_tasks import HeldState, HoldRule, BoundaryState
from tests.support import assert_same_rows, utc_timestamp, records

SECOND = 1_000_000
START = utc_timestamp("1970-01-01")
RULES = {
    "guard": holds.PRICE_GUARD,
    "reset": replace(holds.PRICE_GUARD, reset_after=3),
    "late": replace(holds.PRICE_GUARD, flag_late=True),
    "quote_cache": holds.QUOTE_CACHE,
    "plain_cache": HoldRule(ttl_micros=60 * SECOND),
}
GAPS = [-70, -1, 0, 1, 20, 59, 60, 200]
PRICES = [
    None,
    -5.0,
    0.0,
    10.0,
    64.0,
    79.9,
    80.0,
    90.0,
    96.0,
    100.0,
    101.0,
    110.0,
    120.0,
    120.1,
    125.0,
    144.0,
    1000.0,
]


def evaluate_sequentially(rule: HoldRule, polls: list[tuple]) -> list[tuple]:
    """(seq, outcome, held seq) for one symbol's (seq, time, price) polls."""
    results = []
    held = None
    rejections = 0
    latest = polls[0][1]
    for seq, time, price in polls:
        latest = max(latest, time)
        if rule.flag_late and time < latest:
            outcome = "late"
        elif held and rule.ttl_micros and time - held[1] < rule.ttl_micros:
            outcome = "cached"
        elif price is None:
            outcome = "failed"
        elif (
            held
            and rule.jump_limit
            and held[2] > 0
            and abs(price - held[2]) / held[2] > rule.jump_limit
        ):
            outcome = "reset" if rejections == rule.reset_after else "rejected"
        else:
            outcome = "accepted"
        if outcome in ("accepted", "reset"):
            held, rejections = (seq, time, price), 0
        rejections += outcome == "rejected"
        results.append((seq, outcome, held and held[0]))
    return results


def to_record_batches(
    index: int, polls: list[tuple], rows: int
) -> list[pa.RecordBatch]:
    seqs, times, prices = zip(*polls)
    values = pa.array(prices, pa.float64())
    columns = {
        "slice": [index] * len(polls),
        "symbol": ["A"] * len(polls),
        "seq": seqs,
        "time": times,
        "value": values,
    }
    return pa.table(columns).to_batches(rows)


def evaluate_in_slices(
    rule: HoldRule, polls: list[tuple], bounds: list[int], batch_rows: int
) -> list[tuple]:
    """What :func:`plain_loop` returns, from running the task steps on slices with these bounds."""
    slices = [
        to_record_batches(index, polls[start:end], batch_rows)
        for index, (start, end) in enumerate(pairwise(bounds))
    ]
    seams = {
        n: BoundaryState(n - 1, "A", max(time for _, time, _ in polls[: bounds[n]]))
        for n in range(1, len(slices))
    }
    summaries = [
        summary
        for part in slices
        for summary in hold_tasks.summarize_slice(rule, seams, iter(part))
    ]
    held, starts, awaited = {}, {}, []
    while awaited or summaries:
        outlines = [
            summary.drop_columns("openers").rename_columns({"outline": "openers"})
            for summary in summaries
        ]
        (ends,) = hold_tasks.relay_summaries(rule, starts, iter(awaited + outlines))
        *_, (_, index, waits_for, *_) = ends = list(zip(*ends.to_pydict().values()))
        held |= {end[1]: HeldState(*end[3:]) for end in ends}
        places = [
            (summary["slice"][0].as_py(), summary["piece"][0].as_py())
            for summary in summaries
        ]
        stop = len(places) if waits_for is None else places.index((index, waits_for))
        starts, awaited, summaries = (
            {"A": held[index]},
            summaries[stop : stop + 1],
            summaries[stop + 1 :],
        )
    seams = {
        index: seam._replace(held=held[index - 1]) for index, seam in seams.items()
    }
    judged = [
        batch
        for part in slices
        for batch in hold_tasks.judge_slice(rule, seams, iter(part))
    ]
    return list(
        zip(
            *pa.Table.from_batches(judged)
            .select(["seq", "outcome", "held_seq"])
            .to_pydict()
            .values()
        )
    )


@pytest.mark.parametrize("rule", RULES.values(), ids=RULES)
@settings(max_examples=120, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.sampled_from(GAPS), st.sampled_from(PRICES)),
        min_size=12,
        max_size=40,
    ),
    st.sets(st.integers(1, 39), min_size=1, max_size=4),
    st.sampled_from([1, 64]),
)
def test_summaries_give_the_sequential_result_for_any_cuts(rule, steps, cuts, limit):
    times = np.cumsum([gap * SECOND for gap, _ in steps]).tolist()
    polls = [
        (seq, time, price)
        for seq, (time, (_, price)) in enumerate(zip(times, steps), start=1)
    ]
    bounds = [0, *sorted(cut for cut in cuts if cut < len(polls)), len(polls)]
    with mock.patch.multiple(
        hold_tasks, _BATCHES_PER_PIECE=4, MAX_OUTLINE=limit, _NEARBY=min(limit, 2)
    ):
        assert evaluate_in_slices(rule, polls, bounds, 3) == evaluate_sequentially(
            rule, polls
        )


@pytest.mark.parametrize("rule", RULES.values(), ids=RULES)
def test_a_summary_is_a_small_share_of_its_polls(rule):
    chance = np.random.default_rng(0)
    walk = 100 * np.exp(chance.normal(0, 1e-4, 50_000).cumsum())
    prices = walk * chance.choice([1, 10, 0], 50_000, p=[0.98, 0.01, 0.01])
    polls = [
        (seq, seq * SECOND // 3, price) for seq, price in enumerate(prices.round(2))
    ]
    seams = {1: BoundaryState(0, "A", 0), 2: BoundaryState(1, "A", 0)}
    (summary,) = hold_tasks.summarize_slice(
        rule, seams, iter(to_record_batches(1, polls, 10_000))
    )
    assert len(summary["openers"][0]) < 500


def test_a_steady_climb_is_summarized_by_its_extremes():
    polls = [(seq, seq, 100 + seq / 1000) for seq in range(10_000)]
    (summary,) = hold_tasks.summarize_slice(
        holds.PRICE_GUARD,
        {1: BoundaryState(0, "A", 0)},
        iter(to_record_batches(0, polls, 10_000)),
    )
    assert summary["openers"][0].values.field("value").to_pylist() == [100, 109.999]


@pytest.mark.parametrize("rule", RULES.values(), ids=RULES)
def test_a_dense_burst_with_a_split_and_wild_times_is_summarized_exactly(rule):
    chance, size = np.random.default_rng(1), 100_000
    prices = np.where(np.arange(size) < 45_000, 100.0, 50.0) * chance.uniform(
        0.99, 1.01, size
    )
    times = np.arange(size) * 2000 + chance.integers(0, 3000, size)
    times[20_000], prices[20_000] = 10**15, 1e9
    polls = list(zip(range(1, size + 1), times.tolist(), prices.tolist()))
    assert evaluate_in_slices(
        rule, polls, [0, 1000, 99_000, size], 10_000
    ) == evaluate_sequentially(rule, polls)


@pytest.mark.parametrize(
    "order", [holds.EVENT_ORDER, holds.ARRIVAL_ORDER], ids=["by_time", "by_arrival"]
)
@pytest.mark.parametrize("rule", RULES.values(), ids=RULES)
def test_hot_symbols_spread_over_many_slices(frame, many_slices, rule, order):
    chance = random.Random(5)
    symbols = chance.choices(["", "A", "HOT", "HOTTER", "Z"], [1, 5, 30, 50, 2], k=1500)
    polls = [
        (seq, (seq * 4 + chance.randint(-9, 9)) * SECOND, chance.choice(PRICES))
        for seq in range(1, 1501)
    ]
    rows = [
        (seq, symbols[seq - 1], START + timedelta(microseconds=time), price, None)
        for seq, time, price in polls
    ]
    key = (lambda poll: (poll[1], poll[0])) if order == holds.EVENT_ORDER else None
    by_symbol = [
        sorted((poll for poll in polls if symbols[poll[0] - 1] == symbol), key=key)
        for symbol in set(symbols)
    ]

    judged = holds.hold_last_accepted(
        holds.to_price_polls(frame("quote_polls", rows)), rule, order
    )
    judged = judged.withColumn("task", spark_partition_id()).toArrow()
    assert (
        len({row["task"] for row in records(judged) if row["symbol"] == "HOTTER"}) >= 4
    )
    expected = [row for own in by_symbol for row in evaluate_sequentially(rule, own)]
    assert_same_rows(judged.select(["seq", "outcome", "held_seq"]), expected)


@pytest.mark.parametrize(
    ("rule", "seconds"),
    [(holds.MACRO_CACHE, 50), (holds.QUOTE_CACHE, 50), (holds.QUOTE_CACHE, 150)],
)
def test_no_single_task_sees_much_of_a_densely_polled_key(
    spark, settings, rule, seconds
):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 20,
        }
    )
    polls = [(seq, seq * seconds * 10, 100.0 + seq % 7) for seq in range(100_000)]
    columns = [
        "'A' AS symbol",
        "id AS seq",
        f"timestamp_micros(id * {seconds * 10}) AS ts",
        "100D + id % 7 AS value",
    ]
    relay, relayed = holds._relay, []

    def measured(summaries, *arguments):
        relayed.append(summaries.agg(F.sum(F.size("openers"))).first()[0])
        return relay(summaries, *arguments)

    with mock.patch.object(holds, "_relay", measured):
        judged = holds.hold_last_accepted(
            spark.range(100_000).selectExpr(*columns), rule, holds.ARRIVAL_ORDER
        )
    assert len(relayed) <= 2 + seconds // 60 and max(relayed) < 10_000
    assert sorted(
        zip(*judged.select("seq", "outcome", "held_seq").toArrow().to_pydict().values())
    ) == evaluate_sequentially(rule, polls)


def test_the_cache_serves_old_data_when_a_refresh_fails(frame):
    timeline = [
        (0, None),
        (10, 100.0),
        (69, 101.0),
        (70, 102.0),
        (140, None),
        (141, 150.0),
    ]
    polls = frame(
        "quote_polls",
        [
            (at, "A", START + timedelta(seconds=at), price, None)
            for at, price in timeline
        ],
    )
    judged = holds.hold_last_accepted(
        holds.to_price_polls(polls), holds.QUOTE_CACHE
    ).orderBy("seq")
    assert [
        tuple(row)
        for row in judged.select(holds.cache_status(), "held_value").collect()
    ] == [
        ("unavailable", None),
        ("fresh", 100.0),
        ("cached", 100.0),
        ("fresh", 102.0),
        ("stale", 102.0),
        ("stale", 102.0),
    ]


@pytest.mark.parametrize(
    "values", [{"jump_limit": 1.0}, {"ttl_micros": 1, "reset_after": 1}]
)
def test_rules_that_cannot_be_summarized_are_refused(values):
    with pytest.raises(ValueError):
        HoldRule(**values)
