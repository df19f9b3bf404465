"""Tests for source mixing: per-source targets, the block schedule and the output documents."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from marketflow.llm import mixing
from tests.llm.support import table
from tests.support import assert_same_rows

RECIPE = {"weights": (3, 1, 2), "budget": 1.5, "max_epochs": 2, "block_words": 16}


def redistribute_capped_shares(sizes: list[int], weights: list[int]) -> list[Fraction]:
    """Cap targets at two epochs and redistribute the remaining budget by weight until none exceeds its cap."""
    capped = set()
    while True:
        remaining = Fraction(3, 2) * sum(sizes) - sum(2 * sizes[i] for i in capped)
        uncapped_weight = sum(
            weight for i, weight in enumerate(weights) if i not in capped
        )
        targets = [
            2 * size if i in capped else remaining * weights[i] / uncapped_weight
            for i, size in enumerate(sizes)
        ]
        if not (
            over_cap := {i for i, size in enumerate(sizes) if targets[i] > 2 * size}
        ):
            return targets
        capped |= over_cap


@given(
    st.lists(
        st.tuples(st.integers(0, 10**6), st.integers(1, 3)), min_size=1, max_size=9
    )
)
def test_capped_targets_match_iterative_redistribution(sources):
    sizes, weights = map(list, zip(*sources))
    assert mixing.compute_capped_targets(
        sizes, weights, 1.5, 2
    ) == redistribute_capped_shares(sizes, weights)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(6)
    sources = rng.choices(
        ["a", "B", "é", "😀", "￮", "", None], [9, 5, 3, 3, 1, 2, 4], k=400
    )
    rows = [
        (doc_id, "w\xa0w\t" * rng.randint(1, 60), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        rows[0],
        rows[0],
        (None, "x y", None, "a"),
        (900, None, None, "mute"),
        (901, "w " * 9000, None, "a"),
    ]
    return table(spark, "documents", rows)


@pytest.fixture(scope="module")
def mix(docs):
    return mixing.plan_mix(docs, **RECIPE)


def test_each_source_contributes_its_exact_target_word_count(docs, mix):
    sizes, rows = Counter(), mix.documents.collect()
    for row in docs.collect():
        sizes[row.source] += len((row.text or "").encode().split())
    sources = ["", "B", "a", "mute", "é", "￮", "😀", None]
    targets = dict(
        zip(
            sources,
            redistribute_capped_shares(
                [sizes[source] for source in sources], [3, 1, 2, 3, 1, 2, 3, 1]
            ),
        )
    )
    assert len(rows) == docs.count() and all(
        0 <= row.taken <= 2 * row.size for row in rows
    )
    expected = {(source, sizes[source], float(targets[source])) for source in sources}
    assert {(row.source, row.source_size, row.target) for row in rows} == expected
    assert all(
        sum(row.taken for row in rows if row.source == source) == round(targets[source])
        for source in sources
    )


def test_schedule_fills_blocks_and_interleaves_sources_proportionally(mix):
    scheduled_df = mix.schedule.join(
        mix.documents.select("row_key", "source").distinct(), "row_key"
    )
    slots = (
        scheduled_df.groupBy("slot", "source").sum("words").orderBy("slot").collect()
    )
    slot_counts = Counter(source for _, source, _ in slots)
    seen = Counter()
    assert len({slot for slot, _, _ in slots}) == len(slots) > 1000
    assert sum(word_count != 16 for _, _, word_count in slots) <= len(slot_counts)
    for position, (_, source, _) in enumerate(slots, 1):
        seen[source] += 1
        assert all(
            abs(seen[name] - position * slot_counts[name] / len(slots)) < 4
            for name in slot_counts
        )


def test_plan_depends_on_seed_but_not_on_partitioning(docs, mix, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    schedule = mix.schedule.drop("row_key")
    assert_same_rows(
        mixing.plan_mix(docs.repartition(5), **RECIPE).schedule.drop("row_key"),
        schedule,
    )
    assert (
        not mixing.plan_mix(docs, **RECIPE, seed=1)
        .schedule.drop("row_key")
        .exceptAll(schedule)
        .isEmpty()
    )


def test_apply_mix_emits_whole_documents_once_per_epoch(docs, mix):
    epoch_counts = Counter()
    mixed_df = mixing.apply_mix(docs, mix)
    for row in mix.documents.filter("taken > 0").collect():
        epoch_counts[row.doc_id] += -(-row.taken // row.size)
    rows = mixed_df.collect()
    assert mixed_df.columns == docs.columns and set(rows) <= set(docs.collect())
    assert Counter(row.doc_id for row in rows) == epoch_counts


def test_sources_without_a_weight_are_excluded(docs):
    sampled_df = mixing.plan_mix(docs, {"a": 1, None: 1}, budget=0.1).documents.filter(
        "taken > 0"
    )
    assert {row.source for row in sampled_df.collect()} == {"a", None}
