"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from marketflow.llm import blocks, jaccard_join, queries, queries_sql, tiles
from tests.llm.support import (
    run_corpus_sql,
    replace_random_words,
    random_words,
    find_connected_components,
    table,
)
from tests.support import assert_same_rows

COLUMNS = ["doc_id", "n_shingles", "component_id", "n_links"]


def shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
    } - {()}


def brute_force_jaccard_join(
    rows: list[tuple], width: int, percent: int
) -> list[tuple]:
    sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if (overlap := len(sets[a] & sets[b]))
        and 100 * overlap >= percent * (len(sets[a]) + len(sets[b]) - overlap)
    ]
    component_ids = find_connected_components(sets, edges)
    return [
        (
            doc_id,
            len(sets[doc_id]),
            component_ids[doc_id],
            sum(doc_id in edge for edge in edges),
        )
        for doc_id in sets
    ]


def make_corpus() -> list[tuple]:
    rng = random.Random(2)
    texts = [None, None, "", " \t\n", "one", "ONE\r\n", "one two", "one  two"]
    texts += ["É a b", "é a b", "a\xa0b", "a b", "a a a a"]
    passage = random_words(rng, 60)
    for length in (3, 4, 6, 11, 12, 21, 40, 150, 700):
        words = random_words(rng, length)
        texts += [
            " ".join(variant)
            for variant in (
                words,
                words[:-1],
                words[1:],
                words + passage,
                passage + words[:3],
            )
        ]
        for _ in range(8):
            words = replace_random_words(rng, words, 1 + length // 90)
            texts.append(" ".join(words))
    cluster_base = random_words(rng, 100)
    long_text = random_words(rng, 120_000)
    texts += [
        " ".join(replace_random_words(rng, cluster_base, rng.randint(0, 3)))
        for _ in range(150)
    ]
    texts += [" ".join(rng.choices("xyz", k=rng.randint(1, 30))) for _ in range(100)]
    texts += [
        " ".join(long_text),
        " ".join(long_text[:115_000]),
        " ".join(long_text[:50_000]),
    ]
    return list(zip(rng.sample(range(-50, 5000), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "percent", "boundary"),
    [(3, 90, None), (5, 80, 0), (3, 90, 400), (2, 50, 6)],
)
def test_join_matches_brute_force_for_any_prefix_boundary(
    spark, monkeypatch, width, percent, boundary
):
    monkeypatch.setattr(blocks, "BLOCK_ITEMS", 8)
    monkeypatch.setattr(tiles, "TILE_ROWS", 8)
    rows = make_corpus()
    result_df = jaccard_join.find_similar_documents(
        table(spark, "documents", rows), width, percent, boundary
    )
    assert_same_rows(
        result_df.select(COLUMNS), brute_force_jaccard_join(rows, width, percent)
    )


def test_shingles_do_not_span_document_boundaries():
    texts = ["a b", "c", "", "a b c", "a b"]
    batched = jaccard_join.shingle_sets(pa.array(texts), 3)
    unbatched = [
        jaccard_join.shingle_sets(pa.array([text]), 3)[0].tolist() for text in texts
    ]
    assert [shingle_set.tolist() for shingle_set in batched] == unbatched
    assert len({tuple(shingle_set) for shingle_set in batched}) == 4


def test_prefix_boundary_minimizes_estimated_cost():
    assert (
        jaccard_join.choose_prefix_boundary(
            [(2, 10, 900), (8, 100, 300), (16, 200, 5000), (64, 9000, 8000)]
        )
        == 16
    )
    assert (
        jaccard_join.choose_prefix_boundary([(4, 60, 80)])
        == jaccard_join.choose_prefix_boundary([])
        == 0
    )


def test_dedup_keeps_one_row_per_component_with_duplicate_and_null_ids(spark):
    a, b, c = (" ".join(random_words(random.Random(seed), 50)) for seed in range(3))
    rows = [
        (5, a),
        (5, a),
        (5, f"{a} more"),
        (9, a),
        (None, a),
        (None, b),
        (None, b),
        (5, c),
        (1, None),
        (2, None),
    ]
    docs = table(spark, "documents", rows)
    deduplicated_df = jaccard_join.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(5, a[:40]), (None, b[:40]), (5, c[:40]), (1, None), (2, None)]
    assert_same_rows(deduplicated_df.selectExpr("doc_id", "left(text, 40)"), expected)


def test_shingle_components_matches_reference_sql(spark, small_market):
    assert_same_rows(
        queries.shingle_components(spark, small_market),
        run_corpus_sql(small_market, queries_sql.SHINGLE_COMPONENTS),
    )
