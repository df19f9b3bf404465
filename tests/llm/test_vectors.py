"""Tests for top-k search and embedding deduplication against brute-force all-pairs references."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from marketflow.llm import blocks, embedding_dedup, queries, queries_sql, top_k
from marketflow.llm.cap_filters import CapFilters, ProductCode
from tests.llm.support import run_corpus_sql, table, write_corpus
from tests.support import INF, NAN, assert_same_rows


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write embeddings with clusters near the similarity threshold, a transitive chain, duplicates and invalid vectors."""
    rng = np.random.default_rng(8)
    centroids = l2_normalize(rng.normal(size=(150, 64)))
    vectors = [
        *centroids,
        *[centroids[0]] * 60,
        *centroids[rng.integers(0, 12, 300)] + rng.normal(0, 0.017, (300, 64)),
    ]
    vectors += [
        np.cos(angle) * centroids[20] + np.sin(angle) * centroids[21]
        for angle in np.arange(1, 20) * 0.15
    ]
    vectors = [
        vector.tolist()
        for vector in [
            *vectors,
            centroids[30] * 1000,
            centroids[31] * 1e-20,
            -centroids[32],
        ]
    ]
    vectors += [
        None,
        [0.0] * 64,
        [0.0] * 64,
        *([invalid, *vectors[0][1:]] for invalid in (None, NAN, INF, -INF)),
    ]
    ids = [*rng.permutation(len(vectors) - 7) - 40, *range(1000, 1140, 20)]
    rows = [
        (int(vec_id), vector, [1, 1, 1, 2, None][vec_id % 5])
        for vec_id, vector in zip(ids, vectors, strict=True)
    ]
    return write_corpus(tmp_path_factory.mktemp("vectors"), embeddings=rows)


def test_top_k_is_exact_with_single_and_multiple_blocks(spark, folder):
    expected = run_corpus_sql(folder, queries_sql.NEAREST_EMBEDDINGS)
    assert_same_rows(queries.nearest_embeddings(spark, folder), expected)
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    vectors = vectors.withColumn("vector", top_k.quantize_vector("embedding", 64))
    assert_same_rows(
        top_k.top_inner_products(
            vectors, vectors.filter("vec_id % 20 = 0"), 20, block_values=640
        ),
        expected,
    )


def test_top_k_handles_malformed_rows_and_scores_beyond_double_precision(spark):
    large = 2**30 + 1
    rows = [
        (1, [large, 1]),
        (1, [large, 1]),
        (2, [large, 0]),
        (3, [large, 1]),
        (4, [-1]),
        (5, []),
    ]
    rows += [(6, [2**40]), (None, [9]), (7, [1, None])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>").withColumn(
        "block", lit("")
    )
    expected = [
        (1, 1, 3, large**2 + 1),
        (1, 2, 2, large**2),
        (1, 3, 5, 0),
        (1, 4, 4, -large),
    ]
    assert_same_rows(
        top_k.top_inner_products(vectors, vectors.filter("vec_id = 1"), 9), expected
    )
    assert_same_rows(
        top_k.top_inner_products(vectors, vectors.filter("vec_id = 1"), 1), expected[:1]
    )
    assert top_k.top_inner_products(
        vectors.filter("vec_id = 1"), vectors.filter("vec_id = 1"), 1
    ).isEmpty()


def test_refinement_stops_early_with_exact_neighbours():
    rng = np.random.default_rng(9)
    query_vectors = rng.integers(-20, 20, (10, 16))
    exact_vectors = rng.integers(-20, 20, (5000, 16))
    distances = -query_vectors @ exact_vectors.T
    lower_bounds = distances - rng.uniform(0, 200, distances.shape)
    upper_bounds = distances + rng.uniform(0, 2000, distances.shape)
    indices, _, num_reads = top_k.refine_nearest_neighbours(
        query_vectors, exact_vectors, lower_bounds, upper_bounds, 5
    )
    assert (
        indices == np.argsort(distances, kind="stable")[:, :5]
    ).all() and num_reads < distances.size / 100


def test_list_decoding_returns_exactly_the_directions_above_threshold():
    code = ProductCode(20, 70_000, [0])
    vectors = l2_normalize(np.random.default_rng(10).normal(size=(6, 20)))
    scores = code.part_scores(vectors)
    all_scores = np.array(
        [
            [sum(parts) for parts in product(*scores[:, row].tolist())]
            for row in range(6)
        ]
    )
    rows, directions = code.decode(vectors, 0.42)
    assert len(scores) == 3 and len(rows) > 50
    assert sorted(zip(rows, directions)) == sorted(zip(*np.nonzero(all_scores >= 0.42)))


@pytest.mark.parametrize(
    ("length", "directions"), [(3, 1000), (64, 10**6), (100, 10**10)]
)
def test_cap_filters_have_high_recall_at_similarity_threshold(length, directions):
    vectors, noise = l2_normalize(
        np.random.default_rng(11).normal(size=(2, 400, length))
    )
    orthogonal = l2_normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    filters = CapFilters(length, directions, 0.98, 0.999, seed=0)
    matches = [
        filters.passed(side)
        for side in (vectors, 0.98 * vectors + np.sqrt(1 - 0.98**2) * orthogonal)
    ]
    left_filters, right_filters = (
        np.split(filter_ids, np.cumsum(counts)[:-1]) for counts, filter_ids in matches
    )
    assert (
        np.mean([bool(set(a) & set(b)) for a, b in zip(left_filters, right_filters)])
        >= 0.99
    )


def test_dedup_matches_brute_force(spark, folder, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_ITEMS", 8)
    expected = run_corpus_sql(folder, queries_sql.EMBEDDING_COMPONENTS)
    assert 200 < sum(expected["kept"].to_pylist()) < 400
    assert_same_rows(queries.embedding_components(spark, folder), expected)


def test_dedup_counts_duplicate_and_null_ids_and_only_matches_equal_dimensions(spark):
    rows = [
        (3, [1.0, 0.0]),
        (3, [1.0, 0.0]),
        (None, [2.0, 0.1]),
        (1, [1.0, 0.0, 0.0]),
        (2, []),
        (None, None),
    ]
    result_df = embedding_dedup.find_near_duplicate_vectors(
        table(spark, "embeddings", [*rows, (8, [4.0]), (9, [5.0])])
    )
    matched_rows = [
        (3, 2, 3, True),
        (3, 2, 3, True),
        (None, 2, 3, False),
        (8, 1, 8, True),
        (9, 1, 8, False),
    ]
    assert_same_rows(
        result_df,
        [*matched_rows, (1, 0, 1, True), (2, 0, 2, True), (None, 0, None, True)],
    )
