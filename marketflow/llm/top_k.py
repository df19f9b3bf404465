"""Exact top-k search by inner product with vector-approximation files (Weber, Schek and Blott, VLDB 1998).

The table is hash-partitioned into blocks. A block's approximation file stores the quantization cell of each vector
component. A query first scans the cells to get lower and upper bounds on its distance to every vector. It then reads
exact vectors in order of lower bound, and stops once the next bound exceeds its k-th smallest distance. Distance is the
negated inner product.

Each pair of query block and vector block is processed in one task of bounded size, which emits only k rows per query.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from marketflow.llm.columns import is_finite_vector
from marketflow.llm.words import run_positions
from marketflow.session import materialize

QUANTIZATION_CELLS = 32
BLOCK_VALUES = 2**19

_BOUNDS_BATCH_SIZE = 2**20
_MAX_BLOCK_ROWS = 2**13
_MAX_DISTANCE = np.iinfo(np.int64).max
_APPROXIMATION_SCHEMA = (
    "block long, ids binary, low binary, high binary, cells binary, exact binary"
)
_MATCHES_SCHEMA = "query_id long, vec_id long, score long"


def quantize_vector(column: str, scale: float) -> Column:
    """Quantize each component to ``floor(scale * x)``; null if the vector or any component is null or non-finite."""
    quantized = transform(column, lambda value: floor(value.cast("double") * scale))
    return when(is_finite_vector(column), quantized)


def _prepare_search_vectors(df: DataFrame) -> DataFrame:
    """Keep one valid vector per id. By Cauchy-Schwarz, inner products fit a long if squared norms are below 2**63."""
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_df = df.filter(col("vec_id").isNotNull() & (squared_norm < 0.999 * 2**63))
    return valid_df.groupBy(col("vec_id").cast("long")).agg(
        F.max(col("vector").cast("array<long>")).alias("vector")
    )


def _to_matrix(table: pa.Table, dimension: int) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    matrix = np.zeros((len(vectors), dimension), np.int64)
    matrix[run_positions(vectors.value_lengths().to_numpy())] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _build_block_approximation(table: pa.Table, dimension: int) -> pa.Table:
    """Encode a block as one row. Cells are quantile bins, and ``low`` and ``high`` hold each cell's min and max."""
    table = table.sort_by("vec_id")
    exact = _to_matrix(table, dimension)
    boundaries = np.sort(exact, axis=0)[
        np.arange(1, QUANTIZATION_CELLS) * len(exact) // QUANTIZATION_CELLS
    ]
    cells = sum((exact >= boundary).astype(np.uint8) for boundary in boundaries)
    low = np.full((QUANTIZATION_CELLS, dimension), exact.max())
    high = np.full((QUANTIZATION_CELLS, dimension), exact.min())
    np.minimum.at(low, (cells, np.arange(dimension)), exact)
    np.maximum.at(high, (cells, np.arange(dimension)), exact)
    arrays = {
        "ids": table["vec_id"].to_numpy(),
        "low": low,
        "high": high,
        "cells": cells,
        "exact": exact,
    }
    return pa.table(
        {
            "block": table["block"][:1],
            **{name: [array.tobytes()] for name, array in arrays.items()},
        }
    )


def refine_nearest_neighbours(
    queries: np.ndarray, exact: np.ndarray, lower: np.ndarray, upper: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the indices and distances of each query's k nearest vectors, and the number of exact vectors read.

    ``lower`` and ``upper`` bound the distance of each (query, vector) pair, and are infinite for excluded vectors.
    Ties go to the lower index. If a query has fewer than k neighbours, its distances are padded with ``_MAX_DISTANCE``.
    """
    k = min(k, len(exact))
    kth_upper_bound = np.partition(upper, k - 1, axis=1)[:, k - 1 : k]
    query_rows, candidates = np.nonzero(
        lower <= np.minimum(kth_upper_bound, np.finfo(float).max)
    )
    candidates = candidates[np.lexsort((lower[query_rows, candidates], query_rows))]
    cursors, ends = (
        np.searchsorted(query_rows, np.arange(len(queries)), side)
        for side in ("left", "right")
    )
    indices = np.zeros((len(queries), k), np.int64)
    distances = np.full((len(queries), k), _MAX_DISTANCE)
    num_reads = 0
    active = np.flatnonzero(cursors < ends)
    while len(active):
        positions = cursors[active, None] + np.arange(k)
        in_range = positions < ends[active, None]
        batch = candidates[np.minimum(positions, len(candidates) - 1)]
        batch_distances = np.where(
            in_range,
            -np.einsum("qd,qkd->qk", queries[active], exact[batch]),
            _MAX_DISTANCE,
        )
        merged = np.hstack([indices[active], batch]), np.hstack(
            [distances[active], batch_distances]
        )
        nearest = np.lexsort(merged)[:, :k]
        indices[active], distances[active] = (
            np.take_along_axis(values, nearest, axis=1) for values in merged
        )
        cursors[active] += k
        num_reads += int(in_range.sum())
        active = active[cursors[active] < ends[active]]
        active = active[
            lower[active, candidates[cursors[active]]] <= distances[active, -1]
        ]
    return indices, distances, num_reads


def _search_block(
    block: dict, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> Iterator[np.ndarray]:
    dimension = queries.shape[1]
    ids = np.frombuffer(block["ids"], np.int64)
    cells = np.frombuffer(block["cells"], np.uint8).reshape(-1, dimension)
    low, high, exact = (
        np.frombuffer(block[key], np.int64).reshape(-1, dimension)
        for key in ("low", "high", "exact")
    )
    centres = np.take_along_axis((high + low) / 2, cells, axis=0)
    # The second term allows for floating-point rounding error in the sums below, so that the bounds always hold.
    radii = np.take_along_axis(
        (high - low) / 2 + (abs(high) + abs(low)) * (dimension * 2.0**-50),
        cells,
        axis=0,
    )
    batch_size = max(
        1, _BOUNDS_BATCH_SIZE // max(len(ids), min(k, len(ids)) * dimension)
    )
    for start in range(0, len(queries), batch_size):
        batch_ids = query_ids[start : start + batch_size]
        batch = queries[start : start + batch_size]
        estimates = -batch.astype(float) @ centres.T
        margins = np.abs(batch).astype(float) @ radii.T
        estimates[batch_ids[:, None] == ids] = np.inf
        indices, distances, _ = refine_nearest_neighbours(
            batch, exact, estimates - margins, estimates + margins, k
        )
        rows, ranks = np.nonzero(distances != _MAX_DISTANCE)
        yield np.stack(
            [batch_ids[rows], ids[indices[rows, ranks]], -distances[rows, ranks]]
        )


def _search_tile(
    blocks: pa.Table, queries: pa.Table, dimension: int, k: int
) -> pa.Table:
    matches = [np.empty((3, 0), np.int64)]
    if len(blocks) and len(queries):
        matches += _search_block(
            blocks.to_pylist()[0],
            queries["vec_id"].to_numpy(),
            _to_matrix(queries, dimension),
            k,
        )
    return pa.table(list(np.hstack(matches)), ["query_id", "vec_id", "score"])


def top_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Find each query's ``k`` highest inner products, or all if there are fewer. Ties go to the smaller id.

    Both inputs need ``vec_id`` and the integer array ``vector``; other columns are ignored. A query never matches the
    vector with the same id. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the greatest
    vector. Rows are dropped if their id, vector or any component is null, or if their squared norm would overflow
    a long.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.
    """
    if k < 1:
        raise ValueError("k must be positive")
    vectors, queries = materialize(_prepare_search_vectors(vectors)), materialize(
        _prepare_search_vectors(queries)
    )
    shapes = [
        df.agg(F.count("*"), zeroifnull(F.max(size("vector")))).first()
        for df in (vectors, queries)
    ]
    dimension = max(1, *(length for _, length in shapes))
    block_rows = min(_MAX_BLOCK_ROWS, ceil(block_values / dimension))
    n_blocks, n_query_blocks = (
        max(1, ceil(row_count / block_rows)) for row_count, _ in shapes
    )

    def hash_to_block(count: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(count))

    def explode_block_ids(count: int) -> Column:
        return explode(sequence(lit(0).cast("long"), lit(count - 1)))

    def group_by_tile(df: DataFrame):
        return df.repartition(n_tasks, "block", "query_block").groupBy(
            "block", "query_block"
        )

    n_tasks = min(
        2 * n_blocks * n_query_blocks,
        8 * int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    by_block = vectors.withColumn("block", hash_to_block(n_blocks)).groupBy("block")
    blocks = by_block.applyInArrow(
        lambda table: _build_block_approximation(table, dimension),
        _APPROXIMATION_SCHEMA,
    )
    probes = queries.withColumn(
        "query_block", hash_to_block(n_query_blocks)
    ).withColumn("block", explode_block_ids(n_blocks))
    matches = (
        group_by_tile(
            blocks.withColumn("query_block", explode_block_ids(n_query_blocks))
        )
        .cogroup(group_by_tile(probes))
        .applyInArrow(
            lambda block, query_block: _search_tile(block, query_block, dimension, k),
            _MATCHES_SCHEMA,
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
