"""Near-duplicate embedding detection using spherical-cap filters and exact cosine verification.

Identical vectors are deduplicated into one item. Each item is list-decoded to the filters it passes (see
:mod:`cap_filters`), and only filter IDs are shuffled for the join. Items that share a filter are verified in blocks
(see :mod:`blocks`). The number of directions scales with the largest group, so random collisions per vector do not
grow with the table size.
"""

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    expr,
    first,
    lit,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from marketflow.llm.blocks import (
    assign_blocks,
    compare_blocks,
    deduplicate_by_digest,
    assign_components,
)
from marketflow.llm.cap_filters import CapFilters
from marketflow.llm.columns import fingerprint, is_finite_vector
from marketflow.llm.tiles import filter_shared_buckets, join_within_buckets
from marketflow.llm.words import slice_by_weight
from marketflow.session import materialize
from marketflow.sources.scratch import Scratch

DIRECTIONS_PER_VECTOR = 512

_DECODE_BATCH_SIZE = 2**18


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix, scaling each by a power of two so squares cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _meets_cosine_threshold(
    left: pa.ListArray, right: pa.ListArray, cosine: float
) -> np.ndarray:
    lhs = _to_scaled_matrix(left)
    rhs = _to_scaled_matrix(right)
    return (
        lhs
        @ rhs.T
        / np.sqrt(np.outer((lhs * lhs).sum(axis=1), (rhs * rhs).sum(axis=1)))
        >= cosine
    )


def _assign_filter_buckets(
    batches: Iterator[pa.RecordBatch], **design
) -> Iterator[pa.RecordBatch]:
    get_filters = lru_cache(8)(partial(CapFilters, **design))
    for input_batch in batches:
        for batch in slice_by_weight(
            input_batch, input_batch["length"].to_numpy() + 64, _DECODE_BATCH_SIZE
        ):
            lengths = batch["length"].to_numpy()
            for length in np.unique(lengths).tolist():
                items = batch.filter(lengths == length)
                counts, filter_ids = get_filters(length).passed(
                    _to_scaled_matrix(items["values"])
                )
                postings = items.drop_columns("values").take(
                    np.repeat(np.arange(len(items)), counts)
                )
                yield postings.append_column("filter", pa.array(filter_ids))


def _filter_postings(
    items: DataFrame, cosine: float, recall: float, seed: int
) -> DataFrame:
    """Return ``node``, ``group``, ``length`` and a group-scoped ``bucket`` for each filter an item passes."""
    (max_group_size,) = (
        items.groupBy("group", "length").count().agg(zeroifnull(F.max("count"))).first()
    )
    directions = DIRECTIONS_PER_VECTOR * (max_group_size + 1)
    decode = partial(
        _assign_filter_buckets,
        directions=directions,
        cosine=cosine,
        recall=recall,
        seed=seed,
    )
    postings = items.select("node", "group", "length", "values").mapInArrow(
        decode, "node long, group long, length int, filter long"
    )
    return postings.select(
        "node", "group", "length", xxhash64("group", "length", "filter").alias("bucket")
    )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    cosine: float = 0.98,
    within: str | None = None,
    recall: float = 0.9999,
    seed: int = 0,
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity, computed in double precision, is at least ``cosine``.

    If ``within`` is set, rows must also have the same non-null value in that column. Pairs below the threshold are
    never linked. A pair exactly at the threshold is found with a probability of about ``recall``, and more similar
    pairs with a higher one. Vectors that are null, empty, all zero, or contain null or non-finite values are never
    linked, nor are vectors of different lengths.

    Returns one row per input row with ``vec_id``, ``n_links`` (number of other rows directly linked), ``component_id``
    (the smallest ID in its connected component) and ``kept`` (whether that is the row's own ID). Rows with duplicate
    or null IDs are counted separately. Other columns are ignored.
    """
    if not (0 < cosine <= 1 and 0 < recall < 1):
        raise ValueError("cosine must lie in (0, 1] and recall in (0, 1)")
    group = col(within) if within else lit(0)
    is_valid = (
        is_finite_vector("embedding")
        & exists("embedding", lambda value: value != 0)
        & group.isNotNull()
    )
    rows = vectors.select(
        col("vec_id").cast("long"),
        when(is_valid, fingerprint(group, "embedding")).alias("digest"),
        xxhash64(group).alias("group"),
        size("embedding").alias("length"),
        col("embedding").alias("values"),
    )
    with Scratch(vectors.sparkSession) as scratch:
        agg_exprs = [
            first(column).alias(column) for column in ("group", "length", "values")
        ]
        items = scratch.table(deduplicate_by_digest(rows, "vec_id", *agg_exprs))
        postings = scratch.table(_filter_postings(items, cosine, recall, seed))
        # Near-duplicates share the same large bucket, so anchoring on it groups them into few blocks.
        anchored = (
            filter_shared_buckets(postings, scratch)
            .groupBy("node", "group", "length")
            .agg(
                xxhash64(F.max(struct("crowd", "bucket")), "group", "length").alias(
                    "anchor"
                ),
                collect_list("bucket").alias("buckets"),
            )
        )
        members = scratch.table(
            assign_blocks(scratch.table(anchored), col("length"), scratch)
        )
        filters = members.select(
            "block", "group", "length", explode("buckets").alias("bucket")
        ).distinct()
        filters = scratch.table(filter_shared_buckets(scratch.table(filters), scratch))
        join_condition = expr(
            "l.block < r.block AND l.group = r.group AND l.length = r.length"
        )
        pairs = (
            join_within_buckets(filters, filters, "block", join_condition)
            .select("l.block", "r.block")
            .distinct()
        )
        block_items = items.join(members.select("node", "block"), "node")
        comparisons = compare_blocks(
            block_items, pairs, partial(_meets_cosine_threshold, cosine=cosine), scratch
        )
        labeled = rows.select("vec_id", "digest").join(
            assign_components(items, comparisons, scratch), "digest", "left"
        )
        component_id = coalesce("component_id", "vec_id")
        return materialize(
            labeled.select(
                "vec_id",
                zeroifnull("n_links").alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("vec_id")).alias("kept"),
            )
        )
