"""Exact blockwise candidate verification for the set and embedding similarity joins.

A cluster of n near-duplicates has O(n^2) edges, too many to materialize. Items that are already mutual candidates are
therefore grouped into bounded-size blocks, and candidate pairs are generated between blocks. A task compares two
blocks as one matrix and emits only each item's edge count and one edge that preserves connectivity. Each item belongs
to exactly one block, so every pair is counted once.

Per-anchor and per-component aggregates are materialized before being joined back, so that adaptive query execution
(AQE) can split a skewed join key across tasks.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from marketflow.llm.components import find_component_roots, replace_with_root
from marketflow.sources.scratch import Scratch

BLOCK_ITEMS = 512
BLOCK_VALUES = 2**19

# Takes the ``values`` of two blocks and returns a boolean matrix of matching (left, right) item pairs.
Comparison = Callable[[pa.ListArray, pa.ListArray], np.ndarray]


def deduplicate_by_digest(df: DataFrame, id_col: str, *extra_aggs: Column) -> DataFrame:
    """Return one row per non-null ``digest`` with its count (``copies``), minimum id (``first_id``) and ``node`` id.

    Node ids are nondeterministic until the result is materialized.
    """
    return (
        df.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min(id_col).alias("first_id"), count("*").alias("copies"), *extra_aggs)
        .withColumn("node", monotonically_increasing_id())
    )


def assign_blocks(items: DataFrame, size: Column, scratch: Scratch) -> DataFrame:
    """Add ``block`` by hash-partitioning the items of each ``anchor`` into the fewest blocks that roughly fit them."""
    load = greatest(size / BLOCK_VALUES, lit(1 / BLOCK_ITEMS))
    split_counts = scratch.table(
        items.groupBy("anchor").agg(ceil(F.sum(load)).alias("splits"))
    )
    block_id = xxhash64("anchor", pmod(xxhash64("node"), "splits"))
    return (
        items.join(split_counts, "anchor")
        .withColumn("block", block_id)
        .drop("anchor", "splits")
    )


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Map each node of a symmetric adjacency matrix to the lowest index in its component, or -1 if isolated."""
    roots = np.full(len(adjacency), -1)
    for start in np.flatnonzero(adjacency.any(axis=1)).tolist():
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _compare_block_pair(
    left: pa.StructArray, right: pa.StructArray | None, compare: Comparison
) -> np.ndarray:
    if right is None:
        items = left
        adjacency = np.triu(compare(left.field("values"), left.field("values")), 1)
    else:
        items = pa.concat_arrays([left, right.cast(left.type)])
        adjacency = np.zeros((len(items), len(items)), bool)
        adjacency[: len(left), len(left) :] = compare(
            left.field("values"), right.field("values")
        )
    adjacency = adjacency | adjacency.T
    nodes = items.field("node").to_numpy()
    degrees = adjacency @ items.field("copies").to_numpy()
    return np.stack([nodes, degrees, nodes[_component_roots(adjacency)]])[
        :, degrees > 0
    ]


def _compare_block_pairs(
    batches: Iterator[pa.RecordBatch], compare: Comparison
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch["left_items"], batch["right_items"], strict=True)
        matches = [
            _compare_block_pair(left.values, right.values, compare)
            for left, right in pairs
        ]
        yield pa.record_batch(
            list(np.concatenate(matches, axis=1)), ["node", "links", "reaches"]
        )


def compare_blocks(
    members: DataFrame, pairs: DataFrame, compare: Comparison, scratch: Scratch
) -> DataFrame:
    """Compare items within each block and across the given distinct, unordered block ``pairs``.

    ``members`` has ``block``, ``node``, ``copies`` and the array ``values``. Returns one row per comparison and matched
    item, with ``node``, ``links`` (its degree, weighted by ``copies``) and ``reaches`` (its local component root).
    """
    items = collect_list(struct("node", "copies", "values"))
    blocks = scratch.table(members.groupBy("block").agg(items.alias("items")))
    inter_block = (
        pairs.toDF("left_block", "right_block")
        .join(blocks.toDF("left_block", "left_items"), "left_block")
        .join(blocks.toDF("right_block", "right_items"), "right_block")
        .select("left_items", "right_items")
    )
    intra_block = blocks.filter(F.size("items") > 1).select(
        col("items").alias("left_items")
    )
    all_pairs = inter_block.unionByName(intra_block, allowMissingColumns=True)
    result = all_pairs.mapInArrow(
        partial(_compare_block_pairs, compare=compare),
        "node long, links long, reaches long",
    )
    return scratch.table(result)


def assign_components(
    items: DataFrame, matches: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return ``n_links`` (degree of each copy), ``component_id`` (minimum connected id) and ``leads`` per ``digest``.

    ``leads`` marks the single representative of each connected component: the item with the minimum id.
    """
    roots = find_component_roots(matches.select("node", "reaches"), scratch)
    degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
    with_degrees = items.join(degrees, "node", "left").select(
        "digest",
        "node",
        "first_id",
        (zeroifnull("links") + col("copies") - 1).alias("n_links"),
    )
    with_roots = scratch.table(
        replace_with_root(with_degrees.withColumn("root", col("node")), "root", roots)
    )
    leaders = with_roots.groupBy("root").agg(
        F.min(struct(isnull("first_id"), "first_id", "node")).alias("leader")
    )
    return with_roots.join(scratch.table(leaders), "root").select(
        "digest",
        "n_links",
        col("leader.first_id").alias("component_id"),
        (col("leader.node") == col("node")).alias("leads"),
    )
