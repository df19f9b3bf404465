"""Exact, size-aware Jaccard self-join on documents' word shingles.

1. Documents with identical shingle sets are deduplicated into one item. A set with too many unshared shingles cannot
   meet the threshold. Probing a sample of each set prunes most of these, and the rest remain candidates.
2. Shingles are ranked by exact frequency, rarest first. Two sets that must overlap in o shingles share two among the
   first n - o + 2 of each, which reduces the Jaccard join to an overlap join on these prefixes.
3. The overlap join is size-aware (Deng, Tao and Li, SIGMOD 2018). Light prefixes enumerate their two-shingle subsets
   and use them as join keys. Heavy prefixes avoid that quadratic cost by scanning their shingles' inverted lists and
   counting matches. The boundary between light and heavy minimizes the estimated cost.
4. Candidates are verified on their full sets. Steps 3 and 4 operate on blocks of sets; see :mod:`blocks`.

Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    log2,
    min_by,
    posexplode,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from marketflow.llm.blocks import (
    assign_blocks,
    compare_blocks,
    deduplicate_by_digest,
    assign_components,
)
from marketflow.llm.columns import fingerprint, with_row_key, sanitize_text
from marketflow.llm.tiles import filter_shared_buckets, join_within_buckets
from marketflow.llm.words import (
    Words,
    run_offsets,
    run_positions,
    mix_hashes,
    rebatch_by_bytes,
)
from marketflow.operators.lookups import broadcast_if_small
from marketflow.session import materialize
from marketflow.sources.scratch import Scratch

# Estimated cost of shuffling and sorting one enumerated subset, relative to scanning one inverted list entry.
SUBSET_COST = 4

# Fraction of a set probed for unshared shingles, as a multiple of the fraction needed to prune the set.
_PROBE_MARGIN = 2.5
_MATRIX_COLUMNS = 8192


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles. A shorter text is one shingle."""
    words = Words.of(pc.ascii_lower(texts))
    # Zero padding keeps a short text's single shingle from extending into the next text.
    text_indices, positions = run_positions(words.counts)
    starts = run_offsets(words.counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[starts[text_indices] + positions] = words.hashes()[words.places]
    shingles = padded[:-width]
    for offset in range(1, width):
        shingles = mix_hashes(shingles) + padded[offset : offset - width]
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    sorted_hashes = (
        np.sort(shingles[start : start + count].view(np.int64))
        for start, count in zip(starts, counts)
    )
    return [
        np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
        for hashes in sorted_hashes
    ]


def _to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(
        run_offsets(list(map(len, arrays))), np.concatenate(arrays)
    )


def _build_set_profiles(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Compute each row's shingle set size, ``digest`` and ``probes`` (its shingles in a fixed hash range)."""
    probe_threshold = round(256 * _PROBE_MARGIN * (100 - percent) / 100)

    @arrow_udf("struct<n_shingles: long, digest: binary, probes: array<long>>")
    def profile_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in rebatch_by_bytes(batches):
            sets = shingle_sets(batch, width)
            digests = pa.array(
                [xxhash.xxh3_128_digest(s) if len(s) else None for s in sets],
                pa.binary(),
            )
            probes = _to_list_array([s[s & 255 < probe_threshold] for s in sets])
            sizes = pa.array(map(len, sets), pa.int64())
            yield pa.StructArray.from_arrays(
                [sizes, digests, probes], ["n_shingles", "digest", "probes"]
            )

    return texts.select("doc_id", "text_key", profile_udf("text").alias("set")).select(
        "doc_id", "text_key", "set.*"
    )


def _min_overlap(size_col: str, percent: int) -> Column:
    return expr(f"({percent} * {size_col} + 99) div 100")


def _build_candidate_sets(
    texts: DataFrame, profiles: DataFrame, items: DataFrame, width: int, percent: int
) -> DataFrame:
    """Prune items with too many unshared probes and return the rest with their full shingle sets as ``values``."""

    @arrow_udf("array<long>")
    def shingles_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in rebatch_by_bytes(batches):
            yield _to_list_array(shingle_sets(batch, width))

    unshared_counts = (
        profiles.select(
            xxhash64("digest").alias("owner"), explode("probes").alias("shingle")
        )
        .groupBy("shingle")
        .agg(F.min("owner").alias("first_owner"), F.max("owner").alias("last_owner"))
        .filter("first_owner = last_owner")
        .groupBy("first_owner")
        .agg(F.count("*").alias("unshared"))
    )
    candidates = materialize(
        items.join(unshared_counts, xxhash64("digest") == col("first_owner"), "left")
        .filter(col("size") - zeroifnull("unshared") >= _min_overlap("size", percent))
        .select("text_key", "node", "copies", "size")
    )
    candidate_texts = texts.join(
        broadcast_if_small(candidates), "text_key"
    ).dropDuplicates(["node"])
    return candidate_texts.select(
        "node", "copies", "size", shingles_udf("text").alias("values")
    )


def _build_prefixes(sets: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Compute each set's ``prefix``, excluding unshared shingles, and its ``anchor``.

    The anchor is the rarest shingle that is at least half as frequent as the last one in the prefix. This skips
    shingles introduced by small edits, so near-duplicates of the same text usually get the same anchor.
    """
    min_overlap = _min_overlap("size", percent)
    return (
        filter_shared_buckets(
            sets.select("node", "size", explode("values").alias("bucket")), scratch
        )
        .groupBy("node", "size")
        .agg(sort_array(collect_list(struct("crowd", "bucket"))).alias("ranked"))
        .filter(F.size("ranked") >= min_overlap)
        .select(
            "node",
            "size",
            F.slice(
                "ranked", 1, (F.size("ranked") - min_overlap + 2).cast("int")
            ).alias("rarest"),
        )
        .withColumn(
            "anchor",
            expr(
                "filter(rarest, one -> 2 * one.crowd >= element_at(rarest, -1).crowd)[0].bucket"
            ),
        )
        .select("node", "size", "anchor", col("rarest.bucket").alias("prefix"))
    )


def choose_prefix_boundary(costs: Sequence[tuple[int, float, float]]) -> int:
    """Return the cheapest width cutoff for light prefixes, given (width, subsets to enumerate, entries to scan)."""
    best_width, savings, max_savings = 0, 0, 0
    for width, n_subsets, n_scanned in sorted(costs):
        savings += n_scanned - SUBSET_COST * n_subsets
        if savings > max_savings:
            best_width, max_savings = width, savings
    return best_width


def _find_candidate_block_pairs(
    members: DataFrame, percent: int, boundary: int | None, scratch: Scratch
) -> DataFrame:
    """Find block pairs whose members' prefixes share two shingles and whose set sizes can meet the threshold."""
    bounds = F.min("smallest").alias("smallest"), F.max("largest").alias("largest")
    postings = members.selectExpr(
        "block", "size AS smallest", "size AS largest", "explode(prefix) AS bucket"
    )
    index = scratch.table(
        filter_shared_buckets(
            scratch.table(postings.groupBy("block", "bucket").agg(*bounds)), scratch
        )
    )
    blocks = scratch.table(
        index.groupBy("block").agg(
            *bounds,
            F.count("*").alias("width"),
            F.sum("crowd").alias("scanned"),
            sort_array(collect_list(struct("bucket", "crowd"))).alias("prefix"),
        )
    )
    if boundary is None:
        by_magnitude = blocks.groupBy(F.pow(2, ceil(log2("width"))).cast("long"))
        costs = by_magnitude.agg(expr("sum(width * (width - 1) / 2)"), F.sum("scanned"))
        boundary = choose_prefix_boundary(costs.collect())

    # Treat sets that can match on a single shingle as heavy, since a join on two-shingle subsets would miss them.
    is_light = (col("width") <= boundary) & (_min_overlap("smallest", percent) > 1)
    size_filter = expr(
        f"100 * l.largest >= {percent} * r.smallest AND 100 * r.largest >= {percent} * l.smallest"
    )
    pair_cols = least("l.block", "r.block"), greatest("l.block", "r.block")

    subsets = (
        blocks.filter(is_light)
        .select("*", posexplode("prefix").alias("place", "one"))
        .select(
            "*", explode(expr("slice(prefix, place + 2, size(prefix))")).alias("other")
        )
        .withColumns(
            {
                "bucket": xxhash64("one.bucket", "other.bucket"),
                "crowd": least("one.crowd", "other.crowd"),
            }
        )
        .select("block", "smallest", "largest", "bucket", "crowd")
    )
    light_pairs = join_within_buckets(
        subsets, subsets, "block", size_filter & (col("l.block") < col("r.block"))
    )

    heavy_postings = index.join(blocks.filter(~is_light), "block", "left_semi")
    heavy_pairs = (
        join_within_buckets(
            heavy_postings,
            index,
            "block",
            size_filter & (col("l.block") != col("r.block")),
        )
        .groupBy("l.block", "r.block")
        .agg(
            F.count("*").alias("common"),
            F.min(greatest("l.smallest", "r.smallest")).alias("size"),
        )
        .filter(col("common") >= least(lit(2), _min_overlap("size", percent)))
    )
    return (
        light_pairs.select(*pair_cols).union(heavy_pairs.select(*pair_cols)).distinct()
    )


def _meets_jaccard_threshold(
    left: pa.ListArray, right: pa.ListArray, percent: int
) -> np.ndarray:
    """Test all pairs against the threshold, computing exact overlaps as binary matrix products over shared shingles."""
    sizes = [side.value_lengths().to_numpy().astype(np.int64) for side in (left, right)]
    encoded = pa.concat_arrays([left.flatten(), right.flatten()]).dictionary_encode()
    codes = np.split(encoded.indices.to_numpy(), [sizes[0].sum()])
    is_shared = np.logical_and(
        *(np.bincount(side, minlength=len(encoded.dictionary)) for side in codes)
    )
    col_index = np.where(is_shared, np.cumsum(is_shared) - 1, -1)
    cells = [
        (np.repeat(np.arange(len(size)), size), col_index[side])
        for size, side in zip(sizes, codes, strict=True)
    ]
    overlaps = np.zeros((len(left), len(right)), np.int64)
    n_shared = int(is_shared.sum())
    for start in range(0, n_shared, _MATRIX_COLUMNS):
        matrices = [
            np.zeros((len(size), min(_MATRIX_COLUMNS, n_shared - start)), np.float32)
            for size in sizes
        ]
        for matrix, (rows, columns) in zip(matrices, cells, strict=True):
            in_chunk = (columns >= start) & (columns < start + _MATRIX_COLUMNS)
            matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)
    return 100 * overlaps >= percent * (sizes[0][:, None] + sizes[1] - overlaps)


def find_similar_documents(
    docs: DataFrame, width: int = 5, percent: int = 80, boundary: int | None = None
) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent`` / 100.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width`` words is one shingle;
    a text that is null or has no words has no shingles and is never linked. ``boundary`` overrides the cutoff between
    light and heavy prefixes, which only affects performance.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID in its connected
    component), ``n_links`` (number of other rows directly linked), ``text_key``, ``digest`` and ``leads`` (whether its
    set is the component's representative). Rows with duplicate or null IDs are counted separately. Other columns are
    ignored.
    """
    if width < 1 or percent not in range(1, 101):
        raise ValueError(
            "width must be positive, and percent a whole number from 1 to 100"
        )
    texts = docs.select("doc_id", sanitize_text().alias("text")).withColumn(
        "text_key", fingerprint("text")
    )
    with Scratch(docs.sparkSession) as scratch:
        profiles = scratch.table(_build_set_profiles(texts, width, percent))
        agg_exprs = F.min("text_key").alias("text_key"), F.min("n_shingles").alias(
            "size"
        )
        items = scratch.table(deduplicate_by_digest(profiles, "doc_id", *agg_exprs))
        sets = scratch.table(
            _build_candidate_sets(texts, profiles, items, width, percent)
        )
        members = scratch.table(
            assign_blocks(
                scratch.table(_build_prefixes(sets, percent, scratch)),
                col("size"),
                scratch,
            )
        )
        pairs = _find_candidate_block_pairs(members, percent, boundary, scratch)
        compare = partial(_meets_jaccard_threshold, percent=percent)
        comparisons = compare_blocks(
            sets.join(members.select("node", "block"), "node"), pairs, compare, scratch
        )
        return materialize(
            profiles.join(
                assign_components(items, comparisons, scratch), "digest", "left"
            ).select(
                "doc_id",
                "n_shingles",
                coalesce("component_id", "doc_id").alias("component_id"),
                zeroifnull("n_links").alias("n_links"),
                "text_key",
                "digest",
                coalesce("leads", lit(True)).alias("leads"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest ID in each :func:`find_similar_documents` component, preserving all columns.

    Ties are broken deterministically. Rows without words are never linked, so they are all kept. Only component
    representatives are shuffled.
    """
    linked = find_similar_documents(docs, width, percent).filter("n_links > 0")
    components = materialize(
        linked.select("text_key", "digest", "component_id", "leads").distinct()
    )
    rows = with_row_key(docs).withColumn(
        "text_key", fingerprint(sanitize_text("row.text"))
    )
    labeled = rows.join(broadcast_if_small(components), "text_key", "left")
    unlinked = labeled.filter("leads IS NULL").select("row")
    canonical = labeled.filter("leads AND row.doc_id <=> component_id")
    return unlinked.union(
        canonical.groupBy("digest").agg(min_by("row", "row_key")).drop("digest")
    ).select("row.*")
