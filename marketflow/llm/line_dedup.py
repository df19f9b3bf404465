"""Remove exact and near-duplicate lines across a corpus using only DataFrame operations.

1. Each distinct line gets a MinHash signature over all its character shingles, split into LSH bands.
2. Lines that share a band are candidates. Each is verified against its bucket's leader, the line most likely to be
   similar to the others, so a group of n near-duplicates takes n comparisons.
3. Lines outside their leader's connected component are verified against the rest of their bucket. This gives the same
   components as verifying every candidate pair.
4. Union-find merges the verified pairs, and only the first line of each component is kept.

Signatures use one-permutation hashing (Li, Owen and Zhang, 2012): a shingle is assigned to one of ``BINS`` bins, and
under each permutation the minima of every ``BAND_ROWS`` bins form a band. A shingle therefore updates 6 minima instead
of all 48. Lines with similarity s share one of the 12 bands with a probability of about 1 - (1 - s**4)**12, which is
99.8% at 0.8. Lines with few shingles fill the bins too unevenly for this to hold, so they get multiple signatures.

Per-bucket and per-component aggregates are materialized before being joined back. This lets adaptive query execution
split a skewed key across tasks, which it cannot do when the join and the aggregate share a stage.

Per-shingle expressions avoid lambdas, which Spark's code generation does not support, and use bitwise operations
instead of integer arithmetic, whose overflow check costs about as much as hashing the shingle.
"""

import random
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_size,
    array_union,
    bit_xor,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    contains,
    count,
    encode,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    make_valid_utf8,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from marketflow.llm.columns import with_row_key
from marketflow.llm.components import find_component_roots, replace_with_root
from marketflow.llm.tiles import join_within_buckets
from marketflow.operators.lookups import broadcast_if_small
from marketflow.session import changed_settings, materialize
from marketflow.sources.scratch import Scratch

PERMUTATIONS, BINS, BAND_ROWS = 6, 8, 4
SHORT_LINE_SHINGLES, SHORT_LINE_SIGNATURES = 48, 4

# Buckets are sorted in arrays of about ``BATCH_BUCKETS``, excluding those already found to be shared in a
# 1-in-``PROBE_STEP`` sample of lines.
BATCH_BUCKETS, PROBE_STEP = 2**16, 256

_BAND_COLUMNS = [f"band_{i}" for i in range(PERMUTATIONS)]
_BITMAP_WORDS = 16
_WHITESPACE = " \t\r\x0b\x0c"

# Size the first-level aggregation hash maps, which every shingle probes, to hold all of a task's bins.
_LARGE_HASH_MAP_CONF = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "19",
    "spark.sql.codegen.aggregate.map.twolevel.partialOnly": "false",
}

# Those hash maps probe only two adjacent slots per key, so avoid numbering a line's bins consecutively.
_BIN_SHIFT = 5

# Number of shingles hashed per row when building a line's shingle set. Must be a power of two.
_SHINGLES_PER_CHUNK = 32

# Hashes do not benefit from dictionary encoding. Sort-based aggregation collects lists with one sort, whereas object
# hash aggregation would overflow its map and need two.
_DEDUP_CONF = {
    "parquet.enable.dictionary": "false",
    "spark.sql.execution.useObjectHashAggregateExec": "false",
}

# Random bits do not compress.
_UNCOMPRESSED_PARQUET_CONF = {"spark.sql.parquet.compression.codec": "none"}


def _split_lines(text_col: str) -> Column:
    """Split text into lines, repairing invalid UTF-8.

    ``split`` repairs everything except surrogates, so the slower ``make_valid_utf8`` only runs on text containing
    their lead byte, 0xED.
    """
    may_have_surrogates = contains(col(text_col).cast("binary"), lit(b"\xed"))
    return split(
        when(may_have_surrogates, make_valid_utf8(text_col)).otherwise(col(text_col)),
        "\n",
    )


def _trim_line(line: Column) -> Column:
    """Trim surrounding whitespace. ``btrim`` scans the whole line, so it only runs on lines that need it."""
    needs_trim = reduce(
        or_, (line.startswith(char) | line.endswith(char) for char in _WHITESPACE)
    )
    return when(needs_trim, btrim(line, lit(_WHITESPACE))).otherwise(line)


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line. ``line_id`` and ``check`` are independent hashes of its trimmed text."""
    return (
        with_row_key(docs)
        .select(
            "row.doc_id",
            "row_key",
            posexplode(_split_lines("row.text")).alias("position", "line"),
        )
        .withColumn("line", _trim_line(col("line")))
        .filter(col("line") != "")
        .withColumns({"line_id": xxhash64("line"), "check": xxhash64(lit(1), "line")})
    )


def _encode_code_points(line_col: str) -> Column:
    """Encode as UTF-32 (four bytes per character) so a shingle at any offset can be sliced in constant time."""
    return encode(line_col, "UTF-32")


def _last_shingle_start(width: int) -> Column:
    """Return the 1-based byte position in ``points`` where the last shingle starts."""
    return greatest(lit(1), length("points") - (4 * width - 1))


def _explode_shingle_chunks(lines: DataFrame, width: int) -> DataFrame:
    """Explode each ``line`` into a row per ``chunk`` of shingle hashes, padding the last chunk with the last hash."""
    offsets = range(1, 4 * _SHINGLES_PER_CHUNK, 4)
    hashes = (
        f"xxhash64(substring(points, least(start | {offset}, last_start), {4 * width}))"
        for offset in offsets
    )
    return (
        lines.withColumn("points", _encode_code_points("line"))
        .withColumn("last_start", _last_shingle_start(width))
        .withColumn(
            "start",
            F.expr(f"explode(sequence(0, last_start, {4 * _SHINGLES_PER_CHUNK}))"),
        )
        .withColumn("chunk", F.expr(f"array({', '.join(hashes)})"))
    )


def _collect_shingles(chunk: Column | str) -> Column:
    return flatten(collect_list(chunk))


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _evaluate_once(expr: Column) -> Column:
    """Evaluate ``expr`` once per row via a generator. The optimizer would inline a projection into each filter use."""
    return explode(array(expr))


def _permute_hashes(hash_col: str, permutation_index: int) -> Column:
    """Rotate the hashes so each permutation orders by different bits, then XOR them with a seeded random mask."""
    rotation = 10 * permutation_index + 1
    rotated = shiftleft(hash_col, rotation).bitwiseOR(
        shiftrightunsigned(hash_col, 64 - rotation)
    )
    return rotated.bitwiseXOR(random.Random(permutation_index).getrandbits(63))


def _compute_signatures(lines: DataFrame, width: int) -> DataFrame:
    """Compute MinHash bands in one shuffle. Each row has ``line_id``, ``repeated`` and one bin group's bands."""
    distinct_lines = lines.groupBy("line_id").agg(
        F.min("line").alias("line"), (count("*") > 1).alias("repeated")
    )
    n_signatures = when(
        length("points") < 4 * (SHORT_LINE_SHINGLES + width), SHORT_LINE_SIGNATURES
    ).otherwise(1)
    shingles = (
        distinct_lines.select(
            "line_id", "repeated", _encode_code_points("line").alias("points")
        )
        .withColumn("signature", explode(sequence(lit(1), n_signatures)))
        .withColumn(
            "start", explode(sequence(lit(1), _last_shingle_start(width), lit(4)))
        )
        .withColumn(
            "hash", xxhash64("signature", substring("points", col("start"), 4 * width))
        )
    )
    # Pack ``repeated`` into the lowest bit to avoid comparing an extra grouping key for every shingle.
    bin_number = F.expr(
        f"(((signature << 4) | (hash & {BINS - 1})) << {_BIN_SHIFT}) | int(repeated)"
    )
    minima = shingles.groupBy("line_id", bin_number.alias("bin")).agg(
        *(
            F.min(_permute_hashes("hash", i)).alias(band)
            for i, band in enumerate(_BAND_COLUMNS)
        )
    )
    bin_groups = minima.groupBy(
        "line_id", F.expr(f"bin & ~{(BAND_ROWS - 1) << _BIN_SHIFT}").alias("run")
    )
    bands = bin_groups.agg(
        *(bit_xor(xxhash64(band)).alias(band) for band in _BAND_COLUMNS)
    )
    return bands.select(
        "line_id", F.expr("(run & 1) = 1").alias("repeated"), *_BAND_COLUMNS
    )


def _find_shared_buckets(
    entries: DataFrame, entry_count: int, scratch: Scratch
) -> DataFrame:
    """Return every ``bucket`` with more than one entry.

    Most buckets have a single entry and shuffle cost scales with row count, so buckets are shuffled in arrays, which
    are sorted to find adjacent duplicates. Hot buckets would skew the array sizes, so they are detected up front from
    a sample of lines.
    """
    sample_counts = (
        entries.filter(col("line_id") % PROBE_STEP == 0).groupBy("bucket").count()
    )
    hot_buckets = scratch.table(sample_counts.filter("count > 1").select("bucket"))
    batch = pmod(
        "bucket",
        lit(max(16 * _get_shuffle_partitions(entries), entry_count // BATCH_BUCKETS)),
    )
    remaining_shared = (
        entries.join(broadcast_if_small(hot_buckets), "bucket", "left_anti")
        .select(batch.alias("batch"), "bucket")
        .groupBy("batch")
        .agg(sort_array(collect_list("bucket")).alias("buckets"))
        .select(
            "buckets",
            posexplode(F.slice("buckets", 2, size("buckets"))).alias(
                "previous", "bucket"
            ),
        )
        .filter(col("bucket") == get("buckets", col("previous")))
    )
    return scratch.table(
        remaining_shared.select("bucket").distinct().union(hot_buckets)
    )


def _find_candidates(
    signatures: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return candidate pairs from two-line buckets, and (``line_id``, ``bucket``, ``crowd``) rows for larger buckets.

    Most shared buckets hold two lines, whose IDs come from the same aggregation as the count. Only larger buckets are
    joined back to their lines.
    """
    entries = signatures.select(
        "line_id", explode(array(*_BAND_COLUMNS)).alias("bucket")
    )
    buckets = _find_shared_buckets(
        entries, len(_BAND_COLUMNS) * signatures.count(), scratch
    )
    entries = scratch.table(
        entries.join(broadcast_if_small(buckets), "bucket", "left_semi")
    )
    pair_cols = F.min("line_id").alias("one"), F.max("line_id").alias("other")
    shared = scratch.table(
        entries.groupBy("bucket")
        .agg(count("*").alias("crowd"), *pair_cols)
        .filter("crowd > 1")
    )
    pairs = shared.filter("crowd = 2").select("one", "other").distinct()
    large_buckets = broadcast_if_small(
        shared.filter("crowd > 2").select("bucket", "crowd")
    )
    return scratch.table(pairs), scratch.table(entries.join(large_buckets, "bucket"))


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return the line ID pairs whose full shingle sets meet the Jaccard threshold.

    The shorter line's set is only built if the pair passes the length filter. A single ``array_union`` then gives both
    that set's size and the union size: it preserves input order, so a sentinel appended to the shorter line's shingles
    directly follows their distinct values.
    """
    pairs_df = pairs.select(
        least(*pairs.columns).alias("one"), greatest(*pairs.columns).alias("other")
    ).distinct()
    for id_col in ("one", "other"):
        text_struct = struct("length", "line").alias(f"{id_col}_text")
        pairs_df = pairs_df.join(
            texts.select(col("line_id").alias(id_col), text_struct), id_col
        )
    sentinel = lit(0).cast("long")
    union_size = size("merged").cast("long") - 1
    overlap = col("set_size") + array_position("merged", sentinel) - 1 - union_size
    shorter = least("one_text", "other_text")
    longer = greatest("one_text", "other_text")
    sides = posexplode(array(shorter["line"], longer["line"])).alias("side", "line")
    # Repartition explicitly, since Spark would otherwise choose the task count from the small input size.
    pairs_df = pairs_df.repartition(_get_shuffle_partitions(pairs_df), "one", "other")
    lines = pairs_df.select("one", "other", shorter["length"].alias("length"), sides)
    shingle_lists = (
        _collect_shingles(F.expr(f"if(side = {i}, chunk, null)")).alias(f"shingles_{i}")
        for i in (0, 1)
    )
    return (
        _explode_shingle_chunks(lines, width)
        .groupBy("one", "other", "length")
        .agg(*shingle_lists)
        .withColumn("set", array_distinct("shingles_1"))
        .withColumn("set_size", _evaluate_once(size("set").cast("long")))
        .filter(f"100 * greatest(1, length - {width} + 1) >= {percent} * set_size")
        .withColumn("merged", array_union(concat("shingles_0", array(sentinel)), "set"))
        .withColumn("similar", _evaluate_once(100 * overlap >= percent * union_size))
        .filter("similar")
        .select("one", "other")
    )


def _build_shingle_bitmaps(texts: DataFrame, width: int) -> DataFrame:
    """Compute each line's distinct shingle count and a bitmap in which each shingle toggles one bit."""
    sets = (
        _explode_shingle_chunks(texts, width)
        .groupBy("line_id")
        .agg(array_distinct(_collect_shingles("chunk")).alias("set"))
    )
    # Sets are never empty. A plain explode would add a non-empty check that computes each set twice.
    shingles = sets.select("line_id", explode_outer("set").alias("hash"))
    word = pmod(shiftright("hash", 6), lit(_BITMAP_WORDS))
    bit = F.expr("shiftleft(1L, int(hash & 63))")
    bitmap_cols = [
        bit_xor(when(word == i, bit).otherwise(0)).alias(f"bits_{i}")
        for i in range(_BITMAP_WORDS)
    ]
    return shingles.groupBy("line_id").agg(count("*").alias("size"), *bitmap_cols)


def _find_unverified_pairs(
    members: DataFrame, texts: DataFrame, width: int, percent: int, scratch: Scratch
) -> DataFrame:
    """Find unverified candidate pairs that span different components and pass the bitmap filter.

    The Hamming distance between two bitmaps is a lower bound on the size of their sets' symmetric difference, so the
    join never discards a similar pair.
    """
    unmatched = members.filter("root <> leader_root")
    bucket_members = members.join(
        scratch.table(unmatched.select("bucket").distinct()), "bucket"
    )
    bitmaps = _build_shingle_bitmaps(
        texts.join(bucket_members, "line_id", "left_semi"), width
    )
    sketches = scratch.table(bucket_members.join(bitmaps, "line_id"))
    # Doubles represent these small integers exactly and avoid overflow checks.
    hamming = reduce(
        add,
        (
            F.expr(f"double(bit_count(l.bits_{i} ^ r.bits_{i}))")
            for i in range(_BITMAP_WORDS)
        ),
    )
    min_difference = greatest(hamming, F.expr("abs(double(l.size) - r.size)"))
    may_be_similar = (100 + percent) * min_difference <= (100 - percent) * F.expr(
        "double(l.size) + r.size"
    )
    join_condition = F.expr("l.root <> r.root") & may_be_similar
    pairs = join_within_buckets(
        sketches.filter("root <> leader_root"), sketches, "line_id", join_condition
    )
    return pairs.select("l.line_id", "r.line_id").toDF("one", "other")


def _centrality() -> Column:
    """Return a sort key ranking a bucket's lines by how likely they are to match the rest. Only affects performance.

    Near-duplicates tend to cluster around a dominant variant, so it ranks highest. If there is none, the lines share
    a common passage, and the shortest ranks highest because it has the least unique text.
    """
    dominance = when(col("copies") >= sqrt("crowd"), col("copies"))
    return struct(
        dominance.alias("dominance"), (-col("length")).alias("brevity"), "line_id"
    )


def _filter_candidate_occurrences(
    lines: DataFrame, signatures: DataFrame, candidates: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the occurrences of lines that are repeated or in ``candidates``. No other line affects deduplication.

    Only candidates are compared, so ``line`` is set to null for the rest.
    """
    repeated = signatures.filter("repeated").select(
        "line_id", lit(False).alias("compared")
    )
    line_ids = repeated.union(candidates.withColumn("compared", lit(True)))
    line_ids = scratch.table(
        line_ids.groupBy("line_id").agg(F.max("compared").alias("compared"))
    )
    occurrences = lines.join(broadcast_if_small(line_ids), "line_id")
    return scratch.table(
        occurrences.withColumn("line", when(col("compared"), col("line"))).drop(
            "compared"
        )
    )


def _texts(occurrences: DataFrame) -> DataFrame:
    """Return one row per candidate ``line_id`` with its ``line``, ``check``, ``length`` and number of ``copies``."""
    return (
        occurrences.filter(isnotnull("line"))
        .groupBy("line_id")
        .agg(F.min("line").alias("line"), count("*").alias("copies"))
        .withColumns(
            {"check": xxhash64(lit(1), "line"), "length": length("line").cast("long")}
        )
    )


def _find_line_roots(
    pairs: DataFrame,
    entries: DataFrame,
    texts: DataFrame,
    width: int,
    percent: int,
    scratch: Scratch,
) -> DataFrame:
    """Map each non-root line's ``line_id`` and ``check`` to those of its component's ``root``."""
    leaders = (
        entries.join(texts, "line_id")
        .groupBy("bucket")
        .agg(F.max(_centrality())["line_id"].alias("leader"))
    )
    members = scratch.table(
        entries.join(scratch.table(leaders), "bucket").filter("line_id <> leader")
    )
    roots = find_component_roots(
        _verify_pairs(
            pairs.union(members.select("line_id", "leader")), texts, width, percent
        ),
        scratch,
    )

    labeled = members.withColumns(
        {"root": col("line_id"), "leader_root": col("leader")}
    )
    labeled = scratch.table(
        replace_with_root(
            replace_with_root(labeled, "root", roots), "leader_root", roots
        )
    )
    new_edges = _verify_pairs(
        _find_unverified_pairs(labeled, texts, width, percent, scratch),
        texts,
        width,
        percent,
    )
    merged = find_component_roots(
        replace_with_root(replace_with_root(new_edges, "one", roots), "other", roots),
        scratch,
    )
    resolved = replace_with_root(
        texts.select("line_id", "check", col("line_id").alias("root_id")),
        "root_id",
        roots,
    )
    root_keys = texts.select(
        col("line_id").alias("root_id"), struct("line_id", "check").alias("root")
    )
    return (
        replace_with_root(resolved, "root_id", merged)
        .filter("root_id <> line_id")
        .join(root_keys, "root_id")
        .drop("root_id")
    )


def _find_duplicate_positions(
    lines: DataFrame, roots: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the positions of duplicate lines as ``removed`` for each document that has any."""
    join_keys = ["line_id", "check"]
    sort_key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", "row_key", "position"
    ).alias("place")
    joined = lines.join(broadcast_if_small(scratch.table(roots)), join_keys, "left")
    labeled = scratch.table(
        joined.select(
            *(coalesce(f"root.{key}", key).alias(key) for key in join_keys), sort_key
        )
    )
    first_seen = labeled.groupBy(join_keys).agg(
        F.min("place").alias("first"), count("*").alias("copies")
    )
    duplicates = labeled.join(
        scratch.table(first_seen.filter("copies > 1")), join_keys
    ).filter("place > first")
    return duplicates.groupBy("place.row_key").agg(
        collect_set("place.position").alias("removed")
    )


def dedup_lines(
    docs: DataFrame, width: int = 8, percent: int = 80, removed: str = "n_removed"
) -> DataFrame:
    """Deduplicate the lines in ``text``, keeping the first line of each connected component.

    Lines are split on line feeds and compared without surrounding whitespace. Two lines are linked if their sets of
    ``width``-character shingles have a Jaccard similarity of at least ``percent`` / 100; a shorter line is one shingle.
    The LSH bands are tuned for ``percent`` of 80 and above. Lines are ordered by ``doc_id`` (nulls last), then by row
    hash for documents that share an ID, then by position in the document.

    Blank lines and null or empty texts are always preserved. Rows identical in every column are treated as the same
    document and get the same result. The number of removed lines is written to the column named by ``removed``,
    replacing it if it exists. All other columns are preserved.
    """
    if width < 1 or percent not in range(1, 101):
        raise ValueError(
            "width must be positive, and percent a whole number from 1 to 100"
        )
    lines = _explode_lines(docs)
    with Scratch(docs.sparkSession) as scratch, changed_settings(
        scratch.spark, _DEDUP_CONF
    ):
        with changed_settings(
            scratch.spark, _LARGE_HASH_MAP_CONF | _UNCOMPRESSED_PARQUET_CONF
        ):
            signatures = scratch.table(_compute_signatures(lines, width))
        pairs, bucket_entries = _find_candidates(signatures, scratch)
        candidates = bucket_entries.select("line_id").union(
            pairs.select(explode(array("one", "other")))
        )
        occurrences = _filter_candidate_occurrences(
            lines, signatures, candidates, scratch
        )
        roots = _find_line_roots(
            pairs,
            bucket_entries,
            scratch.table(_texts(occurrences)),
            width,
            percent,
            scratch,
        )
        duplicate_positions = materialize(
            _find_duplicate_positions(occurrences, roots, scratch)
        )
    retained_positions = array_except(sequence(lit(0), size("lines") - 1), "removed")
    deduplicated_text = array_join(
        transform(retained_positions, lambda position: get("lines", position)), "\n"
    )
    row = (
        col("row")
        .withField(
            "text",
            when(isnull("removed"), col("row.text")).otherwise(deduplicated_text),
        )
        .withField(removed, zeroifnull(array_size("removed")).cast("long"))
    )
    return (
        with_row_key(docs)
        .join(
            broadcast_if_small(duplicate_positions, 4 * size("removed")),
            "row_key",
            "left",
        )
        .withColumn("lines", when(isnotnull("removed"), _split_lines("row.text")))
        .select(inline(array(row)))
    )
