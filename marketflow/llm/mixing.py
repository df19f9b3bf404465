"""Mix sources to target weights, interleaved so that every contiguous range of the mix follows those proportions.

Each source's documents are shuffled, concatenated for as many epochs as its target needs, and split into blocks with a
fixed word count. Slot i is assigned to the source whose subinterval of [0, 1) contains the i-th van der Corput point,
and a source's k-th slot gets its k-th block. In any prefix of n slots, each source is then within O(log n) blocks of
its share, whereas random sampling would deviate by O(sqrt(n)).

Only sizes and keys are shuffled, and all numbering uses range partitioning, so heavily skewed sources are supported.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import cycle
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    conv,
    explode,
    greatest,
    least,
    lit,
    lpad,
    monotonically_increasing_id,
    regexp_count,
    reverse,
    sequence,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from marketflow.llm.columns import WORD_PATTERN, with_row_key, sanitize_text
from marketflow.operators.ordering import number_rows, with_running_total
from marketflow.session import materialize
from marketflow.sources.files import create_small_dataframe

MAX_SOURCES = 100_000
BLOCK_WORDS = 2048

_SOURCE_PLAN_SCHEMA = """source string, place int, source_size long, target double, quota long, epochs int,
    first_word long, first_block long, blocks long"""


class MixPlan(NamedTuple):
    """The result of planning a mix. Both tables identify input rows by ``row_key``; see :func:`columns.with_row_key`.

    ``documents`` has one row per input row: its ``doc_id``, ``size`` and ``source``, that source's ``source_size`` and
    ``target``, and the number of words sampled (``taken``). Each ``schedule`` row places a document segment in a
    ``slot`` at ``slot_offset``: ``words`` words starting at word ``doc_offset``, for the given ``epoch``.
    """

    documents: DataFrame
    schedule: DataFrame


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], budget: float, max_epochs: float
) -> list[Fraction]:
    """Allocate ``budget`` times the total size by weight, redistributing any excess over a source's ``max_epochs``."""
    if min([*weights, budget, max_epochs]) < 0:
        raise ValueError("weights, budget and max_epochs must not be negative")
    caps = [Fraction(max_epochs) * size for size in sizes]
    shares = list(map(Fraction, weights))
    remaining_words = Fraction(budget) * sum(sizes)
    remaining_weight = sum(shares)
    targets = [Fraction(0)] * len(sizes)
    nonzero_indices = [i for i, share in enumerate(shares) if share]
    for i in sorted(nonzero_indices, key=lambda i: caps[i] / shares[i]):
        targets[i] = min(caps[i], remaining_words * shares[i] / remaining_weight)
        remaining_words = remaining_words - targets[i]
        remaining_weight = remaining_weight - shares[i]
    return targets


def _collect_source_sizes(doc_sizes: DataFrame) -> dict[str | None, int]:
    totals = (
        doc_sizes.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before mixing")
    return dict(sorted(totals, key=lambda row: (row[0] is None, row[0])))


def _plan_sources(
    source_sizes: dict, targets: list[Fraction], block_words: int
) -> tuple[list[tuple], int]:
    """Return ``_SOURCE_PLAN_SCHEMA`` rows with global word and block offsets per source, and the total block count."""
    rows, first_word, first_block = [], 0, 0
    for source_index, ((source, size), target) in enumerate(
        zip(source_sizes.items(), targets, strict=True)
    ):
        quota = round(target)
        epochs = -(-quota // max(size, 1))
        num_blocks = -(-quota // block_words)
        rows.append(
            (
                source,
                source_index,
                size,
                float(target),
                quota,
                epochs,
                first_word,
                first_block,
                num_blocks,
            )
        )
        first_word = first_word + epochs * size
        first_block = first_block + num_blocks
    return rows, first_block


def _int_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _assign_block_slots(
    plan: DataFrame, num_sources: int, num_blocks: int
) -> DataFrame:
    """Assign a ``slot`` to each ``block``.

    The first 2**bits van der Corput points, scaled by 2**bits, are the bit-reversal permutation of range(2**bits), so a
    source whose range has one integer per block gets exactly one slot per block. Integers beyond the last block
    match no source, and their slots stay unused.
    """
    bits = max(1, (num_blocks - 1).bit_length())
    bin_width = max(1, num_blocks // max(1, num_sources))
    reversed_bits = conv(reverse(lpad(F.bin("id"), bits, "0")), 2, 10).cast("long")
    points = plan.sparkSession.range(2**bits).select(
        col("id").alias("slot"), reversed_bits.alias("point")
    )
    # Binning turns the range join on cumulative weights into an equi-join with at most three rows per source.
    last_block = col("first_block") + col("blocks") - 1
    bins = sequence(
        _int_div(col("first_block"), bin_width), _int_div(last_block, bin_width)
    )
    source_bins = plan.filter("blocks > 0").withColumn("cell", explode(bins))
    source_slots = (
        points.join(
            broadcast(source_bins), _int_div(col("point"), bin_width) == col("cell")
        )
        .filter(col("point").between(col("first_block"), last_block))
        .select("place", "slot")
    )
    ranked, _ = number_rows(source_slots, ["place", "slot"], "rank")
    return ranked.select((col("rank") - 1).alias("block"), "slot")


def _plan_document_epochs(doc_plan: DataFrame, seed: int) -> DataFrame:
    """Return one row per document and epoch, with its word range ``[start, end)`` in its source's shuffled stream."""
    doc_epochs = (
        doc_plan.filter("size > 0 AND epochs > 0")
        .withColumn("epoch", explode(sequence(lit(0), col("epochs") - 1)))
        .withColumn("lot", xxhash64(lit(seed), "epoch", "row_key"))
        .select(
            "place",
            "epoch",
            "lot",
            "row",
            "row_key",
            "doc_id",
            "size",
            "first_word",
            "first_block",
            "quota",
        )
    )
    with_totals, _ = with_running_total(
        doc_epochs, ["place", "epoch", "lot", "row"], "size", "total"
    )
    end = col("total") - col("first_word")
    return with_totals.withColumns(
        {"start": end - col("size"), "end": least(end, "quota")}
    ).filter("start < end")


def _plan_block_contents(doc_epochs: DataFrame, block_words: int) -> DataFrame:
    spanned_blocks = sequence(
        _int_div(col("start"), block_words), _int_div(col("end") - 1, block_words)
    )
    block_start = col("number") * block_words
    segment_start = greatest("start", block_start)
    return doc_epochs.withColumn("number", explode(spanned_blocks)).select(
        (col("first_block") + col("number")).alias("block"),
        (segment_start - block_start).alias("slot_offset"),
        "doc_id",
        "row",
        "row_key",
        "epoch",
        (segment_start - col("start")).alias("doc_offset"),
        (least("end", block_start + block_words) - segment_start).alias("words"),
    )


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budget: float = 1.0,
    max_epochs: float = 1.0,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the corpus word count, using each source for at most ``max_epochs`` epochs.

    ``weights`` is either a mapping by source, where missing sources default to 0, or a sequence cycled over the sources
    in code point order. Null counts as a source and sorts last. Up to ``MAX_SOURCES`` are supported. Targets are
    rounded to whole words, so a source's last block may be partial. The plan depends only on the rows and ``seed``.

    Null or empty texts have size 0 and are never sampled. Duplicate rows and rows with a null id are treated like any
    other. Extra columns only affect the shuffle order. Empty input produces empty tables.
    """
    doc_sizes = materialize(
        with_row_key(docs).select(
            "row.doc_id",
            col("row.source").cast("string").alias("source"),
            "row_key",
            regexp_count(sanitize_text("row.text"), lit(WORD_PATTERN))
            .cast("long")
            .alias("size"),
            monotonically_increasing_id().alias("row"),
        )
    )
    sizes = _collect_source_sizes(doc_sizes)
    if not isinstance(weights, Mapping):
        weights = dict(zip(sizes, cycle(weights)))
    targets = compute_capped_targets(
        list(sizes.values()),
        [weights.get(source, 0) for source in sizes],
        budget,
        max_epochs,
    )
    rows, num_blocks = _plan_sources(sizes, targets, block_words)
    plan = create_small_dataframe(
        docs.sparkSession, rows, StructType.fromDDL(_SOURCE_PLAN_SCHEMA)
    )
    doc_plan = doc_sizes.join(
        broadcast(plan), doc_sizes["source"].eqNullSafe(plan["source"])
    ).drop(plan["source"])

    schedule = _assign_block_slots(plan, len(rows), num_blocks).join(
        _plan_block_contents(_plan_document_epochs(doc_plan, seed), block_words),
        "block",
    )
    sampled_words = schedule.groupBy("row").agg(F.sum("words").alias("taken"))
    documents = doc_plan.join(sampled_words, "row", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        zeroifnull("taken").alias("taken"),
        "source",
        "row_key",
    )
    return MixPlan(documents, schedule.drop("block", "row"))


def apply_mix(docs: DataFrame, mix_plan: MixPlan) -> DataFrame:
    """Return the rows of ``docs`` in schedule order, once for each epoch in which they are sampled.

    ``mix_plan`` must be built from ``docs``. Documents are not split, so a source may exceed its target by part of one.
    """
    doc_starts = mix_plan.schedule.filter("doc_offset = 0").select(
        "row_key", "slot", "slot_offset"
    )
    distinct_docs = with_row_key(docs).dropDuplicates(["row_key"])
    return (
        doc_starts.join(distinct_docs, "row_key")
        .orderBy("slot", "slot_offset")
        .select("row.*")
    )
