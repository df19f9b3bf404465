"""The relative strength index (RSI; Wilder, 1978), computed with native window sums.

RSI is usually defined recursively, which a SQL window cannot express. But with ``r = 1 - 1/length`` and the
close-to-close changes ``d`` it is a ratio of two weighted sums::

    rsi[t] = 100 * sum(r^(t-i) * max(d[i], 0)) / sum(r^(t-i) * abs(d[i]))

A factor common to both sums cancels, so every row can be given one fixed weight and the sums become running sums.
Fixed weights would exceed the range of a double on a very long series. Each series is therefore split into blocks
(about sixteen years of bars at the default length), and each block is warmed up on a copy of the previous one. Older
rows have less than 1e-130 of the current row's weight.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from marketflow.operators.series import (
    bar_number,
    date_ordered_window,
    series_length,
    so_far,
)

RSI_BARS = 14

# The weights within a block span this many powers of e.
_BLOCK_DECAY = 300


def _warmup_weight(warmup: str, row_index: Column, length: int) -> Column:
    """Return the weight multiplier that a warm-up method applies to a series' first changes, assuming no gaps."""
    if warmup == "adjusted":
        return lit(1.0)
    if warmup == "first":
        return when(row_index == 1, float(length)).otherwise(1.0)
    if warmup == "wilder":
        return F.pow(lit(1 - 1 / length), least(row_index - length, lit(0)))
    raise ValueError(f"warmup must be adjusted, first or wilder, not {warmup!r}")


class _Sums(NamedTuple):
    """RSI state: the weighted sums of gains and of absolute changes, and the number of changes."""

    gains: Column
    moves: Column
    changes: Column

    def plus(self, change: Column) -> "_Sums":
        return _Sums(
            zeroifnull(self.gains) + greatest(change, lit(0.0)),
            zeroifnull(self.moves) + zeroifnull(F.abs(change)),
            self.changes + change.isNotNull().cast("int"),
        )

    def scaled(self, factor: Column | float) -> "_Sums":
        return _Sums(self.gains * factor, self.moves * factor, self.changes)

    def strength(self, length: int) -> Column:
        return when(self.changes >= length, 100 * try_divide(self.gains, self.moves))


def with_rsi(
    df: DataFrame,
    key: str = "symbol",
    *,
    length: int = RSI_BARS,
    warmup: str = "adjusted",
    name: str = "rsi",
) -> DataFrame:
    """Add the RSI of ``close`` as ``<name>``, its change as ``<name>_slope`` and its running sums as ``<name>_sums``.

    The RSI is null until ``length`` changes are available, and as long as all changes are zero. A missing close adds
    nothing to the sums, but earlier changes still decay. ``warmup`` selects how the averages are initialized:

    * ``adjusted`` weights all changes by age alone;
    * ``first`` seeds the recursion with the first change;
    * ``wilder`` seeds it with the simple mean of the first ``length`` changes.
    """
    if length < 2:
        raise ValueError("length must be at least 2")
    decay = 1 - 1 / length
    block_size = int(_BLOCK_DECAY / -math.log(decay))
    row_index = col("_row")
    block = col("_block")
    weighted_change = col("_term")
    source_block = floor(row_index / block_size)
    weight = F.pow(lit(decay), (block + 1) * block_size - row_index)

    indexed_df = df.withColumns(
        {
            "_row": bar_number(key) - 1,
            "_last_block": floor((series_length(key) - 1) / block_size),
            "_change": col("close") - lag("close").over(date_ordered_window(key)),
        }
    )
    blocks_df = indexed_df.withColumn(
        "_block",
        explode(sequence(source_block, least(source_block + 1, "_last_block"))),
    )
    preceding_window = so_far(key, "_block", until=-1)
    sums_df = blocks_df.withColumn(
        "_term", col("_change") * weight * _warmup_weight(warmup, row_index, length)
    ).withColumns(
        {
            "_gains": F.sum(greatest(weighted_change, lit(0.0))).over(preceding_window),
            "_moves": F.sum(F.abs(weighted_change)).over(preceding_window),
            "_changes": count(weighted_change).over(preceding_window),
        }
    )
    prev_sums = _Sums(col("_gains"), col("_moves"), col("_changes"))
    current_sums = prev_sums.plus(weighted_change)
    rsi = current_sums.strength(length)
    sums_struct = struct(
        *[
            value.alias(field)
            for field, value in current_sums.scaled(1 / weight)._asdict().items()
        ]
    )
    return (
        sums_df.filter(block == source_block)
        .withColumns(
            {
                name: rsi,
                f"{name}_slope": rsi - prev_sums.strength(length),
                f"{name}_sums": sums_struct,
            }
        )
        .drop(
            "_row",
            "_last_block",
            "_change",
            "_block",
            "_term",
            "_gains",
            "_moves",
            "_changes",
        )
    )


def compute_next_rsi(sums: Column, change: Column, length: int = RSI_BARS) -> Column:
    """Compute the next RSI value incrementally from the previous row's ``sums`` and a new price ``change``."""
    return (
        _Sums(*[sums[field] for field in _Sums._fields])
        .scaled(1 - 1 / length)
        .plus(change)
        .strength(length)
    )
