"""Global row numbers and running totals without shuffling the table into a single partition.

Rows are range-partitioned, each partition is processed independently, and a per-partition offset is added.
"""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from marketflow.session import materialize

PARTITION_ID_COLUMN = "_slice"

# monotonically_increasing_id() stores the row index within a partition in this many low bits.
_ROW_BITS = 33


def ordered_slices(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort ``rows`` into range partitions of similar size and add ``PARTITION_ID_COLUMN``.

    Range boundaries use every column in ``order``, so a hot key in the first column is spread over many partitions.
    The boundaries are sampled and could change if lost tasks were recomputed, so the result is checkpointed.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(sorted_df.withColumn(PARTITION_ID_COLUMN, spark_partition_id()))


def _compute_partition_offsets(
    partitioned_df: DataFrame, weight: Column
) -> tuple[Column, int]:
    """Return the sum of ``weight`` over all preceding partitions as a column, along with the grand total."""
    partition_totals = dict(
        partitioned_df.groupBy(PARTITION_ID_COLUMN).agg(F.sum(weight)).collect()
    )
    offsets = list(
        accumulate(
            (
                partition_totals.get(index, 0)
                for index in range(max(partition_totals, default=0) + 1)
            ),
            initial=0,
        )
    )
    return lit(np.array(offsets, dtype=np.int64))[col(PARTITION_ID_COLUMN)], offsets[-1]


def number_rows(
    rows: DataFrame, order: Sequence[str], name: str
) -> tuple[DataFrame, int]:
    """Add a 1-based global row number as ``name``, sorted by ``order``. Also return the row count."""
    partitioned_df = ordered_slices(rows, order)
    offset, total = _compute_partition_offsets(partitioned_df, lit(1))
    local_index = monotonically_increasing_id() % 2**_ROW_BITS
    return (
        partitioned_df.withColumn(name, offset + local_index + 1).drop(
            PARTITION_ID_COLUMN
        ),
        total,
    )


def with_running_total(
    rows: DataFrame, order: Sequence[str], weight: str, name: str
) -> tuple[DataFrame, int]:
    """Add the inclusive running total of the integer column ``weight`` as ``name``. Also return the grand total."""
    partitioned_df = ordered_slices(rows, order)
    offset, total = _compute_partition_offsets(partitioned_df, col(weight))
    window = (
        Window.partitionBy(PARTITION_ID_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.withColumn(name, offset + F.sum(weight).over(window)).drop(
            PARTITION_ID_COLUMN
        ),
        total,
    )
