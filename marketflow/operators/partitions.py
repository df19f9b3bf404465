"""Size shuffle partitions by row count, so that per-task memory does not grow with the table.

Spark never creates more partitions than ``spark.sql.shuffle.partitions``, and coalesces them by compressed size. That
is a poor memory estimate for a task that sorts its rows several times, each time with more columns.
"""

import math

from pyspark.sql import DataFrame, SparkSession

TASK_ROWS = 250_000


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return the task count for ``TASK_ROWS`` rows each, rounded up to a multiple of the cores unless tasks get tiny."""
    cores = spark.sparkContext.defaultParallelism
    waves = math.ceil(row_count / (TASK_ROWS * cores))
    return max(1, min(waves * cores, 10 * row_count // TASK_ROWS))


def partition_by_symbol(
    df: DataFrame, row_count: int, in_order: bool = False
) -> DataFrame:
    """Partition about ``row_count`` rows by symbol, using range partitioning if ``in_order`` is set.

    If all rows fit in one task, the number of partitions is left to Spark.
    """
    if row_count <= TASK_ROWS:
        return df.repartitionByRange("symbol") if in_order else df
    num_partitions = task_count(df.sparkSession, row_count)
    return (
        df.repartitionByRange(num_partitions, "symbol")
        if in_order
        else df.repartition(num_partitions, "symbol")
    )
