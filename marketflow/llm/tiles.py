"""Skew-tolerant joins within buckets, using only DataFrame operations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from marketflow.sources.scratch import Scratch

TILE_ROWS = 4096


def filter_shared_buckets(entries: DataFrame, scratch: Scratch) -> DataFrame:
    """Keep entries whose ``bucket`` has more than one entry, and add the bucket size as ``crowd``.

    The counts are materialized first because AQE only splits a skewed key when the join runs in its own stage.
    """
    bucket_sizes = entries.groupBy("bucket").agg(count("*").alias("crowd"))
    return entries.join(scratch.table(bucket_sizes.filter("crowd > 1")), "bucket")


def join_within_buckets(
    left: DataFrame, right: DataFrame, key: str, condition: Column
) -> DataFrame:
    """Join entries in the same ``bucket`` on ``condition``, which refers to the two sides as ``l`` and ``r``.

    A bucket whose size (``crowd``) exceeds ``TILE_ROWS`` is salted by ``key`` into a grid of tiles, each with its own
    join key. Every left/right pair is compared in exactly one tile.
    """
    num_salts = ceil(col("crowd") / TILE_ROWS)
    salt = pmod(xxhash64(key), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    salted_left = (
        left.withColumn("tile_row", salt)
        .withColumn("tile_column", all_salts)
        .alias("l")
    )
    salted_right = (
        right.withColumn("tile_column", salt)
        .withColumn("tile_row", all_salts)
        .alias("r")
    )
    return salted_left.join(salted_right, ["bucket", "tile_row", "tile_column"]).filter(
        condition
    )
