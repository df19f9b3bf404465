"""Joins between a large, possibly skewed table and a lookup table with one row per join key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

MAX_BROADCAST_BYTES = 64 * 2**20
SALT_BUCKETS = 32

# Estimated size of a broadcast row, excluding its string key: a few numeric columns plus hash table overhead.
_ROW_BYTES = 100

_RANGE_BUCKETS = 2**20


def fits_broadcast(df: DataFrame, extra_bytes: Column | int = 0) -> bool:
    """Check whether a narrow table fits the broadcast limit. ``extra_bytes`` is the per-row size of strings and arrays."""
    (estimated_bytes,) = df.agg(
        zeroifnull(F.sum(lit(extra_bytes) + _ROW_BYTES))
    ).first()
    return estimated_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, extra_bytes: Column | int = 0) -> DataFrame:
    """Add a broadcast hint if ``df`` fits the broadcast limit. Otherwise the join shuffles."""
    return broadcast(df) if fits_broadcast(df, extra_bytes) else df


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, how: str, *, salt_by: str
) -> DataFrame:
    """Inner- or left-join ``lookup`` on a string ``key``, broadcasting it only if its estimated size is small enough.

    Otherwise the join is salted: the lookup is replicated ``SALT_BUCKETS`` times, and each key's rows are distributed by
    the hash of ``salt_by``. This handles skew without adaptive query execution, which stateful streams do not support.
    """
    if fits_broadcast(lookup, octet_length(key)):
        return df.join(broadcast(lookup), key, how)
    salted_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(SALT_BUCKETS - 1)))
    )
    salted_df = df.withColumn("_salt", pmod(F.hash(salt_by), lit(SALT_BUCKETS)))
    return salted_df.join(salted_lookup.hint("merge"), [key, "_salt"], how).drop(
        "_salt"
    )


def join_calendar(
    df: DataFrame, calendar: DataFrame, date: str = "date", how: str = "left"
) -> DataFrame:
    """Join to a narrow table with one row per date.

    A century of such rows is under 4 MB regardless of the number of symbols, so the table is always broadcast.
    """
    return df.join(broadcast(calendar), date, how)


def split_by_key_range(
    df: DataFrame, reference: DataFrame, key: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into the rows that may fall within a key range of ``reference`` and the rest.

    A range is the min to max of the last ``key`` column, grouped by the preceding columns. Ranges are merged into a
    fixed number of hash buckets, so they can be broadcast regardless of key cardinality.
    """
    *group_columns, range_column = key
    bucket = pmod(xxhash64(lit(0), *group_columns), lit(_RANGE_BUCKETS))
    ranges = reference.groupBy(bucket.alias("_bucket")).agg(
        F.min(range_column).alias("_first"), F.max(range_column).alias("_last")
    )
    joined = df.withColumn("_bucket", bucket).join(broadcast(ranges), "_bucket", "left")
    in_range = coalesce(
        col(range_column).between(col("_first"), col("_last")), lit(False)
    )
    return joined.filter(in_range).select(df.columns), joined.filter(~in_range).select(
        df.columns
    )
