"""Numeric expressions for prices. Missing values are always represented as null, and division by zero returns null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

# A relative change from the previous price above this threshold is treated as bad data.
JUMP_LIMIT = 0.20


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity, so one comparison covers both."""
    return when(F.abs(value) < math.inf, as_column(value))


def finite_or_zero(value: Column | str) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return coalesce(finite(value), lit(0.0))


def simple_return(value: Column | str, base: Column | str) -> Column:
    """Compute the simple return, ``value / base - 1``."""
    return try_divide(value, base) - 1


def abs_relative_change(price: Column | str, base: Column | str) -> Column:
    """Return ``abs(price - base) / base``, or null if ``base`` is not positive."""
    price, base = as_column(price), as_column(base)
    return when(base > 0, try_divide(F.abs(price - base), base))


def is_price_jump(
    price: Column | str, base: Column | str, threshold: float = JUMP_LIMIT
) -> Column:
    """Check whether the absolute relative change from a positive ``base`` exceeds ``threshold``."""
    return coalesce(abs_relative_change(price, base) > threshold, lit(False))


def truncate_volume(volume: Column | str) -> Column:
    """Cast a vendor volume to long, truncating towards zero. Return null if it does not fit in 64 bits."""
    return when(F.abs(volume) < 2.0**63, as_column(volume).try_cast("long"))
