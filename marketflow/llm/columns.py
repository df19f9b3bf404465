"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    forall,
    lit,
    make_valid_utf8,
    struct,
    to_json,
    when,
    xxhash64,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so tasks can safely read the text."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def fingerprint(*columns: Column | str) -> Column:
    """Compute a 128-bit hash, wide enough to make collisions negligible across trillions of rows."""
    return struct(
        xxhash64(*columns).alias("high"), xxhash64(lit(1), *columns).alias("low")
    )


def with_row_key(docs: DataFrame) -> DataFrame:
    """Wrap each document in a ``row`` struct and add a ``row_key`` shared only by exact duplicate rows.

    Nesting prevents name collisions between input columns and an operator's internal columns.
    """
    compact_row = col("row").withField(
        "text", when(col("row.text").isNotNull(), fingerprint("row.text"))
    )
    row_json = to_json(
        compact_row, {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"}
    )
    return docs.select(struct("*").alias("row")).withColumn(
        "row_key", fingerprint(row_json)
    )


def is_finite_vector(column: str) -> Column:
    """Check whether a vector is non-null and has no null, NaN or infinite elements."""
    all_finite = forall(
        column, lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    return coalesce(all_finite, lit(False))


def unused_column_name(df: DataFrame) -> str:
    """Generate a unique column name by making it longer than any existing one."""
    return "_" * (1 + max(map(len, df.columns)))
