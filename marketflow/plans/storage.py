"""Initialize and compact the store, and convert daily bars between file formats."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
    to_json,
)

from marketflow.schemas import (
    BAR_KEY,
    MAX_SOURCE_LENGTH,
    MAX_SYMBOL_LENGTH,
    STRING,
    struct_of,
)
from marketflow.session import run_concurrently
from marketflow.sources.files import FORMAT_OPTIONS, create_small_dataframe
from marketflow.sources.landing import Source, read_bar_files
from marketflow.sources.store import Store

_LENGTH_LIMITS = {"symbol": MAX_SYMBOL_LENGTH, "source": MAX_SOURCE_LENGTH}
_UNIQUE_KEYS = [
    ("stock_prices", BAR_KEY),
    ("news_articles", ["id"]),
    ("news_articles", ["url"]),
]


def create_market_tables(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Create the price and article tables from the landed data if they do not exist, and profile their columns.

    File storage does not enforce constraints, so the job checks them: length violations are counted in the result,
    and null or duplicate keys are written to ``key_violations``. No rows are dropped.
    """
    store = Store(spark, source, output)
    store.create_tables()
    # Build the report from a second call to show that table creation is idempotent.
    tables = {name: table.read() for name, table in store.create_tables().items()}
    violations = [
        _find_key_violations(name, tables[name], key_columns)
        for name, key_columns in _UNIQUE_KEYS
    ]
    store.publish("key_violations", reduce(DataFrame.union, violations))
    return reduce(
        DataFrame.union, [_profile_columns(name, df) for name, df in tables.items()]
    )


def _find_key_violations(
    table_name: str, df: DataFrame, key_columns: list[str]
) -> DataFrame:
    key_counts = df.groupBy(*key_columns).agg(count("*").alias("row_count"))
    has_null_key = array_contains(array(*map(isnull, key_columns)), True)
    return key_counts.filter(has_null_key | (col("row_count") > 1)).select(
        lit(table_name).alias("table_name"),
        to_json(struct(*key_columns)).alias("key"),
        "row_count",
    )


def _profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    def profile_column(ordinal: int, name: str) -> Column:
        is_too_long = (
            length(name) > _LENGTH_LIMITS[name]
            if name in _LENGTH_LIMITS
            else lit(False)
        )
        return struct(
            lit(table_name).alias("table_name"),
            lit(name).alias("column_name"),
            lit(ordinal).alias("ordinal"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_count"),
            count_if(is_too_long).alias("too_long"),
        )

    profiles = array(
        *[
            profile_column(ordinal, name)
            for ordinal, name in enumerate(df.columns, start=1)
        ]
    )
    return df.agg(profiles.alias("profiles")).select(inline("profiles"))


def compact_store(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compact the article table, which accumulates files with every load, and list the store's unused folders.

    Nothing is deleted. The listed folders are safe to remove once no job is running.
    """
    store = Store(spark, source, output)
    articles = store.article_table()
    articles.overwrite(articles.read())
    return create_small_dataframe(
        spark,
        [(folder,) for folder in store.unused_folders()],
        struct_of(folder=STRING),
    )


def read_landed_bar_files(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the daily bars as CSV, JSON and Parquet, then read all three back into one typed DataFrame."""
    store = Store(spark, source, output)
    bars = store.read("stock_prices")

    def round_trip(file_format: str) -> DataFrame:
        table = store.table(f"bars_{file_format}", bars.schema, file_format=file_format)
        table.overwrite(bars)
        return read_bar_files(spark, table.path, file_format).select(
            lit(file_format).alias("file_format"), "*"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *[partial(round_trip, name) for name in FORMAT_OPTIONS]
        ),
    )
