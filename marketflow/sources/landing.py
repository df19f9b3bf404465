"""Finding and reading the input tables, in the landing folder or in a store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from marketflow import schemas
from marketflow.operators.prices import clean_prices
from marketflow.sources.files import Folder, read_files, create_small_dataframe
from marketflow.sources.tables import Table

# A landing directory, or a search path such as [store, landing]. A table is read from the first directory that has it.
Source = str | Sequence[str]

INPUT_SCHEMAS = {
    "watchlist": schemas.WATCHLIST,
    "quote_frames": schemas.QUOTE_FRAMES,
    "stock_prices": schemas.STOCK_PRICES,
    "minute_bars": schemas.MINUTE_BARS,
    "quote_polls": schemas.QUOTE_POLLS,
    "macro_closes": schemas.MACRO_CLOSES,
    "news_feeds": schemas.NEWS_FEEDS,
    "news_articles": schemas.NEWS_ARTICLES,
    "headline_labels": schemas.HEADLINE_LABELS,
    "scorer_weights": schemas.SCORER_WEIGHTS,
}

# Signals fall back to daily bars and neutral macro values when these downloads have failed.
_OPTIONAL_TABLES = {"minute_bars", "macro_closes"}


def get_source_folders(source: Source) -> list[str]:
    """Return the source directories in search order."""
    return (
        [str(folder) for folder in source]
        if isinstance(source, list | tuple)
        else [str(source)]
    )


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read an input table from a store, or from landing data named ``<name>.parquet``, ``.json`` or ``.csv``."""
    schema = INPUT_SCHEMAS[name]
    folders = [Folder(spark, path) for path in get_source_folders(source)]
    for folder in folders:
        table = Table(spark, folder.path, name, schema)
        if table.is_half_written():
            raise OSError(
                f"{table.path} is being replaced; if the job that writes it has stopped, run it again"
            )
        if table.exists():
            return table.read()
        for file_format in ("parquet", "json", "csv"):
            if folder.has(f"{name}.{file_format}"):
                return read_files(
                    spark, f"{folder.path}/{name}.{file_format}", schema, file_format
                )
    if name in _OPTIONAL_TABLES and folders[-1].has(""):
        return create_small_dataframe(spark, [], schema)
    raise FileNotFoundError(
        f"no {name} table in {' or '.join(folder.path for folder in folders)}"
    )


def read_daily_bars(spark: SparkSession, source: Source) -> DataFrame:
    """Read the ``stock_prices`` table, replacing NaN and infinite prices with null."""
    return clean_prices(read_table(spark, source, "stock_prices"))


def read_bar_files(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read daily bars from files in any supported format, replacing NaN and infinite prices with null."""
    bars = read_files(spark, path, schemas.STOCK_PRICES, file_format)
    # The CSV reader parses an empty symbol as null, but a bar's symbol must not be null.
    return clean_prices(bars).withColumn("symbol", coalesce("symbol", lit("")))
