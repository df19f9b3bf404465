"""Parse vendor downloads in wide CSV format: two header rows that identify each column, then one row per date."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    timestamp_micros,
    transform,
    when,
)

from marketflow.schemas import BAR_VALUE_COLUMNS

_CSV_RECORD_PATTERN = r'(?:"[^"]*+"|[^"\r\n]++)++'
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def _split_csv_record(record: Column) -> Column:
    def unquote(cell: Column) -> Column:
        unescaped = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
        return when(cell.startswith('"'), unescaped).otherwise(cell)

    return transform(
        regexp_extract_all(concat(record, lit(",")), lit(_CSV_FIELD_PATTERN), 1),
        unquote,
    )


def read_wide_downloads(
    spark: SparkSession, path: str, fields_first: bool = False
) -> DataFrame:
    """Read wide CSV files and unpivot them to one quote per file, line and ticker.

    Returns ``fetched_at``, ``line``, ``date``, ``ticker`` and the OHLCV columns.

    Columns and their order may vary by file. The first header row holds tickers and the second holds fields (Open,
    High, Low, Close, Volume; others are ignored); ``fields_first`` swaps the two. Empty or unparseable values become
    null. ``fetched_at`` is parsed from ``fetched_at=<epoch microseconds>`` in the path and falls back to the file's
    modification time. Each file holds one vendor response and is read whole; multiple files are read in parallel.
    """
    path_micros = regexp_extract(
        "_metadata.file_path", r"fetched_at=(-?\d+)", 1
    ).try_cast("long")
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file"),
        coalesce(
            timestamp_micros(path_micros), "_metadata.file_modification_time"
        ).alias("fetched_at"),
        regexp_extract_all("value", lit(_CSV_RECORD_PATTERN), 0).alias("records"),
    )
    headers = ["field", "ticker"] if fields_first else ["ticker", "field"]
    lines = (
        files.withColumns(
            {
                name: _split_csv_record(get("records", index))
                for index, name in enumerate(headers)
            }
        )
        .select(
            "file",
            "fetched_at",
            *headers,
            posexplode("records").alias("line", "record")
        )
        .filter("line >= 2")
        .withColumn("cell", _split_csv_record(col("record")))
        .withColumn("date", get("cell", 0).try_cast("date"))
    )
    keys = ["file", "fetched_at", "line", "date"]
    cells = lines.select(
        *keys, posexplode(arrays_zip(*headers, "cell")).alias("column", "of")
    ).filter("column > 0")
    value = col("of.cell").try_cast("double")
    pivot_aggs = [
        F.max(when(col("of.field") == name.title(), value)).alias(name)
        for name in BAR_VALUE_COLUMNS
    ]
    return (
        cells.groupBy(*keys, col("of.ticker").alias("ticker"))
        .agg(*pivot_aggs)
        .drop("file")
    )
