"""The store: the output directory for the tables, exports, reports and models that the jobs maintain."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from marketflow import schemas
from marketflow.functions.dates import to_local_date, day_number, month_number
from marketflow.session import run_concurrently, new_scratch_path
from marketflow.sources.files import Folder
from marketflow.sources.landing import (
    Source,
    read_daily_bars,
    get_source_folders,
    read_table,
)
from marketflow.sources.tables import STAGING, SUPERSEDED, StoreFolder, Table

# Partition granularity for new date-partitioned tables. Use "day" once a single day of bars fills a file.
PERIOD_SETTING = "spark.marketflow.store.period"
_PERIODS = {"month": month_number, "day": day_number}


class Store:
    """A job's view of its landing folder and its output folder."""

    def __init__(self, spark: SparkSession, source: Source, output: str | None = None):
        self.spark = spark
        self.root = str(output or new_scratch_path(spark)).rstrip("/")
        self.source = [self.root, *get_source_folders(source)]

    def read(self, name: str) -> DataFrame:
        """Read the latest version of an input table from the store, falling back to the landing directory."""
        return read_table(self.spark, self.source, name)

    def bars(self) -> DataFrame:
        """Read the latest version of the daily bars, replacing NaN and infinite prices with null."""
        return read_daily_bars(self.spark, self.source)

    def table(
        self,
        name: str,
        schema: StructType,
        layout: Mapping[str, Column] | None = None,
        file_format: str = "parquet",
    ) -> Table:
        """Open a table for writing, completing any interrupted commit first. The table need not exist yet."""
        table = Table(self.spark, self.root, name, schema, layout, file_format)
        table.finish_commit()
        return table

    def dated_table(
        self, name: str, schema: StructType, date_col: Column | str = "date"
    ) -> Table:
        """Open a table partitioned by month or day, so that a load rewrites only the affected partitions."""
        partitions = self.table(name, schema, {"period": lit(0)}).glob("*=*")
        period = (
            partitions[0].partition("=")[0]
            if partitions
            else self.spark.conf.get(PERIOD_SETTING, "month")
        )
        return Table(
            self.spark, self.root, name, schema, {period: _PERIODS[period](date_col)}
        )

    def model(self, name: str) -> StoreFolder:
        """Return the directory of a saved model."""
        folder = StoreFolder(self.spark, self.root, f"models/{name}")
        folder.finish_commit()
        return folder

    def publish(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return a DataFrame that reads the written files."""
        table = self.table(name, df.schema, file_format=file_format)
        table.overwrite(df)
        return table.read()

    def price_table(self, create: bool = True) -> Table:
        """Return the daily bars table. With ``create``, a missing table is seeded from the landing data."""
        return self._seeded(
            "stock_prices",
            self.dated_table("stock_prices", schemas.STOCK_PRICES),
            create,
        )

    def article_table(self, create: bool = True) -> Table:
        """Return the news articles table. With ``create``, a missing table is seeded from the landing data."""
        table = self.dated_table(
            "news_articles", schemas.NEWS_ARTICLES, to_local_date("published_date")
        )
        return self._seeded("news_articles", table, create)

    def create_tables(self) -> dict[str, Table]:
        """Create the two base tables if they do not exist, and return them keyed by name."""
        prices, articles = run_concurrently(
            self.spark, self.price_table, self.article_table
        )
        return {"stock_prices": prices, "news_articles": articles}

    def unused_folders(self) -> list[str]:
        """List directories of superseded data and failed writes. They are safe to delete when no job is running."""
        patterns = [
            f"{SUPERSEDED}/*/*",
            f"{STAGING}/*/attempt-*",
            f"{STAGING}/models/*/attempt-*",
        ]
        return [
            f"{self.root}/{name}"
            for pattern in patterns
            for name in Folder(self.spark, self.root).glob(pattern)
        ]

    def _seeded(self, name: str, table: Table, create: bool) -> Table:
        if create and not table.exists():
            table.overwrite(self.read(name))
        return table
