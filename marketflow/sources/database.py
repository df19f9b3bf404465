"""Reading prices and articles out of an existing SQL database, to start a landing folder from."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from marketflow.sources.landing import INPUT_SCHEMAS

# The select list for each table, and an evenly distributed partition column for parallel JDBC reads.
_JDBC_PROJECTIONS = {
    "stock_prices": (
        "symbol, CAST(date AS DATE) AS date, open, high, low, close, volume",
        "date",
    ),
    "news_articles": ("*", "id"),
}


def read_database_table(
    spark: SparkSession, url: str, name: str, connections: int = 16, **options: str
) -> DataFrame:
    """Read ``stock_prices`` or ``news_articles`` over JDBC and cast it to the landing schema.

    ``options`` are passed to Spark's JDBC reader.
    """
    columns, split_col = _JDBC_PROJECTIONS[name]
    subquery = f"(SELECT {columns} FROM {name}) stored"
    options = {
        "url": url,
        "preferTimestampNTZ": "true",
        "fetchsize": "10000",
        **options,
    }
    bounds_query = f"SELECT min({split_col}) AS lowest, max({split_col}) AS highest FROM {subquery}"
    lower, upper = spark.read.load(format="jdbc", query=bounds_query, **options).first()
    if lower is not None:
        options |= {
            "partitionColumn": split_col,
            "lowerBound": lower,
            "upperBound": upper,
            "numPartitions": connections,
        }
    return cast_to_schema(
        spark.read.load(format="jdbc", dbtable=subquery, **options), INPUT_SCHEMAS[name]
    )


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to ``schema``. Timestamps without a time zone are interpreted as UTC."""

    def cast_field(field: StructField) -> Column:
        if (df.schema[field.name].dataType, field.dataType) == (
            TimestampNTZType(),
            TimestampType(),
        ):
            return concat(col(field.name).cast("string"), lit("Z")).cast(field.dataType)
        return col(field.name).cast(field.dataType)

    return df.select([cast_field(field).alias(field.name) for field in schema])
