"""DuckDB SQL for the results of :mod:`marketflow.plans.storage`, plus helpers shared by the other SQL modules."""

from marketflow.schemas import NEWS_ARTICLES, PRICE_COLUMNS, STOCK_PRICES


def finite_or_null(expr: str) -> str:
    """Build SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def utc_date(timestamp_expr: str) -> str:
    """Build SQL for the UTC date of a timestamp, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp_expr}))::DATE"


FINITE_PRICES = ", ".join(f"{finite_or_null(name)} AS {name}" for name in PRICE_COLUMNS)

CLEAN_BARS = f"SELECT symbol, date, {FINITE_PRICES}, volume FROM stock_prices"

_LENGTH_VIOLATION_PREDICATES = {
    "symbol": "length(symbol) > 20",
    "source": "length(source) > 100",
}

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, {ordinal} AS ordinal, count(*) AS row_count,
           count(*) - count({name}) AS null_count, count(*) FILTER ({_LENGTH_VIOLATION_PREDICATES.get(name, "false")}) AS too_long
    FROM {table}
    """
    for table, schema in {
        "stock_prices": STOCK_PRICES,
        "news_articles": NEWS_ARTICLES,
    }.items()
    for ordinal, name in enumerate(schema.names, start=1)
)

BARS_IN_EVERY_FORMAT = (
    f"SELECT unnest(['csv', 'json', 'parquet']) AS file_format, * FROM ({CLEAN_BARS})"
)
