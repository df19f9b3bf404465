"""String expressions for tickers, feed URLs and headline tokenization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    url_encode,
    when,
)

from marketflow.functions.numbers import as_column

# The vendor's ticker suffix for symbols on the domestic exchange.
TICKER_SUFFIX = ".NS"

# A seven-day news search in the Indian English edition, with a placeholder for the company name.
FEED_URL_TEMPLATE = (
    "https://news.example/rss/search?q={}+when:7d&hl=en-IN&gl=IN&ceid=IN:en"
)


def to_ticker(symbol: Column | str) -> Column:
    """Convert a symbol to a vendor ticker by appending the exchange suffix."""
    return concat(symbol, lit(TICKER_SUFFIX))


def to_symbol(ticker: Column | str) -> Column:
    """Remove all occurrences of the exchange suffix from a ticker."""
    return replace(ticker, lit(TICKER_SUFFIX), lit(""))


def feed_url(company: Column | str, template: str = FEED_URL_TEMPLATE) -> Column:
    """Build a company's news feed URL, or null for a null or empty name. The name is URL-encoded, so ``&`` is safe."""
    prefix, _, suffix = template.partition("{}")
    return when(
        as_column(company) != "", concat(lit(prefix), url_encode(company), lit(suffix))
    )


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, tabs and line breaks. Return null if the result is empty."""
    return nullif(btrim(text, lit(" \t\r\n")), lit(""))


def extract_ascii_words(text: Column | str) -> Column:
    """Extract all maximal runs of ASCII letters, preserving case."""
    return regexp_extract_all(text, lit("[A-Za-z]+"), 0)
