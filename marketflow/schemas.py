"""Explicit schemas for the landing inputs and stored tables. Readers never infer a schema."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
DATE = DateType()
INSTANT = TimestampType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()

# Maximum string lengths allowed in the stored tables, in code points.
MAX_SYMBOL_LENGTH = 20
MAX_SOURCE_LENGTH = 100

BAR_KEY = ["symbol", "date"]
PRICE_COLUMNS = ["open", "high", "low", "close"]
BAR_VALUE_COLUMNS = [*PRICE_COLUMNS, "volume"]
MACRO_FEATURES = [
    "nifty_pct",
    "nifty_rsi",
    "nifty_trend",
    "usd_change",
    "oil_change",
    "sp500_change",
]

# Input features of the direction model, in feature vector order.
MODEL_FEATURES = ["rsi", "rsi_slope", "pct_change", "daily_sentiment", *MACRO_FEATURES]


def struct_of(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_PRICE_FIELDS = dict.fromkeys(PRICE_COLUMNS, DOUBLE)

WATCHLIST = struct_of(symbol=STRING, position=LONG, company=STRING)
QUOTE_FRAMES = struct_of(
    frame_id=LONG,
    fetched_at=INSTANT,
    date=DATE,
    quotes=ArrayType(struct_of(ticker=STRING, **_PRICE_FIELDS, volume=DOUBLE)),
)
STOCK_PRICES = struct_of(symbol=STRING, date=DATE, **_PRICE_FIELDS, volume=LONG)
MINUTE_BARS = struct_of(
    seq=LONG, symbol=STRING, ts=INSTANT, **_PRICE_FIELDS, volume=LONG
)
QUOTE_POLLS = struct_of(
    seq=LONG, symbol=STRING, ts=INSTANT, price=DOUBLE, macro_rows=INT
)
MACRO_CLOSES = struct_of(series=STRING, date=DATE, close=DOUBLE)
NEWS_FEEDS = struct_of(feed_id=LONG, symbol=STRING, fetched_at=INSTANT, xml=STRING)
NEWS_ARTICLES = struct_of(
    id=LONG,
    symbol=STRING,
    title=STRING,
    published_date=INSTANT,
    source=STRING,
    url=STRING,
    sentiment_score=DOUBLE,
)
HEADLINE_LABELS = struct_of(label_id=LONG, url=STRING, label=STRING, score=DOUBLE)
SCORER_WEIGHTS = struct_of(token=STRING, w_positive=INT, w_negative=INT, w_neutral=INT)

TRAINING_TABLE = struct_of(
    date=DATE,
    symbol=STRING,
    **_PRICE_FIELDS,
    volume=LONG,
    rsi=DOUBLE,
    sma_50=DOUBLE,
    pct_change=DOUBLE,
    rsi_slope=DOUBLE,
    nifty_pct=DOUBLE,
    nifty_rsi=DOUBLE,
    nifty_trend=INT,
    usd_change=DOUBLE,
    oil_change=DOUBLE,
    sp500_change=DOUBLE,
    daily_sentiment=DOUBLE,
)
