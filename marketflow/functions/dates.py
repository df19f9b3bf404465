"""Date and time expressions that use epoch arithmetic to stay independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    dayofmonth,
    floor,
    format_string,
    lit,
    month,
    pmod,
    regexp_extract,
    regexp_replace,
    timestamp_seconds,
    try_to_timestamp,
    unix_date,
    unix_micros,
    unix_seconds,
    year,
    zeroifnull,
)

from marketflow.functions.numbers import as_column

# The exchange's UTC offset and its local open and close times.
EXCHANGE_OFFSET = timedelta(hours=5, minutes=30)
MARKET_OPEN = timedelta(hours=9, minutes=15)
MARKET_CLOSE = timedelta(hours=15, minutes=30)

_SECONDS_PER_DAY = 86_400

# Matches an RSS publication timestamp. The capture group excludes the weekday, which Spark cannot parse.
_FEED_TIME_PATTERN = (
    r"\A(?:(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), )?"
    r"(\d{1,2} [A-Z][a-z]{2} (?!0000)\d{4} \d\d:\d\d:\d\d (?:GMT|UTC|[+-]\d{4}))\z"
)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def to_local_date(ts: Column | str, offset: timedelta = timedelta(0)) -> Column:
    """Return the local date of a timestamp at the given UTC offset."""
    seconds = unix_seconds(ts) + int(offset.total_seconds())
    return date_from_unix_date(floor(seconds / _SECONDS_PER_DAY).cast("int"))


def start_of_day(date: Column | str) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return timestamp_seconds(unix_date(date).cast("long") * _SECONDS_PER_DAY)


def format_iso_date(date: Column | str) -> Column:
    """Format a date as an ISO 8601 string, e.g. ``2025-06-17``."""
    return as_column(date).cast("string")


def month_number(date: Column | str) -> Column:
    """Convert a date to a ``yyyyMM`` integer, e.g. 202506, or 0 if null."""
    return coalesce(year(date) * 100 + month(date), lit(0))


def day_number(date: Column | str) -> Column:
    """Convert a date to a ``yyyyMMdd`` integer, e.g. 20250617, or 0 if null."""
    return zeroifnull(month_number(date) * 100 + dayofmonth(date))


def _micros_since_midnight(ts: Column | str, offset: timedelta) -> Column:
    return pmod(unix_micros(ts) + to_micros(offset), lit(to_micros(timedelta(days=1))))


def format_local_time(ts: Column | str, offset: timedelta = EXCHANGE_OFFSET) -> Column:
    """Format the local time as ``HH:mm:ss``, truncating fractional seconds."""
    seconds = floor(_micros_since_midnight(ts, offset) / 1_000_000)
    return format_string(
        "%02d:%02d:%02d", floor(seconds / 3600), floor(seconds / 60) % 60, seconds % 60
    )


def in_market_hours(ts: Column | str, offset: timedelta = EXCHANGE_OFFSET) -> Column:
    """Check whether the local time is between market open and close, inclusive. Does not account for holidays."""
    return _micros_since_midnight(ts, offset).between(
        to_micros(MARKET_OPEN), to_micros(MARKET_CLOSE)
    )


def parse_feed_time(text: Column | str) -> Column:
    """The instant for text like ``Mon, 16 Jun 2025 08:30:00 GMT``; null for other forms and impossible dates."""
    normalized = regexp_replace(
        regexp_extract(text, _FEED_TIME_PATTERN, 1), "GMT|UTC", "+0000"
    )
    return try_to_timestamp(normalized, lit("d MMM yyyy HH:mm:ss Z"))
