"""Date and UTC timestamp functions, all independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    floor,
    lit,
    substring,
    translate,
    trunc,
    unix_micros,
    when,
)

from jobatlas.functions.columns import as_column

SECONDS_PER_DAY = 86_400

_DATE = r"^(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_WITH_OFFSET = _DATE + r"T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_published_date(text: Column | str) -> Column:
    """Parse the first ten characters as a yyyy-MM-dd date, or return null if invalid."""
    date_prefix = substring(text, 1, 10)
    return when(date_prefix.rlike(_DATE), date_prefix.try_cast("date"))


def parse_utc(text: Column | str) -> Column:
    """Parse an ISO-8601 string with date, time and offset as a UTC timestamp, or return null if invalid."""
    text = as_column(text)
    instant = when(text.rlike(_TIME_WITH_OFFSET), text.try_cast("timestamp_ltz"))
    return from_micros(unix_micros(instant))


def from_micros(micros: Column | str) -> Column:
    """Convert microseconds since the Unix epoch to a UTC timestamp."""
    return expr(_EPOCH) + expr("INTERVAL '0.000001' SECOND") * as_column(micros)


def to_micros(timestamp: Column | str) -> Column:
    """Convert a UTC timestamp to microseconds since the Unix epoch; the inverse of `from_micros`."""
    return (seconds_between(expr(_EPOCH), timestamp) * 1_000_000).cast("long")


def format_utc(timestamp: Column | str) -> Column:
    """Format a UTC timestamp as an ISO-8601 string with offset; the inverse of `parse_utc`."""
    return concat(
        translate(as_column(timestamp).cast("string"), " ", "T"), lit("+00:00")
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the date part of a UTC timestamp."""
    return as_column(timestamp).cast("date")


def start_of_day(day: Column | str) -> Column:
    """Return midnight at the start of a date as a UTC timestamp."""
    return as_column(day).cast("timestamp_ntz")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of seconds between two UTC timestamps, including fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing a UTC timestamp, counted from 0001-01-01."""
    elapsed = (as_column(timestamp) - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")).cast(
        "long"
    )
    return floor(elapsed / period_seconds)


def to_naive_utc(timestamp: datetime | None = None) -> datetime:
    """Convert a datetime (default: now) to naive UTC. Naive input is assumed to be UTC already."""
    timestamp = timestamp or datetime.now(timezone.utc)
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def format_load_timestamp(timestamp: datetime | None = None) -> str:
    """Format a load timestamp as a fixed-width ISO-8601 string, so that it sorts chronologically."""
    return to_naive_utc(timestamp).isoformat(timespec="microseconds") + "+00:00"
