"""Date string parsing and arithmetic on timezone-naive timestamps.

Nothing here depends on the session's time zone or ANSI mode.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    day,
    expr,
    format_string,
    hour,
    lit,
    minute,
    month,
    second,
    substring,
    trunc,
    unix_date,
    when,
    year,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND

_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; plain ``lit`` would apply the system time zone."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def span(duration: timedelta) -> Column:
    """Convert a timedelta to an interval literal."""
    return expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null if it is invalid.

    A plain cast would also accept '2023', '2023-1-5' and padded strings.
    """
    return when(text.rlike(rf"\A{_DATE}\z"), text.try_cast("date"))


def form_date(text: Column) -> Column:
    """Parse a date like ``iso_date``, but allow the trailing time that some devices write."""
    is_valid_format = text.rlike(rf"\A{_DATE}(?: {_TIME_OF_DAY})?\z")
    return when(is_valid_format, substring(text, 1, 10).try_cast("date"))


def week_start(date_col: Column) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(date_col.cast("date"), "week")


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return ((end - start).cast("decimal(18,6)") * MICROS_PER_SECOND).cast("long")


def epoch_micros(timestamp: Column) -> Column:
    return micros_between(timestamp_ntz_literal(datetime(1970, 1, 1)), timestamp)


def epoch_hour(timestamp: Column) -> Column:
    """Return a timestamp's hourly bucket, in hours since the Unix epoch."""
    return unix_date(timestamp.cast("date")).cast("long") * 24 + hour(timestamp)


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp for messages as dd-MM-yyyy HH:mm:ss, or return '' for null."""
    parts = [extract(timestamp) for extract in (day, month, year, hour, minute, second)]
    text = format_string("%02d-%02d-%04d %02d:%02d:%02d", *parts)
    return when(timestamp.isNotNull(), text).otherwise("")
