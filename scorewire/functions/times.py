"""Date and timestamp helpers.

All arithmetic uses epoch microseconds, so results do not depend on the session time zone or on
daylight saving time. Day and week boundaries are in UTC.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    date_sub,
    lit,
    lpad,
    pmod,
    substring,
    substring_index,
    timestamp_add,
    timestamp_micros,
    translate,
    unix_micros,
    weekday,
    when,
)

DAY = timedelta(days=1)
MILLISECOND = timedelta(milliseconds=1)

# Maximum number of digits in an epoch-millisecond timestamp.
EPOCH_MILLIS_DIGITS = 14

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_LEADING_DATE_PATTERN = _DATE_PATTERN + r"(?:[T ]|\z)"
_TIMESTAMP_PATTERN = (
    _DATE_PATTERN
    + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?(?:Z|[+-][0-9]{2}:[0-9]{2})\z"
)


def calendar_date(text: Column) -> Column:
    """Parse a leading YYYY-MM-DD date, ignoring any time zone. Return null if it is invalid."""
    return when(
        text.rlike(_LEADING_DATE_PATTERN), substring(text, 1, 10).try_cast("date")
    )


def instant(text: Column) -> Column:
    """Parse a full ISO 8601 timestamp with a time zone, returning null for anything else."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def epoch_micros(timestamp: datetime) -> int:
    """Convert a timezone-aware datetime to microseconds since the Unix epoch."""
    return to_micros(timestamp - datetime.fromtimestamp(0, timezone.utc))


def interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def add_duration(timestamp: Column, duration: timedelta) -> Column:
    """Add an exact duration to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return unix_micros(end) - unix_micros(start)


def floor_div_duration(microseconds: Column, duration: timedelta) -> Column:
    """Floor-divide microseconds by a duration using exact integer arithmetic."""
    divisor = lit(to_micros(duration))
    return call_function("div", microseconds - pmod(microseconds, divisor), divisor)


def millis_between(start: Column, end: Column) -> Column:
    """Return the milliseconds from `start` to `end`, rounded down."""
    return floor_div_duration(micros_between(start, end), MILLISECOND)


def period_index(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the fixed-length period containing a timestamp, counted from the epoch."""
    return floor_div_duration(unix_micros(timestamp), duration)


def period_start(timestamp: Column, duration: timedelta) -> Column:
    """Round a timestamp down to a multiple of a duration."""
    return timestamp_micros(period_index(timestamp, duration) * to_micros(duration))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def format_utc_timestamp(timestamp: Column, digits: int) -> Column:
    """Format a timestamp as ISO 8601 with a Z suffix, truncated to `digits` fractional digits."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_ntz = timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)
    fraction = lpad(pmod(unix_micros(timestamp), lit(10**6)).cast("string"), 6, "0")
    iso_seconds = translate(substring_index(utc_ntz.cast("string"), ".", 1), " ", "T")
    return concat(iso_seconds, lit("."), substring(fraction, 1, digits), lit("Z"))


def week_start(date: Column) -> Column:
    """Return the Monday of the week containing a date."""
    return date_sub(date, weekday(date))
