"""Arithmetic on ``timestamp_ntz`` values with microsecond precision.

Durations are computed by subtracting timestamps. ``timestampdiff`` and ``unix_timestamp`` use the
session time zone, so they are off by an hour across daylight saving time (DST) transitions.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    lit,
    rpad,
    substring,
    unix_micros,
    window,
)

from spanwise.functions.columns import ColumnLike, to_column

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
MICROS_PER_MINUTE = 60_000_000

# Sentinel end timestamp for open-ended periods.
OPEN_END_TIMESTAMP = datetime(9999, 12, 31)


def timestamp_ntz_lit(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal; ``lit`` alone would apply the system time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def to_utc_ntz(timestamp: ColumnLike) -> Column:
    """Convert a time-zone-aware timestamp to ``timestamp_ntz`` in UTC."""
    return timestamp_ntz_lit(datetime(1970, 1, 1)) + lit(MICROSECOND) * unix_micros(
        timestamp
    )


def format_timestamp_micros(timestamp: ColumnLike) -> Column:
    """Format ``timestamp_ntz`` as ``yyyy-MM-dd HH:mm:ss.SSSSSS``.

    Avoids ``date_format``, which shifts times that fall in a DST gap.
    """
    text = to_column(timestamp).cast("string")
    return concat(left(text, lit(19)), lit("."), rpad(substring(text, 21, 6), 6, "0"))


def micros_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the elapsed time in whole microseconds."""
    seconds = (to_column(end) - to_column(start)).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("long")


def minutes_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the elapsed time in fractional minutes."""
    return micros_between(start, end) / MICROS_PER_MINUTE


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{duration // MICROSECOND} microseconds"


def time_bucket(timestamp: ColumnLike, width: timedelta) -> Column:
    """Return the start of the tumbling window of size ``width`` that contains the timestamp.

    Spark allows one such expression per projection, and drops rows with a null timestamp.
    """
    return window(timestamp, format_interval(max(width, MICROSECOND)))["start"]
