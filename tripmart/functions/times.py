"""Date and time arithmetic for timestamps without a time zone.

Taxi meters record local time without a time zone. Spark's ``date_trunc``, ``date_format`` and ``timestampdiff``
first convert these timestamps to the session time zone, which shifts values in a daylight saving gap.
These functions are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions.names import ColumnOrName, to_column
from tripmart.functions.parsing import parse_timestamp_utc

# 9999-12-31 23:59:59 in Unix seconds.
MAX_EPOCH_SECONDS = 253_402_300_799


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    return to_column(timestamp).cast("date")


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(truncate_to_day(timestamp), "month")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return midnight on the first day of the month as ``timestamp_ntz``."""
    return truncate_to_month(timestamp).cast("timestamp_ntz")


def format_month(timestamp: ColumnOrName, separator: str = "-") -> Column:
    """Format the month as ``yyyy-MM``, as used in file names. Table names use ``_`` as the separator."""
    return F.date_format(truncate_to_month(timestamp), f"yyyy'{separator}'MM")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (to_column(end) - to_column(start)).cast("bigint")


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the minute boundaries crossed, so 00:00:59 to 00:01:01 is one minute."""
    return F.floor((seconds_between(start, end) + F.second(start)) / 60)


def timestamp_from_parts(date_text: ColumnOrName, time_text: ColumnOrName) -> Column:
    """Build a UTC timestamp from ``yyyy-MM-dd`` and ``HH:mm:ss`` strings. Invalid dates or times return null."""
    return parse_timestamp_utc(F.concat(date_text, F.lit(" "), time_text))


def timestamp_from_epoch(seconds: ColumnOrName) -> Column:
    """Convert Unix seconds to a timestamp. Values outside the years 1970 to 9999 return null."""
    seconds = to_column(seconds)
    return F.when(seconds.between(0, MAX_EPOCH_SECONDS), F.timestamp_seconds(seconds))
