"""Date and timestamp helpers that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The initial watermark is the Unix epoch and drops earlier rows, so streams shift event time forward 2,000 years.
EVENT_TIME_LEAD_SECONDS = 730_485 * 86_400


def month_label(date_col: Column) -> Column:
    """Format a date or ``timestamp_ntz`` as ``yyyy-MM``."""
    return F.substring(date_col.cast("date").cast("string"), 1, 7)


def month_number(date_col: Column) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_number_label(month_index: Column) -> Column:
    """Format a ``month_number`` as ``yyyy-MM``."""
    return F.format_string("%04d-%02d", F.floor(month_index / 12), month_index % 12 + 1)


def last_complete_month(as_of_date: Column) -> Column:
    """Return the ``month_number`` of the latest month that is complete at the end of ``as_of_date``."""
    return month_number(F.date_add(as_of_date, 1)) - 1


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def to_instant(utc_time: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a ``timestamp``."""
    return F.timestamp_seconds((utc_time - _epoch()).cast("decimal(18,6)"))


def to_utc_time(timestamp: Column) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``."""
    return _epoch() + F.unix_micros(timestamp) * F.expr("INTERVAL 1 MICROSECOND")


def add_seconds(timestamp: Column, seconds: Column | int) -> Column:
    """Add a number of seconds to a timestamp."""
    return timestamp + F.lit(seconds) * F.expr("INTERVAL 1 SECOND")


def to_event_time(utc_time: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a watermark-safe event time, advanced by whole days so windows align."""
    return to_instant(add_seconds(utc_time, EVENT_TIME_LEAD_SECONDS))


def from_event_time(event_time: Column) -> Column:
    """Invert ``to_event_time``, returning the original UTC ``timestamp_ntz``."""
    return add_seconds(to_utc_time(event_time), -EVENT_TIME_LEAD_SECONDS)
