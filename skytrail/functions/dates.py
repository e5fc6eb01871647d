"""Calendar dates and clock times from the feed's integer parts.

ANSI mode makes ``make_date`` throw on an impossible date, so dates are built with
``try_make_timestamp_ntz``, which yields NULL instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_date(year="Year", month="Month", day="DayofMonth") -> Column:
    """The date formed by three int columns; NULL when a part is NULL or the date is impossible."""
    zero = F.lit(0)
    return F.to_date(
        F.try_make_timestamp_ntz(F.col(year), F.col(month), F.col(day), zero, zero, zero)
    )


def is_clock_time(hhmm: str | Column, allow_2400: bool = False) -> Column:
    """True when an int hhmm is a clock time: hours 0-23 (or 2400 itself), minutes 0-59."""
    c = F.col(hhmm) if isinstance(hhmm, str) else hhmm
    upper = 2400 if allow_2400 else 2359
    return c.between(0, upper) & ((c % 100) < 60)


def scheduled_departure(year="Year", month="Month", day="DayofMonth", hhmm="CRSDepTime") -> Column:
    """Scheduled departure as a timestamp, reading the date and hhmm time without a time zone.

    The wall-clock value is taken as UTC, so the timestamp's UTC rendering is the
    feed's local clock. NULL for an impossible date or a value that is not a clock time.
    """
    t = F.col(hhmm)
    ts = F.try_make_timestamp(
        F.col(year), F.col(month), F.col(day), F.floor(t / 100).cast("int"), t % 100, F.lit(0), F.lit("UTC")
    )
    return F.when(is_clock_time(t), ts)


def iso_date(date_col: Column) -> Column:
    """A date rendered as ``yyyy-MM-dd``."""
    return F.date_format(date_col, "yyyy-MM-dd")


def clock_time_of_utc(instant: Column) -> Column:
    """The clock time that an instant shows in UTC, as a timestamp that shows it in the session's time zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), instant.cast("timestamp_ntz")).cast("timestamp")


def clock_time_of_minute(minute: Column) -> Column:
    """The clock time so many minutes after 1970 began, as a timestamp that shows it in the session's time zone."""
    return (F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(mins=minute)).cast("timestamp")
