"""UTC calendar arithmetic that doesn't depend on the session's time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    floor,
    lit,
    substring_index,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

MICROSECOND = timedelta(microseconds=1)
MICROSECONDS_PER_DAY = timedelta(days=1) // MICROSECOND
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def utc(year: int, month: int, day: int, *time_of_day: int) -> datetime:
    """Create a UTC datetime, defaulting to midnight if no time components are given."""
    return datetime(year, month, day, *time_of_day, tzinfo=timezone.utc)


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        moment.astimezone(timezone.utc)
        if moment.tzinfo
        else moment.replace(tzinfo=timezone.utc)
    )


def instant(moment: datetime) -> Column:
    """Create a timestamp literal that is independent of the system and session time zones."""
    return timestamp_micros(lit((as_utc(moment) - _EPOCH) // MICROSECOND))


def utc_day_sql(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp column."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS INT))"


def utc_day(timestamp: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return expr(utc_day_sql(timestamp))


def month_label(date: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring_index(date.cast("string"), "-", 2)


def month_index(date: Column) -> Column:
    """Return a date's month index, which increases by one each calendar month."""
    return F.year(date) * 12 + F.month(date)


def microseconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def time_bucket(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the timestamp's bucket index, counted from the epoch. ``interval`` must be a whole number of seconds."""
    return floor(unix_seconds(timestamp) / interval.total_seconds())
