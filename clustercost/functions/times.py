"""UTC calendar arithmetic on epoch seconds, independent of the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    try_to_timestamp,
    unix_seconds,
    when,
)

from clustercost.functions.numbers import floor_div, is_full_match

HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY

_RECORD_TIME_PATTERN = (
    r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"
)


def parse_record_timestamp(text: Column) -> Column:
    """Parse a record's ``month/day/year hour:minute:second`` to epoch seconds; null if invalid."""
    timestamp = try_to_timestamp(concat(text, lit("Z")), lit("M/d/yyyy H:m:sX"))
    return when(is_full_match(text, _RECORD_TIME_PATTERN), unix_seconds(timestamp))


def epoch_day_to_date(epoch_day: Column) -> Column:
    """Convert days since 1970-01-01 to a date."""
    return date_from_unix_date(epoch_day.try_cast("int"))


def utc_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return epoch_day_to_date(floor_div(epoch_seconds, DAY))


def utc_hour(epoch_seconds: Column) -> Column:
    """Extract the UTC hour of the day, 0 to 23, from epoch seconds."""
    return (pmod(epoch_seconds, lit(DAY)) / HOUR).cast("int")


def days_spanned(start: Column, end: Column) -> Column:
    """Return the UTC epoch days that overlap the non-empty interval ``[start, end)``."""
    return sequence(floor_div(start, DAY), floor_div(end - 1, DAY))


def day_overlap_seconds(start: Column, end: Column, epoch_day: Column) -> Column:
    """Return the seconds of ``[start, end)`` that fall on ``epoch_day``. The two must overlap."""
    return least(end, (epoch_day + 1) * DAY) - greatest(start, epoch_day * DAY)
