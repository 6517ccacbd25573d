"""Date and time functions for timezone-naive values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from martkit.functions.basics import ColumnLike, as_column, integer_divide

# Only yyyy-MM-dd and yyyy-MM-dd HH:mm:ss are accepted. A plain cast allows many more formats.
DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"

# The marketplace time zone is a fixed UTC-3 offset with no daylight saving time.
MARKETPLACE_ZONE = "-03:00"

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def parse_time(text: ColumnLike) -> Column:
    """Parse a yyyy-MM-dd HH:mm:ss string as `timestamp_ntz`, returning null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_date(text: ColumnLike) -> Column:
    """Parse a yyyy-MM-dd string as a date, returning null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def day_of(time: ColumnLike) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(time).cast("date")


def month_of(time: ColumnLike) -> Column:
    """Truncate to the first day of the month."""
    return F.trunc(day_of(time), "month")


def week_of(time: ColumnLike) -> Column:
    """Truncate to the first day of the week (Monday)."""
    return F.trunc(day_of(time), "week")


def date_key(time: ColumnLike) -> Column:
    """Return the date as an integer key in yyyyMMdd format."""
    day = day_of(time)
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("bigint")


def calendar_days(start: ColumnLike, end: ColumnLike) -> Column:
    """Count calendar days from `start` to `end`; negative if `end` is on an earlier date."""
    return F.datediff(day_of(end), day_of(start)).cast("bigint")


def elapsed_days(start: ColumnLike, end: ColumnLike) -> Column:
    """Count full 24-hour periods from `start` to `end`, truncated toward zero.

    Avoids `timestamp_diff`, which interprets timezone-naive values in the session time zone and is
    off by an hour within that zone's DST gaps.
    """
    seconds = (as_column(end) - as_column(start)).cast("bigint")
    return integer_divide(seconds, F.lit(SECONDS_PER_DAY))


def elapsed_hours(start: ColumnLike, end: ColumnLike) -> Column:
    """Return fractional hours from `start` to `end`, with microsecond precision."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return seconds.cast("double") / SECONDS_PER_HOUR


def to_utc(time: ColumnLike, zone: str = MARKETPLACE_ZONE) -> Column:
    """Convert a local timestamp in `zone` (an offset or region ID) to timezone-naive UTC."""
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), as_column(time))
