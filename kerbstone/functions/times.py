"""Column expressions for timezone-naive timestamps (``timestamp_ntz``) and dates.

None of them converts through the session time zone, so daylight saving never shifts a result.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_part,
    expr,
    hour,
    last_day,
    lit,
    make_date,
    make_dt_interval,
    regexp_replace,
    second,
    trunc,
    unix_micros,
    unix_timestamp,
    when,
)

from kerbstone.functions.text import matches

EPOCH = dt.date(1970, 1, 1)
TIME_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def parse_time(text: Column) -> Column:
    """Strictly parse a ``yyyy-MM-dd HH:mm:ss`` timestamp; return null for invalid input."""
    return when(matches(text, TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_date_from_name(name: Column, prefix: str, suffix: str) -> Column:
    """Extract the date from a name that fully matches ``<prefix>yyyyMMdd<suffix>``.

    ``prefix`` and ``suffix`` are regex patterns without capturing groups. Return null if the name
    does not match or the date is invalid.
    """
    pattern = (
        rf"(?s)\A(?:{prefix}(?!0000)([0-9]{{4}})([0-9]{{2}})([0-9]{{2}}){suffix}|.*)\z"
    )
    return regexp_replace(name, pattern, "$1-$2-$3").try_cast("date")


def to_utc_time(instant: Column) -> Column:
    """Convert an instant, such as a file's modification time, to a ``timestamp_ntz`` in UTC."""
    microseconds = unix_micros(instant) * expr("INTERVAL 1 MICROSECOND")
    return day_start(lit(EPOCH)) + microseconds


def date_key(date: Column) -> Column:
    """Format a date as the ``yyyyMMdd`` key used in file names."""
    return date_format(date, "yyyyMMdd")


def month_end(year: Column, month: Column) -> Column:
    """Return the last day of the month, which is the quarter end for months 3, 6, 9 and 12."""
    return last_day(make_date(year, month, lit(1)))


def month_start(time: Column) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return trunc(time.cast("date"), "month")


def day_start(time: Column) -> Column:
    """Truncate a timestamp or date to midnight, as a ``timestamp_ntz``."""
    return time.cast("date").cast("timestamp_ntz")


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return day_start(time) + make_dt_interval(hours=hour(time))


def is_in_date_range(time: Column, start_date: dt.date, end_date: dt.date) -> Column:
    """Check whether the timestamp is in the inclusive date range, allowing predicate pushdown."""
    end_exclusive = end_date + dt.timedelta(days=1)
    return (time >= day_start(lit(start_date))) & (time < day_start(lit(end_exclusive)))


def is_on_date(time: Column, date: dt.date) -> Column:
    """Check whether the timestamp falls on ``date``."""
    return is_in_date_range(time, date, date)


def duration_seconds(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in seconds, truncating both to whole seconds first."""
    return _epoch_seconds(end) - _epoch_seconds(start)


def duration_hours(start: Column, end: Column) -> Column:
    """Return :func:`duration_seconds` converted to hours."""
    return duration_seconds(start, end) / 3600


def _epoch_seconds(time: Column) -> Column:
    # Spark truncates toward zero, which would round fractional seconds up before 1970.
    before_epoch = time < day_start(lit(EPOCH))
    has_fraction = date_part(lit("SECOND"), time) != second(time)
    return unix_timestamp(time) - (before_epoch & has_fraction).cast("bigint")
