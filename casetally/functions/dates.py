"""Date and time arithmetic. All results are independent of the session time zone."""

from datetime import date, time

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    floor,
    from_utc_timestamp,
    least,
    lit,
    sequence,
    substring_index,
    timestamp_seconds,
    to_utc_timestamp,
    try_reflect,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

from casetally.functions import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000

# Java accepts offsets and a few other zone IDs that are not IANA names.
_NOT_IANA = r"^(Z\z|UT\z|SystemV/|(UTC?|GMT)?[+-])"
# These valid IANA names either look like offsets or are known to Spark only as aliases.
_LEGACY_IANA_NAMES = ("EST", "GMT+0", "GMT-0", "HST", "MST")


def is_iana_zone(zone: Column) -> Column:
    """Return whether ``zone`` is an IANA time zone name that Spark supports."""
    is_java_zone = try_reflect(lit("java.time.ZoneId"), lit("of"), zone).isNotNull()
    return (is_java_zone & ~zone.rlike(_NOT_IANA)) | zone.isin(*_LEGACY_IANA_NAMES)


def date_literal(day: date) -> Column:
    """Return a date literal. Unlike ``lit``, this is also correct for years before 1583."""
    return lit(day.isoformat()).cast("date")


def utc_date(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def local_date(instant: ColumnOrName, zone: Column | str) -> Column:
    """Return the date of a timestamp in ``zone``, given as a time zone name or a column."""
    return utc_date(from_utc_timestamp(instant, zone))


def local_to_timestamp(
    day: ColumnOrName, local_time: time, zone: Column | str
) -> Column:
    """Convert a local date and time in ``zone`` to a UTC timestamp."""
    seconds = local_time.hour * 3600 + local_time.minute * 60 + local_time.second
    local_ts = timestamp_seconds(
        unix_date(day).cast("long") * SECONDS_PER_DAY + seconds
    )
    return to_utc_timestamp(local_ts, zone)


def next_run_date(
    instant: ColumnOrName, scheduled_time: time, zone: Column | str
) -> Column:
    """Return the date of the first daily run at or after a timestamp."""
    day = local_date(instant, zone)
    is_after_run = as_column(instant) > local_to_timestamp(day, scheduled_time, zone)
    return date_add(day, is_after_run.cast("int"))


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional hours elapsed between two timestamps."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_HOUR


def is_weekend(day: ColumnOrName) -> Column:
    """Return whether the date is a Saturday or a Sunday."""
    return weekday(day) >= 5


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before the date."""
    return date_sub(day, weekday(day))


def prior_weekday(day: ColumnOrName) -> Column:
    """Return the latest weekday (Monday to Friday) strictly before the date."""
    previous_day = date_sub(day, 1)
    return least(previous_day, date_add(week_start(previous_day), 4))


def workdays_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count weekdays (Monday to Friday) from ``start`` (exclusive) to ``end`` (inclusive)."""
    weeks = (datediff(week_start(end), week_start(start)) / 7).cast("int")
    friday = lit(4)
    return weeks * 5 + least(weekday(end), friday) - least(weekday(start), friday)


def rolling_start(today: Column, days: Column) -> Column:
    """Return the start of a ``days``-day window ending today; after today if it is empty."""
    return date_sub(today, days - 1)


def dates_between(first: Column, last: Column) -> Column:
    """Return an array of dates from ``first`` to ``last`` inclusive; null if ``first > last``."""
    return when(first <= last, sequence(first, last))


def weekdays_between(first: Column, last: Column) -> Column:
    """Return the same array as ``dates_between``, excluding Saturdays and Sundays."""
    return F.filter(dates_between(first, last), lambda day: ~is_weekend(day))


def format_month(day: ColumnOrName) -> Column:
    """Format a date as ``YYYY-MM``."""
    return substring_index(as_column(day).cast("string"), "-", 2)


def month_label(day: ColumnOrName, suffix: Column) -> Column:
    """The name of the monthly dashboard tab that holds the date, such as ``2026-07_summary``."""
    return concat(format_month(day), lit("_"), suffix)
