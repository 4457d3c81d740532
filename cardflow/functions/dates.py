"""Date and time expressions that are independent of the session time zone.

Payments have a local date and time without a time zone. Messages and files have instants, which
are assigned to a date in the business time zone.
"""

import datetime
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardflow.functions.text import full_match_or_null

LOCAL_ZONE = "+07:00"
DAY_NAME_FORMAT = "ddMMyyyy"

_HOUR_MINUTE = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"


def calendar_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date from its parts; null if it is invalid or the year is not four digits."""
    zero = F.lit(0)
    midnight = F.try_make_timestamp_ntz(year, month, day, zero, zero, zero)
    return F.when(year.between(1000, 9999), midnight.cast("date"))


def format_date(date: Column | str) -> Column:
    """Format a date as ``dd/MM/yyyy``, the format used in landed files."""
    return F.date_format(date, "dd/MM/yyyy")


def parse_date(text: Column) -> Column:
    """Parse day/month/year with optional zero padding; null for other formats and invalid dates."""
    return F.try_to_date(
        full_match_or_null(text, r"[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}"), "d/M/yyyy"
    )


def parse_month(text: Column) -> Column:
    """Parse a strict ``MM/yyyy`` string as the first day of that month; null if invalid."""
    return F.try_to_date(
        full_match_or_null(text, r"(?:0[1-9]|1[0-2])/(?!0000)[0-9]{4}"), "MM/yyyy"
    )


def format_day_folder(prefix: str, day: Column | str) -> Column:
    """Build a daily folder name: the prefix followed by ``ddMMyyyy``."""
    return F.concat(F.lit(prefix), F.date_format(day, DAY_NAME_FORMAT))


def parse_day_folder(prefix: str, folder_name: Column) -> Column:
    """Parse the date from a name built by :func:`format_day_folder`; null for any other name."""
    digits = F.right(full_match_or_null(folder_name, prefix + "[0-9]{8}"), F.lit(8))
    return F.try_to_date(digits, DAY_NAME_FORMAT)


def valid_hh_mm(text: Column) -> Column:
    """Return the string if it is a valid ``HH:mm`` time, otherwise null."""
    return full_match_or_null(text, _HOUR_MINUTE)


def with_seconds(text: Column) -> Column:
    """Convert ``HH:mm`` to ``HH:mm:ss``; null for anything else, including a time with seconds."""
    return F.concat(valid_hh_mm(text), F.lit(":00"))


def valid_hh_mm_ss(text: Column) -> Column:
    """Return the string if it is a valid ``HH:mm:ss`` time, otherwise null."""
    return full_match_or_null(text, _HOUR_MINUTE + ":[0-5][0-9]")


def hour_of(time: Column) -> Column:
    """Extract the hour from a time string, which must be valid or null."""
    return F.substring(time, 1, 2).try_cast("int")


def epoch_minute(date: Column, time: Column) -> Column:
    """Return minutes since 1970-01-01 00:00. ``time`` must be a valid time string or null."""
    minute = F.substring(time, 4, 2).try_cast("int")
    return F.unix_date(date).cast("bigint") * 1440 + hour_of(time) * 60 + minute


def epoch_second(date: Column, time: Column) -> Column:
    """Return seconds since 1970-01-01 00:00. ``time`` must be a valid ``HH:mm:ss`` or null."""
    return epoch_minute(date, time) * 60 + F.substring(time, 7, 2).try_cast("int")


def minute_as_timestamp(minute: Column) -> Column:
    """Convert an :func:`epoch_minute` value to a timestamp without a time zone."""
    return (
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        + F.expr("INTERVAL 1 MINUTE") * minute
    )


def local_epoch_second(instant: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Convert an instant to local time, in whole seconds comparable with :func:`epoch_second`."""
    return F.unix_seconds(F.from_utc_timestamp(instant, zone))


def local_date(instant: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Return the date of an instant in the given time zone."""
    return F.date_from_unix_date(
        F.floor(local_epoch_second(instant, zone) / 86400).cast("int")
    )


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def month_index(date: Column | str) -> Column:
    """Return a sequential month index, in which consecutive months differ by 1."""
    return F.year(date) * 12 + F.month(date)


def is_in_dates(column: str, dates: Iterable[datetime.date]) -> Column:
    """Check whether a date column's value is in ``dates``, which must not be empty."""
    literals = ", ".join(f"DATE '{date}'" for date in sorted(set(dates)))
    return F.expr(f"{column} IN ({literals})")


def explode_periods(date: str) -> Column:
    """Generate ``period`` and ``period_start`` rows for the day, month and year of a date."""
    return F.expr(
        f"stack(3, 'day', {date}, 'month', trunc({date}, 'month'), 'year', trunc({date}, 'year'))"
    ).alias("period", "period_start")
