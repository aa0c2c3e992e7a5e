"""UTC date and time helpers.

Spark's built-in `to_date`, `hour` and `date_trunc` use the session time zone. These helpers work from Unix
time instead, so a trip maps to the same partition and the same report row in every session.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
HOURS_PER_DAY = 24
SATURDAY = 6


def parse_day(day: dt.date | str) -> dt.date:
    """Parse a strict YYYY-MM-DD string, or return a date unchanged. Raise ValueError for anything else."""
    if isinstance(day, dt.date) and not isinstance(day, dt.datetime):
        return day
    error = ValueError(f"not a real YYYY-MM-DD date: {day!r}")
    if not (isinstance(day, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", day)):
        raise error
    try:
        return dt.date.fromisoformat(day)
    except ValueError:
        raise error from None


def days_between(start_date: dt.date, end_date: dt.date) -> list[dt.date]:
    """Return every date from `start_date` to `end_date`, inclusive."""
    return [
        start_date + dt.timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def parse_utc_timestamp(text: Column) -> Column:
    """Parse a timestamp string, assuming UTC unless it specifies a time zone. Return null if it is invalid.

    A plain cast would assume the session time zone. Only one of these suffixes completes a string without a zone.
    """
    suffixes = ("Z", ":00Z", " 00:00:00Z", "")
    return F.coalesce(
        *(
            F.concat(F.trim(text), F.lit(suffix)).try_cast("timestamp")
            for suffix in suffixes
        )
    )


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(instant: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month, as a date."""
    return F.trunc(utc_day(instant), "month")


def utc_hour(instant: Column | str) -> Column:
    """Return the UTC hour of the day, 0 to 23, as a bigint."""
    return F.floor(F.pmod(F.unix_seconds(instant), SECONDS_PER_DAY) / SECONDS_PER_HOUR)


def zero_pad_hour(hour: Column) -> Column:
    """Format an hour as a two-digit partition value, e.g. '07' for 7."""
    return F.lpad(hour.cast("string"), 2, "0")


def epoch_minute(instant: Column | str) -> Column:
    """Convert a timestamp to whole minutes since the Unix epoch."""
    return F.floor(F.unix_seconds(instant) / SECONDS_PER_MINUTE)


def minute_start(minute: Column) -> Column:
    """Convert minutes since the Unix epoch to a timestamp."""
    return F.timestamp_seconds(minute.cast("bigint") * SECONDS_PER_MINUTE)


def hour_start(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def day_start(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC on a date."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def add_hours(instant: Column | str, hours: Column | int) -> Column:
    """Add a whole number of hours to a timestamp."""
    return F.timestamp_micros(
        F.unix_micros(instant) + hours * (SECONDS_PER_HOUR * MICROS_PER_SECOND)
    )


def iso_weekday(day: Column | str) -> Column:
    """Return a date's ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def is_weekend(day: Column | str) -> Column:
    """Check whether a date is a Saturday or a Sunday."""
    return iso_weekday(day) >= SATURDAY


def within_days(instant: Column, start_date: dt.date, end_date: dt.date) -> Column:
    """Check whether a timestamp is in an inclusive UTC date range, in a form that supports predicate pushdown."""
    return (instant >= day_start(F.lit(start_date))) & (
        instant < day_start(F.date_add(F.lit(end_date), 1))
    )
