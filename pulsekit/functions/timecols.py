"""Time arithmetic that does not depend on the session time zone.

All period boundaries are computed from microseconds since the epoch, so a
session in any zone cuts hours, days and months in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def micros(ts: Column) -> Column:
    """Microseconds since the epoch of a timestamp."""
    return F.unix_micros(ts)


def from_micros(us: Column) -> Column:
    return F.timestamp_micros(us)


def floor_to(ts: Column, step_us: int, offset_us: int = 0) -> Column:
    """Start of the step-long bucket, aligned to the epoch plus offset, holding ts."""
    m = micros(ts) - F.lit(offset_us)
    return from_micros(F.floor(m / F.lit(step_us)).cast("long") * F.lit(step_us) + F.lit(offset_us))


def bucket_index(ts: Column, step_us: int) -> Column:
    """Index of the epoch-aligned bucket of width step_us holding ts."""
    return F.floor(micros(ts) / F.lit(step_us)).cast("long")


def hour_start(ts: Column) -> Column:
    return floor_to(ts, HOUR)


def utc_date(ts: Column) -> Column:
    """Calendar date of ts in UTC."""
    return F.date_from_unix_date(F.floor(micros(ts) / F.lit(DAY)).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """later - earlier in seconds, as double with microsecond precision."""
    return (micros(later) - micros(earlier)).cast("double") / F.lit(float(SECOND))


def add_seconds(ts: Column, seconds: float) -> Column:
    return from_micros(micros(ts) + F.lit(int(seconds * SECOND)))


# Periods of the reports: a day ends at 23:00 UTC and is labelled by the date
# of its end; a week ends on Sunday 23:00 UTC; a month ends at 23:00 UTC on
# day 1 of the next month.
CUTOFF_US = 23 * HOUR


def report_day(ts: Column) -> Column:
    """Date D such that ts lies in (D-1 23:00, D 23:00] UTC."""
    shifted = micros(ts) + F.lit(DAY - CUTOFF_US - 1)
    return F.date_from_unix_date(F.floor(shifted / F.lit(DAY)).cast("int"))


def report_week_end(ts: Column) -> Column:
    """The Sunday whose 23:00 UTC closes the week holding ts."""
    day = report_day(ts)
    # dayofweek: 1 = Sunday ... 7 = Saturday
    return F.date_add(day, (F.lit(8) - F.dayofweek(day)) % 7)


def report_month_start(ts: Column) -> Column:
    """First day of the month a report month is labelled by.

    The month labelled M runs from day 1 of M at 23:00 (exclusive) to day 1
    of the next month at 23:00 (inclusive).
    """
    shifted = F.date_from_unix_date(
        F.floor((micros(ts) - F.lit(CUTOFF_US + 1)) / F.lit(DAY)).cast("int")
    )
    return F.trunc(shifted, "month")


def period_end_ts(day: Column) -> Column:
    """23:00 UTC of a date, as a timestamp."""
    return from_micros(F.unix_date(day).cast("long") * F.lit(DAY) + F.lit(CUTOFF_US))
