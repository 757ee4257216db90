"""UTC calendar parts of instants, independent of the session time zone.

``date_trunc`` and ``to_date`` follow ``spark.sql.session.timeZone``; these
helpers work on epoch microseconds instead, so an hour or a day always means a
UTC hour or a UTC day whatever the session is set to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def floor_micros(ts: Column, unit_micros: int) -> Column:
    u = F.unix_micros(ts)
    return u - F.pmod(u, F.lit(unit_micros))


def utc_floor(ts: Column, unit_micros: int) -> Column:
    """The instant truncated to a whole multiple of ``unit_micros`` since the epoch."""
    return F.timestamp_micros(floor_micros(ts, unit_micros))


def utc_hour(ts: Column) -> Column:
    return utc_floor(ts, MICROS_PER_HOUR)


def utc_minute(ts: Column) -> Column:
    return utc_floor(ts, MICROS_PER_MINUTE)


def utc_day_number(ts: Column) -> Column:
    """Days since 1970-01-01 of the UTC date."""
    return (floor_micros(ts, MICROS_PER_DAY) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(utc_day_number(ts))


def bucket_number(ts: Column, bucket_seconds: int) -> Column:
    """Index of the fixed-length UTC bucket holding the instant."""
    unit = bucket_seconds * MICROS_PER_SECOND
    return (floor_micros(ts, unit) / F.lit(unit)).cast("long")


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double, exact to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def shift_hours(ts: Column, hours: float) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(int(round(hours * MICROS_PER_HOUR))))
