"""UTC hours and days of timestamps, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR_MICROS = 3_600_000_000


def utc_hour(timestamp: str | Column) -> Column:
    """Full hours since 1970 at which the timestamp's hour starts."""
    return F.floor(F.unix_micros(timestamp) / _HOUR_MICROS)


def hour_start(hour: Column) -> Column:
    """The timestamp at which an hour counted from 1970 starts."""
    return F.timestamp_seconds(hour * 3600)


def utc_day(timestamp: str | Column) -> Column:
    """The UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(utc_hour(timestamp) / 24).cast("int"))
