"""Calendar days and hours in UTC, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR = 3_600_000_000


def utc_day(time: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / (24 * _HOUR)).cast("int"))


def utc_hour(time: str) -> Column:
    """The beginning of the hour, as a timestamp."""
    return F.timestamp_micros(F.unix_micros(time) - F.pmod(F.unix_micros(time), F.lit(_HOUR)))
