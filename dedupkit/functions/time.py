"""UTC calendar arithmetic on instants, independent of the session time zone.

Days, hours and buckets are computed from microseconds since the epoch, so
a job gives the same UTC days whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400 * _MICROS_PER_SECOND


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(c: str | Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_bucket_start(c: str | Column, seconds: int) -> Column:
    """Start of the ``seconds``-wide UTC bucket holding a timestamp (buckets align to midnight)."""
    width = seconds * _MICROS_PER_SECOND
    micros = F.unix_micros(_col(c))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def utc_hour_start(c: str | Column) -> Column:
    return utc_bucket_start(c, 3600)


def week_start(day: str | Column) -> Column:
    """The Monday on or before a date."""
    return F.next_day(F.date_sub(_col(day), 7), "Mon")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(float(_MICROS_PER_SECOND))
