"""Time expressions that do not depend on the session time zone.

Events are stamped in UTC and every report day or hour is a UTC one, so
these functions work on epoch microseconds rather than on local calendars.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_bucket(event_time: Column | str = "event_time", duration: str = "5 minutes") -> Column:
    """Tumbling, epoch-aligned window ``[start, start + duration)`` as a struct.

    This is Spark's ``window`` function, so a stream with a watermark on the
    same column can aggregate over it in append mode.
    """
    return F.window(_col(event_time), duration)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Timestamp truncated to its UTC hour."""
    micros = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR)
    return F.timestamp_micros(micros)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, keeping the microsecond fraction."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)
