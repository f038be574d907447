"""Time expressions. All times are GPS time; leap seconds are never applied."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 1980-01-06 00:00:00, the GPS epoch, in microseconds since the Unix epoch.
GPS_EPOCH_MICROS = 315964800000000
WEEK_MICROS = 604800000000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_micros(week: Column, micros: Column) -> Column:
    """Microseconds since 1970 of a GPS week and microseconds in it; null where a long can't hold them."""
    return F.try_add(F.try_add(F.try_multiply(week, F.lit(WEEK_MICROS)), micros), F.lit(GPS_EPOCH_MICROS))


def gps_time(week: Column | str, seconds: Column | str) -> Column:
    """Timestamp of a GPS week and seconds-of-week, in whole microseconds.

    Seconds are rounded half away from zero to the microsecond (``round`` on a
    double rounds half up in Spark), all arithmetic in longs. A time beyond the
    range of a timestamp gives null rather than an overflow error.
    """
    secs = _col(seconds).cast("double")
    wk = _col(week).try_cast("long")
    micros = F.round(secs * F.lit(1e6)).try_cast("long")
    return F.timestamp_micros(week_micros(wk, micros))


def minute_bin(ts: Column | str) -> Column:
    return F.date_trunc("minute", _col(ts))


def second_bin(ts: Column | str) -> Column:
    return F.date_trunc("second", _col(ts))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Exact difference of two timestamps in seconds, as a double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1e6)
