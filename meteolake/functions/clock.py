"""Time of day, days and daylight on TIMESTAMP_NTZ values holding UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _c(x: "str | Column") -> Column:
    return F.col(x) if isinstance(x, str) else x


def epoch_seconds_to_utc(seconds: "str | Column") -> Column:
    """Epoch seconds to a UTC wall-clock TIMESTAMP_NTZ (no session time zone involved)."""
    return F.timestamp_add("SECOND", _c(seconds), F.expr(_EPOCH))


def utc_date(ts: "str | Column") -> Column:
    """Calendar date of a UTC wall-clock timestamp."""
    return F.to_date(_c(ts))


def utc_hour(ts: "str | Column") -> Column:
    """Start of the UTC hour containing the timestamp, as TIMESTAMP_NTZ (no time zone involved)."""
    c = _c(ts)
    return F.timestamp_add("HOUR", F.hour(c), F.to_date(c).cast("timestamp_ntz"))


def micros_of_day(ts: "str | Column") -> Column:
    """Microseconds since midnight of the timestamp's own day."""
    c = _c(ts)
    # Field extraction only: no time zone is consulted for TIMESTAMP_NTZ values.
    seconds = F.date_part(F.lit("SECOND"), c)  # seconds with microsecond fraction
    return (
        F.hour(c).cast("bigint") * 3_600_000_000
        + F.minute(c).cast("bigint") * 60_000_000
        + (seconds * 1_000_000).cast("bigint")
    )


def epoch_micros(ts: "str | Column") -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp, without a time zone."""
    c = _c(ts)
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 86_400_000_000 + micros_of_day(c)


def seconds_between(start: "str | Column", end: "str | Column") -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when end is earlier), truncated toward zero."""
    diff = epoch_micros(end) - epoch_micros(start)
    return F.when(diff >= 0, F.floor(diff / 1_000_000)).otherwise(-F.floor(-diff / 1_000_000)).cast("bigint")


def in_daylight_utc(dt="dt", sunrise="sys_sunrise", sunset="sys_sunset") -> Column:
    """The time of day of ``dt`` lies between those of sunrise and sunset, inclusive.

    Dates are ignored, so daylight that spans UTC midnight never matches; a
    NULL sunrise or sunset is not daylight.
    """
    return (
        micros_of_day(dt).between(micros_of_day(sunrise), micros_of_day(sunset))
        & _c(sunrise).isNotNull()
        & _c(sunset).isNotNull()
    )


def in_daylight_local(dt="dt", sunrise="sys_sunrise", sunset="sys_sunset", tz="timezone") -> Column:
    """``sunrise <= dt <= sunset`` as full timestamps; rows without a time zone offset are excluded."""
    return _c(dt).between(_c(sunrise), _c(sunset)) & _c(tz).isNotNull()


def local_date(dt="dt", tz="timezone") -> Column:
    """Date of ``dt`` on the city's own clock (``timezone`` seconds east of UTC)."""
    return F.to_date(F.timestamp_add("SECOND", _c(tz), _c(dt)))
