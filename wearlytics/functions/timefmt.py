"""Time columns: exact nanoseconds as longs, microsecond timestamps for display.

Spark timestamps hold microseconds, so identity and order use ``ts_ns``
(nanoseconds since the epoch, a long).  Nanosecond values never pass
through a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Recorded sample times: ISO-8601 date and time, optional 1-9 fraction digits.
ISO_TIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"


def floor_div(value: Column, divisor: int) -> Column:
    """Exact floor division of a long column by a positive constant."""
    d = F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, d), d)


def bucket_start_ns(ns: Column, width_ns: int) -> Column:
    """Start of the epoch-aligned bucket of ``width_ns`` holding ``ns``."""
    return ns - F.pmod(ns, F.lit(width_ns))


def iso_to_ns(text: Column) -> Column:
    """Nanoseconds since the epoch for ``yyyy-MM-ddTHH:mm:ss[.f]`` read as UTC.

    Null when the text does not have that shape or a field is out of range
    (month 13, February 30, hour 24, second 60), or when a long cannot
    hold the nanoseconds (before 1677 or after 2262).  Independent of the
    session time zone.
    """
    whole = F.substring(text, 1, 19)
    seconds = F.unix_seconds(F.try_to_timestamp(F.concat(whole, F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssX")))
    fraction = F.rpad(F.regexp_extract(text, r"\.([0-9]{1,9})$", 1), 9, "0")
    value = F.try_add(F.try_multiply(seconds, F.lit(1_000_000_000)), fraction.cast("long"))
    return F.when(text.rlike(ISO_TIME_RE), value)


def ns_to_ts(ns: Column) -> Column:
    """Timestamp of a nanosecond time, truncated to microseconds."""
    return F.timestamp_micros(floor_div(ns, 1000))


def ts_to_ns(ts: Column) -> Column:
    """Nanoseconds of a timestamp."""
    return F.unix_micros(ts) * F.lit(1000)


def utc_date_of_ns(ns: Column) -> Column:
    """UTC calendar date of a nanosecond time."""
    return F.date_from_unix_date(floor_div(ns, 86_400_000_000_000).cast("int"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), 86_400_000_000).cast("int"))


def truncate_ts(ts: Column, width_us: int) -> Column:
    """Timestamp truncated to an epoch-aligned bucket of ``width_us`` microseconds."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(width_us)))
