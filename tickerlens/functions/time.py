"""Time columns that do not depend on the session time zone.

Post times arrive as text like ``Sun Oct 01 01:05:11 +0100 2023``.  Parsed
values are instants; every UTC date or hour derived here is computed from
epoch seconds, so results are the same whatever ``spark.sql.session.timeZone``
the caller runs with.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feed's creation-time layout after the English weekday name.
CREATED_AT_TAIL_FORMAT = "MMM dd HH:mm:ss Z yyyy"
WEEKDAY_PREFIX = r"^(?i)(Mon|Tue|Wed|Thu|Fri|Sat|Sun) "


def parse_created_at(text: Column) -> Column:
    """Parse ``EEE MMM dd HH:mm:ss Z yyyy`` into a timestamp; null if it fails.

    The weekday must be an English abbreviation but is not checked against
    the date.  ISO text, junk, empty and null give null.
    """
    tail = F.substr(text, F.lit(5))
    return F.when(text.rlike(WEEKDAY_PREFIX), F.try_to_timestamp(tail, F.lit(CREATED_AT_TAIL_FORMAT)))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """The instant at which the UTC hour of ``ts`` starts."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_hour_text(ts: Column) -> Column:
    """The UTC hour of ``ts`` as ``yyyy-MM-dd HH:00:00``."""
    secs = F.unix_seconds(ts)
    hour = F.floor(F.pmod(secs, F.lit(86400)) / 3600).cast("int")
    return F.concat(utc_date(ts).cast("string"), F.lit(" "), F.lpad(hour.cast("string"), 2, "0"), F.lit(":00:00"))


def instant(value: str | dt.datetime) -> Column:
    """A timestamp literal for a UTC wall-clock time such as ``2023-11-01``."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def in_range(ts: Column, start, end) -> Column:
    """``start <= ts < end``, both bounds UTC wall-clock times."""
    return (ts >= instant(start)) & (ts < instant(end))


def utc_day_bounds(start, end) -> tuple[dt.date, dt.date]:
    """First and last UTC date touched by ``[start, end)``, for pruning."""
    s = dt.datetime.fromisoformat(start) if isinstance(start, str) else start
    e = dt.datetime.fromisoformat(end) if isinstance(end, str) else end
    if s.tzinfo is not None:
        s = s.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if e.tzinfo is not None:
        e = e.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return s.date(), (e - dt.timedelta(microseconds=1)).date()
