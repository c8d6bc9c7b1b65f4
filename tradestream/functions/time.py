"""Time helpers that do not depend on the session time zone.

Buckets are computed from epoch microseconds, so an hour, minute or day is
always a UTC one even when a session runs in another zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS = 1_000_000


def to_utc_timestamp_literal(value: str | _dt.datetime | Column | None) -> Column:
    """A timestamp literal; naive strings and datetimes are read as UTC; None is the current time."""
    if value is None:
        return F.current_timestamp()
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    delta = value - epoch
    micros = (delta.days * 86400 + delta.seconds) * _MICROS + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


def utc_floor(ts: Column | str, seconds: int) -> Column:
    """Cut a timestamp down to a multiple of ``seconds`` since the epoch (UTC)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    step = seconds * _MICROS
    return F.timestamp_micros(F.floor(F.unix_micros(c) / F.lit(step)).cast("long") * F.lit(step))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86400 * _MICROS)).cast("int"))


def lookback_start(as_of: str | _dt.datetime | Column, seconds: int) -> Column:
    """``as_of`` minus a span of seconds."""
    return F.timestamp_micros(F.unix_micros(to_utc_timestamp_literal(as_of)) - F.lit(seconds * _MICROS))


def cutoff(as_of: str | _dt.datetime | Column, minutes: int) -> Column:
    """Live-view cutoff: ``as_of`` minus ``minutes``, cut down to the whole second."""
    return utc_floor(lookback_start(as_of, minutes * 60), 1)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, to the microsecond, as a double."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(a) - F.unix_micros(b)) / F.lit(float(_MICROS))
