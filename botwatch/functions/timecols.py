"""Epoch seconds, timestamps and UTC text."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from botwatch.config import MAX_EPOCH_SECONDS


def valid_epoch(c: Column | str) -> Column:
    """True when ``c`` holds epoch seconds that map to a timestamp."""
    c = F.col(c) if isinstance(c, str) else c
    return c.between(0, MAX_EPOCH_SECONDS)


def epoch_to_timestamp(c: Column | str) -> Column:
    """Instant ``c`` seconds after 1970-01-01 UTC; null when missing or out of range.

    ``timestamp_seconds`` is independent of the session time zone and of
    daylight saving, unlike a round trip through local-time text.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(valid_epoch(c), F.timestamp_seconds(c))


def utc_text(ts: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss.SSS") -> Column:
    """Format an instant as UTC wall-clock text whatever the session zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), pattern)


def instant(value: Column | datetime | str | int | float) -> Column:
    """A timestamp column from a column, a datetime (naive means UTC), ISO text or epoch seconds."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=timezone.utc)
        delta = value - datetime(1970, 1, 1, tzinfo=timezone.utc)
        micros = (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds
        return F.timestamp_micros(F.lit(micros))
    return F.timestamp_micros(F.lit(int(round(float(value) * 1_000_000))))


def plus_seconds(ts: Column, seconds: int) -> Column:
    """``ts`` moved by whole seconds."""
    return ts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))
