"""Event-time parsing and time bucketing, all in UTC and independent of the
session time zone.

Clients send the event time as ISO 8601 text.  Only ``YYYY-MM-DD``, a ``T``
or one space, ``hh:mm:ss``, an optional fraction of 1-6 digits and an
optional ``Z`` or ``+hh:mm``/``-hh:mm`` offset is accepted; text without a
zone is UTC.  Anything else (time-only text, epoch numbers, impossible dates,
empty text) yields null instead of failing the job, and the row is kept.
"""

from __future__ import annotations

import re
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accepted shape of an event time: date, 'T' or space, time, optional
# fraction of up to six digits, optional zone.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
ZONE_SUFFIX_PATTERN = r"(Z|[+-]\d{2}:\d{2})\z"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

_UNIT_SECONDS = {
    "second": 1,
    "minute": 60,
    "hour": 3600,
    "day": 86400,
    "week": 7 * 86400,
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_micros(size) -> int:
    """Length of a duration such as ``"1 minute"``, ``"7 days"`` or a number
    of seconds, in microseconds."""
    if isinstance(size, (int, float)):
        return int(size * MICROS_PER_SECOND)
    m = re.fullmatch(r"\s*(\d+)\s*(second|minute|hour|day|week)s?\s*", str(size).lower())
    if not m:
        raise ValueError(f"unsupported duration: {size!r}")
    return int(m.group(1)) * _UNIT_SECONDS[m.group(2)] * MICROS_PER_SECOND


def event_time(text) -> Column:
    """Parse client timestamp text into a UTC ``timestamp``; null when the
    text is not a full ISO date-time or names an impossible instant."""
    text = _col(text)
    zoned = F.when(text.rlike(ZONE_SUFFIX_PATTERN), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(EVENT_TIME_PATTERN), zoned.try_cast(T.TimestampType()))


def _floor_micros(ts: Column, step: int) -> Column:
    m = F.unix_micros(ts)
    return m - F.pmod(m, F.lit(step))


def window_start(ts, size="1 minute") -> Column:
    """Start of the epoch-aligned, half-open tumbling window holding ``ts``."""
    return F.timestamp_micros(_floor_micros(_col(ts), duration_micros(size)))


def utc_date(ts) -> Column:
    """Calendar date of ``ts`` in UTC, whatever the session time zone."""
    m = F.unix_micros(_col(ts))
    return F.date_from_unix_date(((m - F.pmod(m, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("int"))


def minute_batch_id(ts) -> Column:
    """Epoch minute of ``ts``: the micro-batch a record arriving at ``ts``
    belongs to when batches are one minute of broker time."""
    return (_floor_micros(_col(ts), MICROS_PER_MINUTE) / MICROS_PER_MINUTE).cast("long")


def minute_end(batch_id) -> Column:
    """Processing time of a one-minute batch: the start of the next minute."""
    return F.timestamp_seconds((_col(batch_id) + 1) * 60)


def instant(value) -> Column:
    """A timestamp literal from an aware ``datetime`` or ISO text with a zone
    (a Column passes through)."""
    if isinstance(value, Column):
        return value
    if isinstance(value, datetime):
        if value.tzinfo is None:
            raise ValueError("use a timezone-aware datetime")
        value = value.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return F.lit(str(value)).cast(T.TimestampType())
