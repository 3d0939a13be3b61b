"""Column-level building blocks shared by the operators."""

from clickpulse.functions.timeparse import (
    duration_micros,
    event_time,
    instant,
    minute_batch_id,
    minute_end,
    utc_date,
    window_start,
)
from clickpulse.functions.rounding import round_half_even, round_half_up
from clickpulse.functions.events import (
    EVENT_FIELDS,
    OPTIONAL_TEXT_FIELDS,
    REQUIRED_FIELDS,
    event_check,
)

__all__ = [
    "EVENT_FIELDS",
    "OPTIONAL_TEXT_FIELDS",
    "REQUIRED_FIELDS",
    "duration_micros",
    "event_check",
    "event_time",
    "instant",
    "minute_batch_id",
    "minute_end",
    "round_half_even",
    "round_half_up",
    "utc_date",
    "window_start",
]
