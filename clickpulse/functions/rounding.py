"""Decimal rounding of doubles that matches what dashboards and report APIs
print.

Spark's ``round`` and ``bround`` first convert a double to its shortest
decimal string, so a value like 1/160 = 0.00625 (stored as 0.006250000000000000346...)
rounds down under ``bround``.  Reports instead round the exact binary value:
``round_half_even`` does that with ties to even (an exact tie only happens
for dyadic values such as 1/32), and ``round_half_up`` sends exact ties up.
``format_number`` with an explicit pattern formats the exact binary value
with HALF_EVEN, so both stay JVM-side expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(x, places: int) -> Column:
    """Round the exact binary value of ``x`` to ``places`` decimals, ties to even."""
    pattern = "0." + "0" * places if places > 0 else "0"
    return F.call_function("format_number", _col(x), F.lit(pattern)).cast("double")


def round_half_up(x, places: int) -> Column:
    """Round the exact binary value of ``x`` to ``places`` decimals, exact ties
    away from zero.

    An exact tie at ``places`` decimals is an odd multiple of 2^-(places+1)
    (the only decimals ending in 5 that a double holds exactly), so it is
    detected by an exact power-of-two scaling; there the shortest decimal
    string is the exact value and Spark's HALF_UP ``round`` is right.
    """
    x = _col(x)
    scaled = x * float(2 ** (places + 1))
    is_tie = (scaled == F.floor(scaled)) & (F.pmod(F.floor(scaled), F.lit(2)) == 1)
    return F.when(is_tie, F.round(x, places)).otherwise(round_half_even(x, places))
