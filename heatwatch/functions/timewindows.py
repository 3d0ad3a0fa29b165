"""Tumbling event-time windows aligned to the Unix epoch.

A reading belongs to ``[start, start + width)`` where ``start`` is a whole
multiple of the width since 1970-01-01 UTC, whatever the reading's lateness.
Plain integer arithmetic on microseconds keeps the expression inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import WINDOW_MINUTES


def window_micros(minutes: int = WINDOW_MINUTES) -> int:
    return minutes * 60 * 1_000_000


def window_start(ts: Column, minutes: int = WINDOW_MINUTES) -> Column:
    width = window_micros(minutes)
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def window_end(start: Column, minutes: int = WINDOW_MINUTES) -> Column:
    return start + F.expr(f"INTERVAL {int(minutes)} MINUTES")


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(1_000_000.0)
