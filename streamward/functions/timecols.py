"""Time helpers that do not depend on the session time zone.

Buckets are computed on epoch microseconds, so a minute, second or UTC date is
the same whatever zone the session uses, and the arithmetic stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS = 1_000_000


def floor_to(ts: Column, seconds: int) -> Column:
    """Timestamp floored to a multiple of ``seconds`` since the epoch."""
    step = seconds * _MICROS
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)).cast("long") * F.lit(step))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400 * _MICROS)).cast("int"))


def epoch_seconds(ts: Column) -> Column:
    """Seconds since the epoch as a double, microseconds kept."""
    return F.unix_micros(ts) / F.lit(float(_MICROS))


def from_epoch_seconds(secs: Column) -> Column:
    """Timestamp from epoch seconds (double), rounded to whole microseconds; null beyond a long's range."""
    return F.timestamp_micros(F.round(secs * F.lit(_MICROS)).try_cast("long"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(_MICROS))
