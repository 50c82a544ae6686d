"""Calendar and window arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _floor_div(value: Column, step: int) -> Column:
    """``floor(value / step)`` of whole numbers, exact for every 64-bit value."""
    return F.call_function("div", value - F.pmod(value, F.lit(step)), F.lit(step))


def utc_date_text(ts: Column) -> Column:
    """UTC ``yyyy-MM-dd`` of a timestamp, in any session time zone."""
    days = _floor_div(F.unix_micros(ts), MICROS_PER_DAY).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyy-MM-dd")


def utc_year(ts: Column) -> Column:
    """UTC calendar year of a timestamp, in any session time zone."""
    days = _floor_div(F.unix_micros(ts), MICROS_PER_DAY).cast("int")
    return F.year(F.date_from_unix_date(days))


def interval_micros(size: str) -> int:
    """Microseconds of a duration such as ``"1 minute"`` or ``"90 seconds"``."""
    units = {
        "microsecond": 1,
        "millisecond": 1_000,
        "second": 1_000_000,
        "minute": 60_000_000,
        "hour": 3_600_000_000,
        "day": MICROS_PER_DAY,
        "week": 7 * MICROS_PER_DAY,
    }
    parts = size.strip().lower().split()
    if len(parts) % 2:
        raise ValueError(f"cannot read duration {size!r}")
    total = 0
    for amount, unit in zip(parts[0::2], parts[1::2]):
        unit = unit.rstrip("s")
        if unit not in units:
            raise ValueError(f"unknown unit in duration {size!r}")
        total += int(float(amount) * units[unit])
    return total


def window_end_of(ts: Column, size: str) -> Column:
    """End of the epoch-aligned tumbling window ``[start, start + size)`` holding ``ts``."""
    size_us = interval_micros(size)
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(size_us)) + F.lit(size_us))


def ms_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in milliseconds, fractional."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1000.0)


def utc_timestamp(text: str) -> Column:
    """A literal instant written as ISO text with a zone, e.g. ``2024-03-04T00:00:00Z``."""
    return F.lit(text).cast("timestamp")
