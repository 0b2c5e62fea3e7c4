"""Epoch-millisecond arithmetic for tumbling windows and event time.

Event times come from messages and may be any 64-bit value.  Sums that leave the
range stop at its end, which keeps every comparison with a real time right.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LEAST, GREATEST = -(2**63), 2**63 - 1
YEAR_1_MS, YEAR_10000_MS = -62_135_596_800_000, 253_402_300_800_000


def shifted_ms(ms: Column, by_ms: int | Column) -> Column:
    """``ms + by_ms``, held within the 64-bit range; null stays null."""
    by = F.lit(by_ms).cast("bigint") if isinstance(by_ms, int) else by_ms.cast("bigint")
    beyond = F.when(by > 0, F.lit(GREATEST)).otherwise(F.lit(LEAST))
    return F.when(ms.isNotNull(), F.coalesce(F.try_add(ms, by), beyond))


def offset_in_window(ms: Column, width_ms: int) -> Column:
    """Milliseconds since the start of the epoch-aligned window that holds ``ms``."""
    return F.pmod(ms, F.lit(width_ms).cast("bigint"))


def window_start_ms(ms: Column, width_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window that holds ``ms``."""
    return shifted_ms(ms, -offset_in_window(ms, width_ms))


def window_end_ms(ms: Column, width_ms: int) -> Column:
    """End (exclusive) of the epoch-aligned tumbling window that holds ``ms``."""
    return shifted_ms(ms, width_ms - offset_in_window(ms, width_ms))


def bucket_of(ms: Column, width_ms: int) -> Column:
    """Index of the epoch-aligned bucket of ``width_ms`` that holds ``ms`` (floor)."""
    width = F.lit(width_ms).cast("bigint")
    below = (ms < 0) & (offset_in_window(ms, width_ms) != 0)
    return F.call_function("div", ms, width) - below.cast("bigint")


def to_timestamp_ms(ms: Column) -> Column:
    """Epoch milliseconds as a UTC timestamp; null outside the years 1 to 9999."""
    return F.when((ms >= YEAR_1_MS) & (ms < YEAR_10000_MS), F.timestamp_millis(ms))


def millis_of_day(ms: Column) -> Column:
    """Milliseconds since UTC midnight."""
    return F.pmod(ms, F.lit(86_400_000).cast("bigint"))
