"""Column rules for cumulative counters: reboots, wraps, corrected deltas and rates.

The rules work in three-valued logic on purpose: a NULL uptime leaves the reboot
flag NULL, and a NULL counter leaves its delta NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A 32-bit counter rolls over at 2^32.
COUNTER_MODULUS = 2**32
# Fixed poll period the rates divide by, in seconds.
POLL_SECONDS = 300


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def reboot_flag(uptime_delta: str | Column) -> Column:
    """True when uptime fell; NULL when either uptime is missing."""
    return _col(uptime_delta) < 0


def wrap_flag(raw_delta: str | Column, reboot: str | Column) -> Column:
    """True when the counter fell without a reboot, in three-valued logic."""
    return (_col(raw_delta) < 0) & ~_col(reboot)


def corrected_delta(raw_delta: str | Column, reboot: str | Column, modulus: int = COUNTER_MODULUS) -> Column:
    """NULL on a reboot; otherwise the raw delta, plus the modulus once when negative."""
    raw = _col(raw_delta)
    return (
        F.when(_col(reboot), F.lit(None).cast("bigint"))
        .when(raw < 0, raw + F.lit(modulus).cast("bigint"))
        .otherwise(raw)
    )


def rate_mbps(octets: str | Column, seconds: float | str | Column = POLL_SECONDS) -> Column:
    """Megabits per second: octets * 8 / seconds / 10^6, in double arithmetic."""
    secs = F.lit(float(seconds)) if isinstance(seconds, (int, float)) else _col(seconds)
    return _col(octets).cast("double") * 8 / secs / 1e6


def utilisation_pct(rate: str | Column, capacity_mbps: str | Column) -> Column:
    """rate / capacity * 100, uncapped; NULL when capacity is 0 or NULL."""
    return _col(rate) / F.nullif(_col(capacity_mbps), F.lit(0)) * 100
