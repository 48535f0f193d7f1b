"""Turning consecutive counter readings into per-interval traffic.

An interval is a pair of consecutive clean polls of one series, labelled with the
earlier poll's time. Falling uptime marks a reboot, whose deltas are unknown; a
falling counter without a reboot is a wrap, corrected by adding 2^32 once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from octetflow.functions.counters import (
    COUNTER_MODULUS,
    POLL_SECONDS,
    corrected_delta,
    rate_mbps,
    reboot_flag,
    utilisation_pct,
    wrap_flag,
)
from octetflow.operators.series import SLICE_SECONDS, with_previous, with_previous_unsliced
from octetflow.schemas import INTERVAL_COLUMNS, SERIES_KEYS

COUNTERS = ("in_octets", "out_octets", "sys_uptime_s")


def poll_deltas(
    polls: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    columns: Sequence[str] = (),
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Every poll with raw deltas against its predecessor in the series.

    Adds ``prev_poll_ts``, ``raw_in``, ``raw_out`` and ``uptime_delta``; the series'
    first poll has NULL deltas, and a predecessor may itself have a NULL time.
    ``columns`` names extra previous values to carry (as ``prev_<c>``). With
    ``slice_seconds`` of 0 the series is ordered in one window, for inputs already
    bounded in time.
    """
    extra = [c for c in columns if c not in COUNTERS]
    if slice_seconds:
        p = with_previous(polls, keys, "poll_ts", "poll_id", [*COUNTERS, *extra], slice_seconds=slice_seconds)
    else:
        p = with_previous_unsliced(polls, keys, "poll_ts", "poll_id", [*COUNTERS, *extra])
    return p.withColumns(
        {
            "raw_in": F.col("in_octets") - F.col("prev_in_octets"),
            "raw_out": F.col("out_octets") - F.col("prev_out_octets"),
            "uptime_delta": F.col("sys_uptime_s") - F.col("prev_sys_uptime_s"),
        }
    )


def classify_deltas(df: DataFrame, modulus: int = COUNTER_MODULUS) -> DataFrame:
    """Add reboot and wrap flags and the corrected octet deltas to raw deltas."""
    return (
        df.withColumn("reboot_flag", reboot_flag("uptime_delta"))
        .withColumn("wrap_flag", wrap_flag("raw_in", "reboot_flag"))
        .withColumn("in_octets_delta", corrected_delta("raw_in", "reboot_flag", modulus))
        .withColumn("out_octets_delta", corrected_delta("raw_out", "reboot_flag", modulus))
    )


def interval_rows(
    polls: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    modulus: int = COUNTER_MODULUS,
    columns: Sequence[str] = (),
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """One row per poll whose predecessor has a time: flags and corrected deltas.

    ``bucket_start`` is the predecessor's time. The closing poll's own columns stay
    available for callers that need them.
    """
    d = poll_deltas(polls, keys, columns, slice_seconds).where(F.col("prev_poll_ts").isNotNull())
    return classify_deltas(d, modulus).withColumn("bucket_start", F.col("prev_poll_ts"))


def enrich(facts: DataFrame, interfaces: DataFrame, keys: Sequence[str] = SERIES_KEYS, how: str = "left") -> DataFrame:
    """Attach site, role and rated_mbps from the dimension by exact key pair.

    The join strategy is left to the optimizer: the dimension is broadcast when its
    measured size is under the session's broadcast threshold, and shuffled otherwise.
    """
    dim = interfaces.select(*keys, "site", "role", "rated_mbps")
    return facts.join(dim, list(keys), how)


def with_rates(df: DataFrame, seconds=POLL_SECONDS) -> DataFrame:
    return df.withColumns(
        {
            "in_mbps": rate_mbps("in_octets_delta", seconds),
            "out_mbps": rate_mbps("out_octets_delta", seconds),
        }
    ).withColumn("util_pct", utilisation_pct("in_mbps", "rated_mbps"))


def counter_intervals(
    polls: DataFrame,
    interfaces: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    modulus: int = COUNTER_MODULUS,
    interval_s: int = POLL_SECONDS,
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """The interval table: deltas, flags, rates and utilisation for every interval.

    Rates divide by ``interval_s`` whatever the real gap between the polls.
    Interfaces missing from the dimension keep NULL attributes.
    """
    rows = interval_rows(polls, keys, modulus, slice_seconds=slice_seconds)
    return with_rates(enrich(rows, interfaces, keys), interval_s).select(*INTERVAL_COLUMNS)
