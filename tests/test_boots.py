"""Boots from made-up uptimes: rollovers are none, quick second restarts are."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from octetflow.operators.boots import UPTIME_ROLLOVER_S, device_boots
from octetflow.schemas import CLEAN_POLLS

DAY = datetime(2026, 3, 2, tzinfo=timezone.utc)


def _boots(spark, polls):
    rows = [(d, i, None if at is None else DAY + timedelta(seconds=at), 1, 1, 10, "up", up, str(k)) for k, (d, i, at, up) in enumerate(polls)]
    found = device_boots(spark.createDataFrame(rows, CLEAN_POLLS)).collect()
    return sorted((r.device_id, int((r.boot_ts.replace(tzinfo=timezone.utc) - DAY).total_seconds()), r.polls, r.interfaces) for r in found)


def test_a_rollover_is_no_restart(spark):
    left = UPTIME_ROLLOVER_S - 1000
    polls = [("a", "x", 0, left), ("a", "x", 900, left + 900), ("a", "x", 1200, 200), ("a", "y", 1500, 498), ("a", "y", 1800, 800)]
    assert _boots(spark, polls) == [("a", -left, 5, 2)]


def test_a_quick_second_restart_is_seen_though_no_uptime_falls(spark):
    # The device restarts at 100 and again at 310: the uptimes read 190 and then 290.
    polls = [("a", "x", 0, 5000), ("a", "x", 290, 190), ("a", "x", 600, 290), ("a", "y", 601, 289), ("b", "x", 600, 290)]
    assert _boots(spark, polls) == [("a", -5000, 1, 1), ("a", 100, 1, 1), ("a", 310, 2, 2), ("b", 310, 1, 1)]


def test_clocks_that_drift_and_missing_values(spark):
    polls = [("a", "x", 300 * k, 300 * k + 30 * (k % 3)) for k in range(50)] + [("a", "x", None, 5), ("a", "x", 7, None), ("a", "x", 7, -1), ("a", "x", 7, UPTIME_ROLLOVER_S)]
    assert _boots(spark, polls) == [("a", -60, 50, 1)]
    assert _boots(spark, []) == []
