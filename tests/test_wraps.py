"""Counters of made-up fast links, wrapped at 2^32, give their true traffic back."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest
from conftest import data_dir

from octetflow.functions.counters import COUNTER_MODULUS
from octetflow.operators.wraps import likeliest_wraps, restore_wraps, usual_change_of
from octetflow.plans import reports

INTERVALS = "device_id string, interface_id string, rated_mbps int, bucket_start timestamp, seconds double, in_octets_delta long, out_octets_delta long"


def made_up_day(rng, mbps, noise=0.05):
    """Octets and seconds of a day of polls: a daily curve with random changes."""
    seconds = 300.0 + rng.integers(-8, 9, 288)
    rates = mbps * (1 + 0.4 * np.sin(np.arange(288) / 288 * 2 * np.pi)) * np.exp(rng.normal(0, noise, 288))
    return (rates * 1e6 / 8 * seconds).astype(np.int64), seconds


@pytest.mark.parametrize("mbps,noise", [(3, 0.05), (60, 0.05), (110, 0.05), (200, 0.05), (350, 0.03), (500, 0.02), (650, 0.015)])
def test_a_gigabit_link_is_restored(mbps, noise):
    octets, seconds = made_up_day(np.random.default_rng(mbps), mbps, noise)
    wraps, sure = likeliest_wraps(octets % COUNTER_MODULUS, seconds, 1000, noise * 2**0.5)
    right = wraps == octets // COUNTER_MODULUS
    assert right.mean() > 0.97 and sure[right].mean() > 0.8


def test_hopeless_noise_is_reported_as_doubt():
    rng = np.random.default_rng(1)
    wraps, sure = likeliest_wraps(rng.integers(COUNTER_MODULUS, size=288), np.full(288, 300.0), 10_000, 0.07)
    assert sure.mean() < 0.5 and (wraps * COUNTER_MODULUS <= 10_000 * 1e6 / 8 * 300).all()


def test_gaps_of_any_length_and_impossible_readings():
    seconds = np.array([300.0, 80_000.0, 300.0, 1.0, 300.0])
    wraps, sure = likeliest_wraps(np.array([COUNTER_MODULUS - 1, 5, 10**9, COUNTER_MODULUS - 1, 0]), seconds, 10_000, 0.25)
    assert wraps[3] == 0 and (0 < sure).all() and (sure <= 1).all() and wraps[1] > 0


def test_slow_links_stay_as_they_are_and_measure_the_usual_change(spark):
    rng, rows, true = np.random.default_rng(7), [], {}
    for name, rated, mbps in (("slow", 100, 40), ("fast", 1000, 300)):
        octets, seconds = made_up_day(rng, mbps)
        for k in range(288):
            start = datetime(2026, 3, 2) + timedelta(seconds=300 * k)
            rows.append(("d", name, rated, start, float(seconds[k]), int(octets[k] % COUNTER_MODULUS), None if k == 9 else 0))
            true[start] = int(octets[k])
    rows.append(("d", "unknown", None, datetime(2026, 3, 2), 300.0, 5, 5))
    intervals = spark.createDataFrame(rows, INTERVALS)
    change = usual_change_of(intervals)
    assert 0.05 < change < 0.1
    found = restore_wraps(intervals, change).collect()
    assert {r.interface_id for r in found} == {"fast"}
    inbound = [r for r in found if r.direction == "in"]
    assert len(inbound) == 288 and len(found) == 288 + 287
    assert sum(r.octets == true[r.bucket_start] for r in inbound) > 280
    assert all(r.extra_wraps == 0 and r.octets == 0 for r in found if r.direction == "out")


@pytest.mark.parametrize("zone", ["UTC", "Etc/UTC", "America/New_York"])
def test_restored_traffic_never_exceeds_the_capacity(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = reports.multi_wrap_traffic(spark, data_dir("sf0.001")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found and all(r.octets == r.octets_delta + r.extra_wraps * COUNTER_MODULUS for r in found)
    assert all(r.extra_wraps == 0 or r.mbps <= r.rated_mbps for r in found)
