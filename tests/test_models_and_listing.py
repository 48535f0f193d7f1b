"""Anomaly flags, peak forecasts and file listings, checked on rows built here."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta

import pytest
from octetflow.plans.models import peak_forecast, time_of_day_anomalies
from octetflow.schemas import INTERVALS


def _interval(device, when, mbps, rated=100):
    # Made-up interval rows: only the columns the models read carry meaning.
    octets = int(mbps * 300 * 1e6 / 8)
    return (device, "if", "s", "core", rated, when, octets, 0, float(mbps), 0.0, mbps / rated * 100, False, False)


def test_a_spike_against_a_steady_hour_is_flagged(spark):
    base = datetime(2026, 3, 1, 9, 0)
    rows = [_interval("a", base + timedelta(days=d, minutes=5 * i), 10.0 + 0.01 * i) for d in range(2) for i in range(12)]
    spike_at = base + timedelta(days=1, minutes=30)
    rows = [r for r in rows if r[5] != spike_at] + [_interval("a", spike_at, 80.0)]
    flagged = time_of_day_anomalies(spark.createDataFrame(rows, INTERVALS)).collect()
    assert [(r.bucket_start, r.direction) for r in flagged] == [(spike_at, "high")]
    assert abs(flagged[0].score) > 4 and flagged[0].samples == 24


def test_an_hour_with_few_intervals_is_judged_against_the_whole_day(spark):
    base = datetime(2026, 3, 1, 9, 0)
    rows = [_interval("a", base + timedelta(minutes=5 * i), 10.0 + 0.01 * i) for i in range(12)]
    rows += [_interval("a", base + timedelta(hours=3, minutes=5 * i), 80.0 if i == 2 else 10.0) for i in range(5)]
    flagged = time_of_day_anomalies(spark.createDataFrame(rows, INTERVALS)).collect()
    assert [(r.bucket_start, r.samples) for r in flagged] == [(base + timedelta(hours=3, minutes=10), 17)]


def test_peak_forecast_extends_the_daily_trend(spark):
    rows = []
    for day, peak in ((0, 40.0), (1, 50.0)):
        start = datetime(2026, 3, 1) + timedelta(days=day)
        rows += [_interval("a", start + timedelta(minutes=5 * i), peak) for i in range(10)]
    rows += [_interval("b", datetime(2026, 3, 2, 1), 30.0)]
    got = {r.device_id: r for r in peak_forecast(spark.createDataFrame(rows, INTERVALS)).collect()}
    assert got["a"].days_observed == 2 and got["a"].forecast_peak_pct == pytest.approx(60.0)
    assert got["a"].forecast_day.isoformat() == "2026-03-03"
    assert got["b"].forecast_peak_pct == pytest.approx(30.0)
