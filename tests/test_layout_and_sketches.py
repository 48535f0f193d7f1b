"""Tables laid out by series need no shuffle, and merged sketches stay within their stated error."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from datetime import datetime, timedelta

import numpy as np
from conftest import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark

from octetflow.plans import period_figures, reports, series_tables
from octetflow.sources.store import TableStore

INTERVALS = "device_id string, interface_id string, site string, bucket_start timestamp, in_mbps double"


def test_reports_on_series_tables_move_no_polls(spark, tmp_path):
    folder = data_dir("sf0.01")
    report = series_tables.time_above_80_by_series(spark, folder, TableStore(spark, str(tmp_path)))
    assert_same_rows(rows_of_spark(report), rows_of_duck(duck(folder), reports.TIME_ABOVE_80_SQL))
    plan = report._jdf.queryExecution().toString().partition("== Physical Plan ==")[2]
    # The one exchange left sorts the finished report.
    assert "Window" in plan and not re.search(r"Exchange hashpartitioning", plan) and "Bucketed: true" in plan


def test_percentiles_of_two_weeks_come_from_hourly_sketches(spark):
    rng = np.random.default_rng(6)
    start = datetime(2026, 2, 16)
    rows = [("d", f"i{s}", "x" if s else None, start + timedelta(minutes=5 * k), float(rng.lognormal(s, 1)) if k % 50 else None) for s in range(3) for k in range(14 * 288)]
    sketches = period_figures.hourly_rate_sketches(spark.createDataFrame(rows, INTERVALS))
    for first, last in ((0, 14), (3, 4)):
        begin, end = start + timedelta(days=first), start + timedelta(days=last)
        for found in period_figures.rate_percentiles(sketches, begin, end).collect():
            rates = sorted(r for _, i, _, at, r in rows if i == found.interface_id and begin <= at < end and r is not None)
            assert (found.samples, found.max_in_mbps) == (len(rates), rates[-1])
            for share, value in ((0.5, found.median_in_mbps), (0.95, found.p95_in_mbps)):
                assert value in rates and bisect_left(rates, value) / len(rates) - 0.01 <= share <= bisect_right(rates, value) / len(rates) + 0.01
    sites = period_figures.site_interfaces(period_figures.hourly_site_sketches(spark.createDataFrame(rows, INTERVALS)))
    assert {tuple(r) for r in sites.collect()} == {(None, 1), ("x", 2)}
