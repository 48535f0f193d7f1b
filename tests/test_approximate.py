"""Approximate answers stay within their stated error of the exact ones."""

from __future__ import annotations

import math

from conftest import data_dir
from octetflow.plans import reports
from octetflow.plans.inputs import Inputs


def test_approximate_p95_lies_within_the_rank_tolerance(spark):
    folder = data_dir("sf0.01")
    intervals = Inputs(spark, folder).intervals
    approx = {(r.device_id, r.interface_id): r for r in reports.approx_p95_utilisation(spark, folder).collect()}
    values: dict = {}
    for r in intervals.where("in_mbps IS NOT NULL").select("device_id", "interface_id", "in_mbps").collect():
        values.setdefault((r.device_id, r.interface_id), []).append(r.in_mbps)
    assert set(approx) == set(values)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        target = math.ceil(0.95 * n)
        got = approx[key]
        assert got.samples == n and got.max_in_mbps == vals[-1]
        positions = [i + 1 for i, v in enumerate(vals) if v == got.p95_in_mbps]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_approximate_series_per_site_within_five_percent(spark):
    folder = data_dir("sf0.01")
    inputs = Inputs(spark, folder)
    joined = inputs.clean_polls.select("device_id", "interface_id").distinct().join(
        inputs.clean_interfaces.select("device_id", "interface_id", "site"), ["device_id", "interface_id"]
    ).where("site IS NOT NULL")
    exact = {r.site: r["count"] for r in joined.groupBy("site").count().collect()}
    approx = {r.site: r.series_estimate for r in reports.approx_series_per_site(spark, folder).collect()}
    assert set(approx) == set(exact)
    for site, n in exact.items():
        assert abs(approx[site] - n) <= math.ceil(0.05 * n)
