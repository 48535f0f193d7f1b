"""Sliced series operators give exactly the single-window results, checked against brute force."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from octetflow.operators.series import running_sum, runs, time_grid, with_previous, with_previous_unsliced

BASE = datetime(2026, 3, 2)


def _random_series(seed: int, n: int = 400):
    """Rows of three series with odd rows: missing times and ids, repeated times, long gaps.

    (series, time, id) is unique, as it is in clean polls, so the series order is total.
    """
    rng = random.Random(seed)
    rows, seen = [], set()
    for _ in range(n):
        key = rng.choice(["a", "b", "c"])
        ts = None if rng.random() < 0.05 else BASE + timedelta(seconds=rng.choice([0, 60, 300]) * rng.randint(0, 400))
        pid = None if rng.random() < 0.01 else f"p{rng.randint(0, 10_000):05d}"
        if (key, ts, pid) in seen:
            continue
        seen.add((key, ts, pid))
        rows.append((key, "if", ts, pid, rng.randint(-5, 100), rng.random() < 0.4))
    return rows


SCHEMA = "device_id string, interface_id string, poll_ts timestamp, poll_id string, v bigint, f boolean"


def _brute_previous(rows):
    out = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for key, rs in by_key.items():
        rs.sort(key=lambda r: ((r[2] is not None), r[2] or BASE, (r[3] is not None), r[3] or ""))
        prev = None
        for r in rs:
            out.setdefault((r[0], r[2], r[3], r[4]), []).append(None if prev is None else (prev[2], prev[3], prev[4]))
            prev = r
    return out


def _result(df):
    out = {}
    for r in df.collect():
        out.setdefault((r.device_id, r.poll_ts, r.poll_id, r.v), []).append(
            None if r.prev_poll_id is None and r.prev_poll_ts is None and r.prev_v is None else (r.prev_poll_ts, r.prev_poll_id, r.prev_v)
        )
    return out


def test_with_previous_matches_brute_force(spark):
    rows = _random_series(7)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = _result(with_previous(df, ts="poll_ts", tiebreak="poll_id", columns=["v"], slice_seconds=3600))
    whole = _result(with_previous_unsliced(df, ts="poll_ts", tiebreak="poll_id", columns=["v"]))
    expected = _brute_previous(rows)
    assert {k: sorted(map(str, v)) for k, v in got.items()} == {k: sorted(map(str, v)) for k, v in expected.items()}
    assert {k: sorted(map(str, v)) for k, v in whole.items()} == {k: sorted(map(str, v)) for k, v in expected.items()}


@settings(max_examples=8, deadline=None)
@given(st.integers(min_value=0, max_value=10_000), st.sampled_from([60, 600, 3600, 86400]))
def test_sliced_previous_ignores_slice_width_and_partitioning(spark, seed, width):
    df = spark.createDataFrame(_random_series(seed, 120), SCHEMA)
    a = sorted(map(str, with_previous(df, columns=["v"], slice_seconds=width).collect()))
    b = sorted(map(str, with_previous_unsliced(df.repartition(3), columns=["v"]).collect()))
    assert a == b


def test_running_sum_matches_brute_force(spark):
    unique = [r for r in _random_series(11) if r[3] is not None and r[2] is not None]
    df = spark.createDataFrame(unique, SCHEMA)
    got = {(r.device_id, r.poll_ts, r.poll_id): r.total for r in running_sum(df, {"total": F.col("v")}, slice_seconds=1800).collect()}
    expected = {}
    for key in {r[0] for r in unique}:
        total = 0
        for r in sorted((r for r in unique if r[0] == key), key=lambda r: (r[2], r[3])):
            total += r[4]
            expected[(r[0], r[2], r[3])] = total
    assert got == expected


def test_runs_group_consecutive_flags(spark):
    times = [BASE + timedelta(minutes=5 * i) for i in range(30)]
    flags = [i % 7 in (1, 2, 3) or i in (12, 13, 14, 15, 16) for i in range(30)]
    rows = [("a", "if", t, f"p{i:02d}", i, f) for i, (t, f) in enumerate(zip(times, flags))]
    df = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("poll_ts", "bucket_start")
    got = runs(df, F.col("f"), slice_seconds=900).groupBy("run_no").agg(F.count(F.lit(1)).alias("n")).orderBy("run_no")
    lengths = [r.n for r in got.collect()]
    expected, current = [], 0
    for f in flags:
        if f:
            current += 1
        elif current:
            expected.append(current)
            current = 0
    if current:
        expected.append(current)
    assert lengths == expected


def test_time_grid_row_count(spark):
    ents = spark.createDataFrame([("a", "x"), ("b", "y"), ("c", "z")], "device_id string, interface_id string")
    grid = time_grid(ents, "2026-03-02 00:00:00", 288, 300)
    assert grid.count() == 3 * 288
    last = grid.where(F.col("slot") == 287).select("slot_ts").first().slot_ts
    assert last == datetime(2026, 3, 2, 23, 55)
