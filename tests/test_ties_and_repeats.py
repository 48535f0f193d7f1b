"""Intervals that start together keep their polls' order; shared poll ids and repeated batches do no harm."""

from __future__ import annotations

from octetflow.operators import reports
from octetflow.operators.clean import type_polls
from octetflow.operators.intervals import interval_rows
from octetflow.schemas import POLL_COLUMNS
from octetflow.sources.fs import list_dir
from octetflow.streaming.intervals import IntervalState

RAW = ", ".join(f"{c} string" for c in POLL_COLUMNS)


def raw_polls(spark, readings):
    # Made-up polls: (device, minute, counter, poll id).
    rows = [(d, "p", f"2026-03-02 08:{m:02d}:00", str(c), str(c), "1", "up", str(1000 + 60 * m), i) for d, m, c, i in readings]
    return spark.createDataFrame(rows, RAW)


def test_intervals_with_one_start_keep_their_order(spark):
    # Both have two intervals that start at 08:05: in A the flat one comes first, in B last.
    a = [("A", 0, 5, "a1"), ("A", 5, 5, "a2"), ("A", 5, 5, "a3"), ("A", 10, 9, "a4"), ("A", 15, 12, "a5")]
    b = [("B", 0, 1, "b1"), ("B", 5, 5, "b2"), ("B", 5, 9, "b3"), ("B", 10, 9, "b4"), ("B", 15, 9, "b5")]
    runs = reports.stuck_counters(interval_rows(type_polls(raw_polls(spark, a + b))), min_intervals=2)
    assert {(r.device_id, r.run_start.minute, r.run_last.minute, r.intervals) for r in runs.collect()} == {("A", 0, 5, 2), ("B", 5, 10, 2)}


def test_a_finished_batch_is_not_written_again(spark, tmp_path):
    interfaces = spark.createDataFrame([("A", "p", "S", 1, "edge")], "device_id string, interface_id string, site string, rated_mbps int, role string")
    state = IntervalState(spark, str(tmp_path), interfaces)
    batch = raw_polls(spark, [("A", 0, 1, "1"), ("A", 5, 2, "2")])
    for _ in range(2):
        state.handle(batch, "000")
        assert [len(list_dir(spark, t.path)) for t in (state.clean, state.intervals, state.alerts)] == [1, 1, 1]
