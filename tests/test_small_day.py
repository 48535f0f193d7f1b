"""Reports over a handful of literal polls, with every expected row worked out by hand."""

from __future__ import annotations

import pytest

from octetflow.functions.parsing import strict_integer
from octetflow.plans import reports
from octetflow.schemas import MASTER_COLUMNS, POLL_COLUMNS
from octetflow.sources.store import CheckFailed

WRAP = 2**32


def poll(device, minute, octets_in, octets_out, uptime, poll_id, port="p1"):
    return (device, port, f"2026-03-02 08:{minute:02d}:00", str(octets_in), str(octets_out), "100", "up", str(uptime), poll_id)


# Made up for the test. Device A moves 375,000,000 bytes (10 Mbit/s), then wraps with
# 3,375,000,000 (90 Mbit/s), then restarts. Device B stands still and is not in the master.
POLLS = [
    poll("A", 0, 1_000_000_000, 0, 500, "1"),
    poll("A", 5, 1_375_000_000, 300, 800, "2"),
    poll("A", 5, 1_375_000_000, 300, 800, "2"),
    poll("A", 10, 1_375_000_000 + 3_375_000_000 - WRAP, 900, 1100, "3"),
    poll("A", 15, 77, 5, 20, "4"),
    *[poll("B", m, 42, 42, 60 * m + 9, f"b{m}") for m in (0, 5, 10, 15)],
]


@pytest.fixture(scope="module")
def day(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("day"))
    text = ", ".join(f"{c} string" for c in POLL_COLUMNS)
    spark.createDataFrame(POLLS, text).write.parquet(f"{folder}/if_polls.parquet")
    spark.createDataFrame([], text).write.parquet(f"{folder}/if_polls_late.parquet")
    master = {"device_id": "A ", "interface_id": "p1", "site": "S", "rated_mbps": "100", "role": "edge"}
    spark.createDataFrame([tuple(master[c] for c in MASTER_COLUMNS)], ", ".join(f"{c} string" for c in MASTER_COLUMNS)).write.parquet(f"{folder}/if_master.parquet")
    return folder


def test_links_above_80_percent(spark, day):
    (row,) = reports.time_above_80(spark, day).collect()
    assert (row.device_id, row.minutes_above_80) == ("A", 5)


def test_throughput_tells_wrap_from_restart(spark, day):
    rows = [r for r in reports.throughput_report(spark, day).collect() if r.device_id == "A"]
    assert [r.in_mbps for r in rows] == [10.0, 90.0, None]


def test_wraps_and_talkers(spark, day):
    wraps = {r.device_id: r.asDict() for r in reports.wraps_per_interface(spark, day).collect()}
    assert 1 in wraps["A"].values()
    talkers = [(r.device_id, r.total_octets) for r in reports.top_talkers(spark, day).collect()]
    assert talkers == [("A", 375_000_000 + 3_375_000_000 + 300 + 600), ("B", 0)]


def test_stuck_counter_and_restart(spark, day):
    (stuck,) = reports.stuck_counters(spark, day).collect()
    assert (stuck.device_id, stuck.intervals) == ("B", 3)
    (restart,) = reports.device_reboots(spark, day).collect()
    assert (restart.device_id, restart.interfaces) == ("A", 1)
    since = {r.device_id: (r.intervals_since, r.in_octets_since) for r in reports.traffic_since_reboot(spark, day).collect()}
    assert since == {"A": (0, 0), "B": (3, 0)}


def test_a_final_line_break_is_no_part_of_a_number(spark):
    frame = spark.createDataFrame([("123\n",), ("123",)], "v string")
    assert [r[0] for r in frame.select(strict_integer("v")).collect()] == [None, 123]


def test_jobs_on_polls_alone_ignore_the_master(spark, day, tmp_path):
    import os

    for name in ("if_polls", "if_polls_late"):
        os.symlink(f"{day}/{name}.parquet", tmp_path / f"{name}.parquet")
    for job in (reports.top_talkers, reports.device_reboots, reports.traffic_since_reboot):
        assert job(spark, str(tmp_path)).count() > 0


def test_all_repeated_master_keys_are_named(spark):
    from octetflow.operators.clean import require_unique_keys

    rows = [(f"D{k:02d}", "p") for k in range(21)] * 2
    with pytest.raises(CheckFailed, match="21 key") as failure:
        require_unique_keys(spark.createDataFrame(rows, "device_id string, interface_id string"))
    folder = str(failure.value).split("all listed in ")[1].split(": (")[0]
    assert spark.read.parquet(folder).count() == 21
