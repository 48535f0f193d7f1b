"""The hourly stream closes hours after the lateness allowance and drops polls that come later."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime, timedelta

import pandas as pd
from conftest import data_dir

from octetflow.schemas import POLL_COLUMNS, RAW_POLLS
from octetflow.sources import tables
from octetflow.sources.fs import qualify
from octetflow.sources.store import AppendTable
from octetflow.streaming.hourly import HOURLY, HourlyTotals, open_hours, run_hourly_stream, stream_hourly_throughput
from octetflow.streaming.landing import land_polls_stream


def _write(spark, folder: str, rows) -> None:
    spark.createDataFrame(rows, RAW_POLLS).coalesce(1).write.mode("append").parquet(folder)


def _poll(i: int, when: datetime, counter: int):
    # Made-up polls of one interface, 100 bytes per five minutes.
    return ("d", "i", when.strftime("%Y-%m-%d %H:%M:%S"), str(counter), "0", "10", "up", str(1000 + i * 300), f"{i:06d}")


def _run(spark, root, *batches):
    """The hourly rows after each batch of polls, every one followed by a stop and a restart."""
    found = []
    for rows in batches:
        _write(spark, f"{root}/polls", rows)
        run_hourly_stream(spark, [f"{root}/polls"], f"{root}/table", f"{root}/checkpoint")
        found.append(sorted((r.hour.hour, r.intervals, r.in_octets) for r in spark.read.schema(HOURLY).parquet(f"{root}/table").collect()))
    return found


def test_hours_end_once_and_late_polls_are_dropped(spark, tmp_path):
    base = datetime(2026, 3, 2)
    polls = [_poll(i, base + timedelta(minutes=5 * i), 100 * i) for i in range(48)]
    too_late = _poll(2000, base + timedelta(minutes=7), 9_999_999)
    # Polls reach 03:55 and the allowance is half an hour, so the turn of the polls up to 03:25 has come.
    first, second = _run(spark, tmp_path, polls + polls[:5], [too_late])
    assert first == [(0, 12, 1200), (1, 12, 1200), (2, 12, 1200)] == second
    rest = open_hours(spark.read.parquet(f"{tmp_path}/polls"), spark.read.parquet(f"{tmp_path}/table")).collect()
    assert [(r.hour.hour, r.intervals, r.in_octets) for r in rest] == [(3, 11, 1100)]


def test_an_outage_of_ten_hours_keeps_its_interval_and_restarts_lose_nothing(spark, tmp_path):
    base = datetime(2026, 3, 2)
    times = [base + timedelta(minutes=5 * i) for i in range(20)] + [base + timedelta(hours=12, minutes=5 * i) for i in range(20)]
    polls = [_poll(i, at, 100 * i) for i, at in enumerate(times)]
    swapped = [*polls[:10], polls[11]], [polls[10], *polls[12:20]], polls[20:]
    batches = _run(spark, tmp_path, *swapped)
    # 01:35 is followed by 12:00: that interval belongs to the hour in which it starts.
    assert batches == [[], [(0, 12, 1200)], [(0, 12, 1200), (1, 8, 800), (12, 12, 1200)]]


def test_ended_and_open_hours_are_the_batch_result(spark):
    folder = data_dir("sf0.001")
    rows = stream_hourly_throughput(spark, folder).collect()
    assert len({(r.device_id, r.interface_id, r.hour) for r in rows}) == len(rows)
    assert {r.provisional for r in rows} == {True, False}
    polls = [tables.read_raw(spark, folder, n).select(*POLL_COLUMNS) for n in tables.POLL_LANDINGS]
    nothing = spark.createDataFrame([], HOURLY)
    batch = {(r.device_id, r.interface_id, r.hour): r.intervals for r in open_hours(polls[0].unionByName(polls[1]), nothing).collect()}
    stream = {(r.device_id, r.interface_id, r.hour): r.intervals for r in rows}
    assert stream.keys() == batch.keys()
    assert sum(stream[k] != batch[k] for k in batch) <= len(batch) / 200


def test_landed_rows_name_their_landing_not_its_part_files(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(root, "landing")
    for i in range(2):
        _write(spark, landing, [_poll(i, datetime(2026, 3, 2), i)])
    target = AppendTable(spark, os.path.join(root, "table"))
    land_polls_stream(spark, [("polls", landing)], target, os.path.join(root, "checkpoints"))
    assert [r.source_file for r in target.read().collect()] == [qualify(spark, landing)] * 2


class _Kept:
    """A state value in memory that counts how often it is written."""

    def __init__(self):
        self.value, self.writes = None, 0

    def get(self):
        return self.value

    def update(self, value):
        self.value, self.writes = value, self.writes + 1


class _Handle:
    def __init__(self):
        self.values, self.timers = {}, []

    def getValueState(self, name, schema):
        return self.values.setdefault(name, _Kept())

    def registerTimer(self, at):
        self.timers.append(at)


def test_waiting_polls_are_kept_as_one_value_in_one_write():
    # Readings made up for the test; the last two lack an id or a counter and share a time.
    readings = [{"at": i * 300_000_000, "poll_id": str(i), "in_octets": 2**60 + i, "out_octets": 0, "sys_uptime_s": i} for i in range(300)]
    readings += [{"at": 1, "in_octets": 5}, {"at": 1, "poll_id": "x"}]
    handle, totals = _Handle(), HourlyTotals()
    totals.init(handle)
    list(totals.handleInputRows(("d", "i"), iter([pd.DataFrame({"reading": [json.dumps(r) for r in readings]})]), None))
    waiting = handle.values["waiting"]
    assert waiting.writes == 1 and handle.timers == [1]
    kept = json.loads(waiting.value[0])
    assert len(kept) == 302 and kept[1:3] == [[1, None, 5, None, None], [1, "x", None, None, None]] and kept[-1][2] == 2**60 + 299
