"""Publishing, load-once staging, CSV round trips and streams: restarts and reruns change nothing."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, rows_of_spark
from octetflow.sources.staged import load_new_files, load_new_staged, loaded_polls
from octetflow.sources.store import AppendTable, CheckFailed, TableStore
from octetflow.streaming.intervals import stream_intervals
from octetflow.streaming.landing import stream_land_polls


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_failed_check_keeps_previous_version(spark):
    store = TableStore(spark, _scratch())
    first = spark.range(3)
    store.publish("t", first)
    v1 = store.current_path("t")

    def refuse(metrics, _written):
        raise CheckFailed("always", "refused")

    with pytest.raises(CheckFailed):
        store.publish("t", spark.range(10), metrics={"rows": F.count(F.lit(1))}, check=refuse)
    assert store.current_path("t") == v1
    assert store.read("t").count() == 3


def test_replayed_run_key_adds_nothing(spark):
    table = AppendTable(spark, _scratch())
    table.append(spark.range(5), run_key="000-a")
    table.append(spark.range(5), run_key="000-a")
    table.append(spark.range(2), run_key="001-b")
    assert table.read().count() == 7
    assert table.read(before="001-b").count() == 5


def _stage(spark, rows):
    cols = "stage_file string, device_id string, interface_id string, poll_ts string, in_octets string, " \
           "out_octets string, if_speed_mbps string, admin_status string, sys_uptime_s string, poll_id string"
    return spark.createDataFrame(rows, cols)


def test_load_once_types_by_rule_and_skips_loaded_files(spark):
    # Made-up staged rows in the exporter's float-like form.
    rows = [
        ("f1.csv", "d", "i", "2026-03-01 00:00:00", "123.0", "7", "100", "NULL", "", "1"),
        ("f1.csv", "d", "i", "2026-03-01 00:00:00", "123.0", "7", "100", "NULL", "", "1"),
        ("f2.csv", "d", "i", "2026-03-01 00:05:00", "456", "8", "100", "up", "30.0", "2"),
    ]
    target = AppendTable(spark, _scratch())
    first = load_new_staged(_stage(spark, rows), target)
    assert (first.files, first.rows) == (2, 2)
    again = load_new_staged(_stage(spark, rows), target)
    assert (again.files, again.rows) == (0, 0)
    more = load_new_staged(_stage(spark, rows + [("f3.csv", "d", "i", "2026-03-01 00:10:00", "9", "9", "10", "up", "1", "3")]), target)
    assert (more.files, more.rows) == (1, 1)
    got = {r.poll_id: r for r in loaded_polls(target).collect()}
    assert got["1"].in_octets == 123 and got["1"].admin_status is None and got["1"].sys_uptime_s is None
    assert got["2"].sys_uptime_s == 30 and got["2"].poll_ts == datetime(2026, 3, 1, 0, 5)


def test_load_once_fails_whole_run_on_bad_value(spark):
    rows = [
        ("f1.csv", "d", "i", "2026-03-01 00:00:00", "123.5", "7", "100", "up", "1", "1"),
        ("f2.csv", "d", "i", "2026-03-01 00:05:00", "456", "8", "100", "up", "2", "2"),
    ]
    target = AppendTable(spark, _scratch())
    with pytest.raises(CheckFailed):
        load_new_staged(_stage(spark, rows), target)
    assert target.read() is None


STAGE_HEADER = "device_id,interface_id,poll_ts,in_octets,out_octets,if_speed_mbps,admin_status,sys_uptime_s,poll_id\n"


def test_load_new_files_takes_each_csv_file_once(spark, tmp_path):
    folder = tmp_path / "stage"
    folder.mkdir()

    def load():
        return load_new_files(spark, str(folder), f"{tmp_path}/table", f"{tmp_path}/checkpoint")

    # Made-up staged files as an exporter writes them.
    (folder / "polls_a.csv").write_text(STAGE_HEADER + 'd,"i,1",2026-03-01 00:00:00,1.0,2,10,up,5.0,1\nd,"i\n1",2026-03-01 00:05:00,3,4,10,NULL,,2\n')
    assert load() == 2
    (folder / "polls_b.csv").write_text(STAGE_HEADER + "d,x,2026-03-01 00:10:00,5,6,10,up,7,3\n")
    assert (load(), load()) == (1, 0)
    rows = {r.poll_id: r for r in spark.read.parquet(f"{tmp_path}/table").collect()}
    assert rows["1"].interface_id == "i,1" and rows["1"].in_octets == 1 and rows["1"].sys_uptime_s == 5
    assert rows["2"].interface_id == "i\n1" and rows["2"].admin_status is None and rows["2"].sys_uptime_s is None
    assert rows["3"].stage_file.endswith("polls_b.csv")


@pytest.mark.parametrize("line", ["d,x,2026-03-01 00:10:00,5.5,6,10,up,7,3", "d,x,2026-03-01 00:10:00,5,6,10,up,7,3,more", "d,x"])
def test_a_bad_file_fails_the_load_and_is_tried_again_once_mended(spark, tmp_path, line):
    folder = tmp_path / "stage"
    folder.mkdir()
    arguments = spark, str(folder), f"{tmp_path}/table", f"{tmp_path}/checkpoint"
    good = "d,y,2026-03-01 00:10:00,5,6,10,up,7,4\n"
    (folder / "polls_a.csv").write_text(STAGE_HEADER + good)
    (folder / "polls_b.csv").write_text(STAGE_HEADER + good + line + "\n")
    with pytest.raises(Exception, match="cannot convert 5.5|a record has"):
        load_new_files(*arguments)
    (folder / "polls_b.csv").write_text(STAGE_HEADER + good)
    assert load_new_files(*arguments) == 2
    assert spark.read.parquet(f"{tmp_path}/table").count() == 2


def test_counters_rebuilt_from_increments_give_them_back(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from octetflow.operators.intervals import counter_intervals
    from octetflow.operators.series import running_total
    from octetflow.schemas import CLEAN_INTERFACES

    @settings(max_examples=5, deadline=None)
    @given(st.lists(st.integers(min_value=0, max_value=2**32 - 1), min_size=2, max_size=40))
    def check(increments):
        base = datetime(2026, 3, 2)
        rows = [("d", "i", i, inc) for i, inc in enumerate(increments)]
        df = spark.createDataFrame(rows, "device_id string, interface_id string, n int, inc bigint")
        counters = running_total(df, ["device_id", "interface_id"], ["n"], "inc", "in_octets", modulus=2**32)
        polls = counters.select(
            "device_id", "interface_id",
            (F.lit(base) + F.make_dt_interval(mins=F.col("n") * 5)).alias("poll_ts"),
            "in_octets", F.lit(0).cast("bigint").alias("out_octets"), F.lit(10).alias("if_speed_mbps"),
            F.lit("up").alias("admin_status"), (F.col("n") * 300 + 1).cast("bigint").alias("sys_uptime_s"),
            F.format_string("p%05d", "n").alias("poll_id"),
        )
        dim = spark.createDataFrame([], CLEAN_INTERFACES)
        got = [r.in_octets_delta for r in counter_intervals(polls, dim).orderBy("bucket_start").collect()]
        assert got == increments[1:]

    check()


def test_stream_handles_late_splits_and_long_silences(spark):
    from datetime import timedelta

    from octetflow.operators.clean import type_polls
    from octetflow.operators.intervals import counter_intervals
    from octetflow.schemas import CLEAN_INTERFACES, INTERVAL_COLUMNS, RAW_POLLS
    from octetflow.streaming.intervals import IntervalState, current_by_slice, run_interval_stream

    base = datetime(2026, 3, 2)

    def poll(i, when, counter, uptime):
        # Made-up polls of two interfaces.
        return ("d", f"if{i % 2}", when.strftime("%Y-%m-%d %H:%M:%S"), str(counter), "0", "10", "up", str(uptime), f"{i:05d}")

    first = [poll(i, base + timedelta(minutes=10 * (i // 2)), 1000 * i, 100 + 600 * i) for i in range(20)]
    # Second landing: a poll between two earlier ones, one ten days later, and a repeat.
    second = [
        poll(100, base + timedelta(minutes=25), 5000, 1600),
        poll(102, base + timedelta(days=10), 90000, 900000),
        first[3],
    ]
    root = _scratch()
    for name, rows in (("a", first), ("b", second)):
        spark.createDataFrame(rows, RAW_POLLS).coalesce(1).write.parquet(os.path.join(root, name))
    dim = spark.createDataFrame([("d", "if0", "s", 10, "core")], CLEAN_INTERFACES)
    state = IntervalState(spark, os.path.join(root, "state"), dim)
    landings = [("a", os.path.join(root, "a")), ("b", os.path.join(root, "b"))]
    run_interval_stream(spark, landings[:1], state, os.path.join(root, "checkpoints"))
    run_interval_stream(spark, landings, state, os.path.join(root, "checkpoints"))
    got = current_by_slice(state.intervals, list(INTERVAL_COLUMNS))

    everything = spark.createDataFrame(first + second[:2], RAW_POLLS)
    expected = counter_intervals(type_polls(everything), dim)
    assert_same_rows(rows_of_spark(got), rows_of_spark(expected))


def test_compaction_stands_in_for_the_runs_it_covers(spark):
    table = AppendTable(spark, _scratch())
    table.append(spark.range(0, 5), run_key="000")
    table.append(spark.range(5, 8), run_key="001")
    table.compact()
    table.append(spark.range(8, 10), run_key="002")
    table.append(spark.range(5, 8), run_key="001")
    assert sorted(r.id for r in table.read().collect()) == list(range(10))
    assert len(table.committed_runs()) == 2
    assert sorted(r.id for r in table.read(before="001").collect()) == list(range(5))
    assert sorted(r.id for r in table.read(upto="001").collect()) == list(range(8))
