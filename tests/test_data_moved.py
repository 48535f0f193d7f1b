"""What jobs shuffle: short series are ordered in one pass, and long values stay behind where they are not needed."""

import re

from pyspark.sql import functions as F

from octetflow.functions.hashing import row_hash
from octetflow.operators import series
from octetflow.operators.clean import dedupe_first
from octetflow.operators.intervals import counter_intervals, interval_rows
from octetflow.operators.reports import counter_health, counter_totals, time_above_threshold, traffic_since_reboot, wraps_per_series
from octetflow.plans.history import hourly_range
from octetflow.plans.inputs import Inputs
from octetflow.plans.reports import throughput_report
from octetflow.plans.reports import traffic_since_reboot as traffic_since_reboot_job
from octetflow.plans.series_tables import series_tables
from octetflow.schemas import MASTER_COLUMNS, POLL_COLUMNS
from octetflow.sources import fs, tables
from octetflow.sources.store import TableStore, shared_root, written_once
from octetflow.streaming.intervals import IntervalState, current_rows

TEXT = ", ".join(f"{c} string" for c in POLL_COLUMNS)


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def readings(spark):
    """Polls made up for the test: two interfaces over three days, one reboot, a counter wrap and a missing counter."""
    rows = [
        ("d", i, day * 86400 + s, None if s == 600 and day == 1 else (day * 3 + s // 300) * 1_500_000_000 % 2**32, s, 100, "up", 5 if day == 2 else day * 86400 + s, f"{i}{day}{s}")
        for i in ("a", "b") for day in range(3) for s in (0, 300, 600)
    ]
    df = spark.createDataFrame(rows, "device_id string, interface_id string, s long, in_octets long, out_octets long, if_speed_mbps int, admin_status string, sys_uptime_s long, poll_id string")
    return df.withColumn("poll_ts", F.timestamp_seconds("s")).select(*POLL_COLUMNS)


def save_made_up_tables(spark, folder):
    """Three polls of one interface, made up for the test, as the raw tables of a data folder."""
    polls = [("d", "i", f"2026-03-02 0{n}:00:00", str(n), "0", "1", "up", str(n), str(n)) for n in range(3)]
    raw = spark.createDataFrame(polls, TEXT)
    raw.write.parquet(f"{folder}/if_polls.parquet")
    raw.limit(0).write.parquet(f"{folder}/if_polls_late.parquet")
    master = spark.createDataFrame([("d", "i", "s", "100", "r")], ", ".join(f"{c} string" for c in MASTER_COLUMNS))
    master.write.parquet(f"{folder}/if_master.parquet")


def test_short_series_are_not_sliced_and_give_the_same_totals(spark):
    polls = readings(spark)
    assert series.slices_for(polls) == 0
    assert series.slices_for(polls, short=8) == series.SLICE_SECONDS
    whole, sliced = counter_totals(polls, slice_seconds=0), counter_totals(polls)
    order = ["device_id", "interface_id", "poll_ts", "poll_id"]
    columns = [*order, "total_in", "total_out", "reboot_flag", "wrap_flag"]
    assert whole.select(columns).orderBy(order).collect() == sliced.select(columns).orderBy(order).collect()
    assert "Join" not in plan(whole)


def test_runs_of_short_series_equal_sliced_runs(spark):
    polls = readings(spark)
    flat = F.col("out_octets") < 600
    found = [series.runs(polls, flat, ts="poll_ts", tiebreak="poll_id", slice_seconds=s) for s in (0, 86400)]
    whole, sliced = (sorted(map(tuple, df.select("poll_id", "run_no").collect())) for df in found)
    assert whole == sliced and len(whole) == 12


def test_first_rows_are_chosen_without_moving_the_row_hash(spark):
    raw = spark.createDataFrame([("d", "i", None, str(n), "0", "1", "up", "1", "same") for n in range(50)], TEXT)
    hashed = raw.withColumn("row_hash", row_hash(POLL_COLUMNS))
    first = dedupe_first(hashed, "poll_id", ("row_hash",))
    assert first.first()["row_hash"] == hashed.agg(F.min("row_hash")).first()[0]
    window = plan(first.select(*POLL_COLUMNS)).split("Window ")[1].splitlines()[0]
    assert "row_hash" not in window and "_hash_order" in window


def test_sorted_totals_order_their_series_once(spark):
    polls = readings(spark)
    interfaces = spark.createDataFrame([("d", "a", "s", 100, "r"), ("d", "b", "s", 100, "r")], "device_id string, interface_id string, site string, rated_mbps int, role string")
    intervals = counter_intervals(polls, interfaces, slice_seconds=0)
    for report in (counter_health(polls, interfaces, slice_seconds=0), time_above_threshold(intervals), wraps_per_series(intervals)):
        assert re.match(r"Sort .*\n\+- RebalancePartitions", plan(report))


def test_the_report_of_all_intervals_moves_polls_once(spark, tmp_path):
    save_made_up_tables(spark, tmp_path)
    report = throughput_report(spark, str(tmp_path))
    physical = report._jdf.queryExecution().sparkPlan().toString()
    prepared = report._jdf.queryExecution().executedPlan().toString()
    assert "Window" in physical and prepared.count("Exchange rangepartitioning") == 1 and "Exchange hashpartitioning" not in prepared
    rows = report.collect()
    assert len(rows) == 2 and rows == sorted(rows, key=lambda r: r[:3])


def test_raw_tables_are_read_in_parts_that_fit_a_task(spark, tmp_path):
    save_made_up_tables(spark, tmp_path)
    before = spark.conf.get(tables.SPLIT_SETTING, None)
    try:
        spark.conf.unset(tables.SPLIT_SETTING)
        tables.read_raw(spark, str(tmp_path), tables.POLLS)
        assert spark.conf.get(tables.SPLIT_SETTING) == tables.SPLIT_SIZE
        spark.conf.set(tables.SPLIT_SETTING, "64m")
        tables.read_raw(spark, str(tmp_path), tables.POLLS)
        assert spark.conf.get(tables.SPLIT_SETTING) == "64m"
    finally:
        spark.conf.set(tables.SPLIT_SETTING, before) if before else spark.conf.unset(tables.SPLIT_SETTING)


def test_tables_are_stored_compressed(spark):
    files = written_once(readings(spark), "compressed").inputFiles()
    assert files and all(name.endswith(".zstd.parquet") for name in files)


def test_traffic_since_the_last_reboot_of_whole_series_needs_no_join(spark):
    intervals = interval_rows(readings(spark), slice_seconds=0)
    whole, joined = traffic_since_reboot(intervals, slice_seconds=0), traffic_since_reboot(intervals)
    assert "Join" not in plan(whole) and "Join" in plan(joined)
    assert sorted(whole.collect()) == sorted(joined.collect()) and whole.first().intervals_since == 2


def test_jobs_that_read_short_series_once_store_no_polls_on_the_way(spark, tmp_path):
    save_made_up_tables(spark, tmp_path)
    root = shared_root(spark)
    before = fs.list_dir(spark, root)
    assert [r.intervals_since for r in traffic_since_reboot_job(spark, str(tmp_path)).collect()] == [2]
    assert hourly_range(Inputs(spark, str(tmp_path)).traffic_once).count() == 2
    assert not [e for e in fs.list_dir(spark, root) if e not in before]


def stored_on_the_way(spark, job):
    """The rows of a job, and the names of what it stored in the shared folder."""
    root = shared_root(spark)
    before = {e.path for e in fs.list_dir(spark, root)}
    rows = job().collect()
    return rows, [e.path.rstrip("/").rsplit("/", 1)[-1] for e in fs.list_dir(spark, root) if e.path not in before]


def test_current_intervals_are_not_moved_to_find_the_few_replaced_ones(spark, tmp_path):
    rows = [("d", str(i), 1, marker, "0", i) for i in range(20000) for marker in (True, False)]
    rows += [("d", "7", 1, True, "1", None), ("d", "7", 1, False, "1", -7), ("d", "8", 1, True, "1", None)]
    columns = "device_id string, interface_id string, _slice long, _marker boolean, _batch string, n int"
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/log")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10000")
    try:
        current = current_rows(spark.read.parquet(f"{tmp_path}/log"))
        assert "SortMergeJoin" not in current._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.n for r in current.collect()) == [-7, *range(7), *range(9, 20000)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_slices_not_polls_are_joined_to_find_where_to_recompute(spark, tmp_path):
    polls = spark.createDataFrame([("d", "i", s) for s in (1, 1, 1, 3, 3)], "device_id string, interface_id string, _slice long")
    earliest = spark.createDataFrame([("d", "i", 3)], "device_id string, interface_id string, _first_new long")
    start = IntervalState(spark, str(tmp_path), None).recompute_from(polls, earliest, 3)
    assert [tuple(r) for r in start.collect()] == [("d", "i", 1)]
    assert plan(start).rindex("Aggregate") > plan(start).rindex("Join")


def test_polls_laid_out_by_series_are_written_once(spark, tmp_path):
    save_made_up_tables(spark, tmp_path)
    store = TableStore(spark, f"{tmp_path}/store")
    rows, stored = stored_on_the_way(spark, lambda: series_tables(spark, str(tmp_path), store)[0])
    assert len(rows) == 3 and not stored
