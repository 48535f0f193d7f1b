"""CSV files landed and loaded from literal texts, named tables, and totals since a restart."""

from __future__ import annotations

import pytest

from conftest import data_dir
from octetflow.operators import reports
from octetflow.operators.clean import type_polls
from octetflow.plans import csv_drops, named_tables
from octetflow.schemas import POLL_COLUMNS
from octetflow.sources.store import AppendTable, CheckFailed, TableStore

HEADER = ",".join(POLL_COLUMNS)


def test_values_land_exactly_as_written(spark, tmp_path):
    # Made up for the test: padding, quotes, line breaks, a short record and no final line end.
    text = (
        HEADER + "\r\n"
        ' A ,"Gi1,""x""",\\N,1,"",100,"up\r\nor\ndown",5,007\r\n'
        "\r\n"
        'B,mid"dle,,,,,,,\r\n'
        "C,short"
    )
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "polls 1.csv").write_bytes(text.encode())
    (tmp_path / "in" / "empty.csv").write_bytes(b"")
    landed = csv_drops.land_csv_folder(spark, str(tmp_path / "in"), TableStore(spark, str(tmp_path / "out")))
    rows = {r.device_id: r for r in landed.collect()}
    assert tuple(rows[" A "])[:9] == (" A ", 'Gi1,"x"', "\\N", "1", None, "100", "up\r\nor\ndown", "5", "007")
    assert tuple(rows["B"])[:9] == ("B", 'mid"dle') + (None,) * 7
    assert tuple(rows["C"])[:9] == ("C", "short") + (None,) * 7
    assert len(rows) == 3 and rows["C"].source_file.startswith("polls")


def line(octets="1", ts="2026-03-02 00:00:00"):
    return f"D,p,{ts},{octets},NULL,100.0,up,,9\n"


def test_each_name_loads_once_with_its_first_good_delivery(spark, tmp_path):
    good, head = line(), HEADER + "\n"
    drops = [
        (1, "a", head + good + line("12.5")),
        (2, "a", head + good + good),
        (3, "a", head + good),
        (4, "b", head),
        (5, "b", head + good),
        (6, "c", head + "too,few\n"),
        (7, "d", head + line(ts="2026-03-02T00:00:00")),
    ]
    frame = spark.createDataFrame(drops, "drop_id long, file_name string, content string")
    target, rejected = AppendTable(spark, f"{tmp_path}/polls"), AppendTable(spark, f"{tmp_path}/rejected")
    first = csv_drops.load_new_drops(frame, target, rejected)
    assert (first.files, first.rows) == (2, 2)
    assert {r.drop_id: r.reason for r in rejected.read().collect()} == {
        1: "in_octets: 12.5", 6: "2 fields", 7: "poll_ts: 2026-03-02T00:00:00",
    }
    again = csv_drops.load_new_drops(frame, target, rejected)
    assert (again.files, again.rows) == (0, 0) and rejected.read().count() == 3
    mended = spark.createDataFrame([(8, "c", head + good)], frame.schema)
    assert csv_drops.load_new_drops(frame.unionByName(mended), target, rejected).files == 1


def test_delivered_files_land_and_load(spark):
    for job in (csv_drops.land_csv_files, csv_drops.load_csv_folder_once):
        assert job(spark, data_dir("sf0.001")).where("device_id IS NOT NULL").count() > 0


def test_names_switch_together_and_survive_a_failed_run(spark, monkeypatch):
    spark.sql("CREATE DATABASE IF NOT EXISTS traffic_test")
    counts = {r.table_name: r.rows for r in named_tables.publish_named_tables(spark, data_dir("sf0.001"), "traffic_test").collect()}
    assert set(counts) == set(named_tables.SQL_NAMES.values())
    assert counts["bronze_polls"] > counts["silver_poll"] > counts["gold_iface_interval"] > 0
    with pytest.raises(CheckFailed):  # the master's keys repeat there
        named_tables.publish_named_tables(spark, data_dir("odd"), "traffic_test")
    for name, rows in counts.items():
        assert spark.sql(f"SELECT * FROM traffic_test.{name}").count() == rows
    again = named_tables.publish_named_tables(spark, data_dir("sf0.001"), "traffic_test")
    assert {r.table_name: r.rows for r in again.collect()} == counts


def test_totals_start_again_at_the_last_restart(spark):
    readings = [("A", 0, 10, 100), ("A", 5, 30, 400), ("A", 10, 3, 9), ("A", 15, 8, 309), ("A", 20, 1, 5), ("A", 25, 4, 305), ("B", 0, 1, 1), ("B", 5, 6, 301)]
    polls = [(d, "p", f"2026-03-02 08:{m:02d}:00", str(o), str(2 * o), "1", "up", str(up), f"{d}{m:02d}") for d, m, o, up in readings]
    typed = type_polls(spark.createDataFrame(polls, ", ".join(f"{c} string" for c in POLL_COLUMNS)))
    rows = reports.totals_since_restart(reports.counter_totals(typed)).orderBy("device_id", "poll_ts").collect()
    assert [(r.since_in, r.since_out, r.restarted) for r in rows] == [
        (0, 0, False), (20, 40, False), (20, 40, False), (25, 50, False), (0, 0, True), (3, 6, True), (0, 0, False), (5, 10, False),
    ]
