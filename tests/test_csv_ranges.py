"""CSV files read in byte ranges give the records of a reader that sees whole files."""

from __future__ import annotations

import csv
import hashlib
import io
import random
import re

import pytest
from conftest import data_dir
from octetflow.operators import clean
from octetflow.operators.intervals import counter_intervals
from octetflow.plans import csv_refresh
from octetflow.sources import tables
from octetflow.sources.store import TableStore


def made_up_file(rng, records):
    """Made up for the test: fields with quotes, commas, line breaks and stray quotes, and lines of either kind."""
    values = ["a", "", " b ", "1.0", 'mid"dle', '""', '"q"', '"x,y"', '"l1\nl2"', '"\n\n"', '"say ""hi""\r\nthere"', '"tail"end', "\\", "é" * 9, '"' + "long\n" * 8 + '"']
    ends = [rng.choice(["\n", "\r\n"]) for _ in range(records)]
    return "".join(",".join(rng.choice(values) for _ in range(rng.randint(1, 5))) + end + rng.choice(["", "", "\n"]) for end in ends)


@pytest.fixture
def small_ranges(spark):
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "211b")
    spark.conf.set("spark.sql.files.openCostInBytes", "1b")
    yield
    for key, value in old.items():
        spark.conf.set(key, value)


def _typed(value):
    """A whole number such as 12 or 12.0, or None."""
    return int(m[1]) if (m := re.fullmatch(r"([+-]?\d+)(\.0*)?", value or "")) else None


def test_delivered_files_give_intervals_worked_out_directly(spark, tmp_path):
    folder = data_dir("sf0.001")
    drops = sorted(tables.read_raw(spark, folder, "csv_drops").collect(), key=lambda r: r.drop_id)
    polls = {}
    for content in {r.file_name: r.content for r in drops}.values():
        for fields in list(csv.reader(io.StringIO(content, newline="")))[1:]:
            if fields:
                values = [v or None for v in fields] + [None] * (9 - len(fields))
                digest = hashlib.sha256("||".join("<null>" if v is None else v for v in values).encode()).hexdigest()
                polls[values[8]] = min(polls.get(values[8], (digest, values)), (digest, values))
    series = {}
    for _, v in polls.values():
        ts = v[2] if v[2] and re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", v[2]) else None
        series.setdefault((v[0], v[1]), []).append((ts or "", v[8] or "", _typed(v[3]), _typed(v[4]), _typed(v[7])))
    expected = []
    for (device, interface), readings in series.items():
        readings.sort()
        for (start, _, *before), (_, _, *after) in zip(readings, readings[1:]):
            if start:
                rebooted = None not in (before[2], after[2]) and after[2] < before[2]
                raw = [None if None in (b, a) or rebooted else a - b for b, a in zip(before[:2], after[:2])]
                expected.append((device, interface, start, *(d if d is None or d >= 0 else d + 2**32 for d in raw)))
    found = csv_refresh.refresh_from_csv(spark, folder, TableStore(spark, str(tmp_path)))
    rows = [(r.device_id, r.interface_id, f"{r.bucket_start:%Y-%m-%d %H:%M:%S}", r.in_octets_delta, r.out_octets_delta) for r in found.collect()]
    assert sorted(rows, key=repr) == sorted(expected, key=repr) and rows
