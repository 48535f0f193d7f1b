"""Counter rules on pairs of consecutive polls, and the typing rules on raw text."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from octetflow.functions.hashing import row_hash
from octetflow.functions.parsing import strict_integer, utc_timestamp, whole_number
from octetflow.operators.clean import clean_dimension, clean_polls, require_unique_keys
from octetflow.operators.intervals import counter_intervals
from octetflow.schemas import CLEAN_INTERFACES, CLEAN_POLLS
from octetflow.sources.store import CheckFailed

# (case, counter before, after, uptime before, after, delta, wrap_flag, reboot_flag)
PAIRS = [
    ("normal", 1000, 376000, 600, 900, 375000, False, False),
    ("idle", 5, 5, 600, 900, 0, False, False),
    ("wrap", 4294967000, 704, 600, 900, 1000, True, False),
    ("wrap at the limit", 4294967295, 0, 600, 900, 1, True, False),
    ("reboot, counter falls", 9000, 10, 900, 30, None, False, True),
    ("reboot, counter rises", 10, 9000, 900, 30, None, False, True),
    ("equal uptime", 9000, 10, 30, 30, 4294958306, True, False),
    ("no uptime, counter falls", 9000, 10, 600, None, 4294958306, None, None),
    ("no uptime, counter rises", 10, 9000, 600, None, 8990, False, None),
    ("no counter", 10, None, 600, 900, None, None, False),
    ("no counter, reboot", 10, None, 900, 30, None, False, True),
    ("reading out of range", 5000000000, 0, 600, 900, -705032704, True, False),
]


def _polls(spark, rows):
    return spark.createDataFrame(rows, CLEAN_POLLS)


@pytest.mark.parametrize("case", PAIRS, ids=[p[0] for p in PAIRS])
def test_one_pair_of_polls(spark, case):
    _name, c0, c1, u0, u1, delta, wrap, reboot = case
    t0, t1 = datetime(2026, 3, 2, 0, 0), datetime(2026, 3, 2, 0, 5)
    polls = _polls(
        spark,
        [
            ("dev", "if0", t0, c0, 0, 10, "up", u0, "p1"),
            ("dev", "if0", t1, c1, 0, 10, "up", u1, "p2"),
        ],
    )
    dim = spark.createDataFrame([("dev", "if0", "s", 10, "core")], CLEAN_INTERFACES)
    rows = counter_intervals(polls, dim).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.bucket_start == t0
    assert (r.in_octets_delta, r.wrap_flag, r.reboot_flag) == (delta, wrap, reboot)


def test_rates_utilisation_and_unmatched_interfaces(spark):
    t = [datetime(2026, 3, 2, 0, m) for m in (0, 5, 15)]
    polls = _polls(
        spark,
        [
            ("a", "x", t[0], 0, 0, 10, "up", 100, "1"),
            ("a", "x", t[1], 300_000_000, 150_000_000, 10, "up", 400, "2"),
            ("a", "x", t[2], 1_050_000_000, 150_000_000, 10, "up", 1000, "3"),
            # made-up interface that has no dimension row
            ("b", "y", t[0], 0, 0, 10, "up", 100, "4"),
            ("b", "y", t[1], 300_000_000, 0, 10, "up", 400, "5"),
        ],
    )
    dim = spark.createDataFrame([("a", "x", "s1", 10, "access")], CLEAN_INTERFACES)
    rows = {(r.device_id, r.bucket_start): r for r in counter_intervals(polls, dim).collect()}
    first = rows[("a", t[0])]
    assert first.in_mbps == pytest.approx(8.0)
    assert first.util_pct == pytest.approx(80.0)
    # 750,000,000 bytes over 600 seconds still divides by 300 seconds.
    assert rows[("a", t[1])].in_mbps == pytest.approx(20.0)
    unmatched = rows[("b", t[0])]
    assert unmatched.site is None and unmatched.rated_mbps is None and unmatched.util_pct is None
    assert unmatched.in_mbps == pytest.approx(8.0)


def test_zero_capacity_gives_null_utilisation(spark):
    t0, t1 = datetime(2026, 3, 2, 0, 0), datetime(2026, 3, 2, 0, 5)
    polls = _polls(spark, [("a", "x", t0, 0, 0, 0, "up", 1, "1"), ("a", "x", t1, 10, 0, 0, "up", 301, "2")])
    dim = spark.createDataFrame([("a", "x", "s", 0, "edge")], CLEAN_INTERFACES)
    (row,) = counter_intervals(polls, dim).collect()
    assert row.in_mbps is not None and row.util_pct is None


def test_null_timestamp_sorts_first_and_gives_no_interval(spark):
    t0, t1 = datetime(2026, 3, 2, 0, 0), datetime(2026, 3, 2, 0, 5)
    polls = _polls(
        spark,
        [
            ("a", "x", None, 50, 0, 10, "up", 10, "0"),
            ("a", "x", t0, 100, 0, 10, "up", 20, "1"),
            ("a", "x", t1, 200, 0, 10, "up", 320, "2"),
        ],
    )
    dim = spark.createDataFrame([], CLEAN_INTERFACES)
    rows = counter_intervals(polls, dim).collect()
    assert [(r.bucket_start, r.in_octets_delta) for r in rows] == [(t0, 100)]


def test_typing_rules(spark):
    df = spark.createDataFrame(
        [
            ("123", "2026-03-02 00:00:00"),
            ("+5", "2026-03-02T07:40:00-05:00"),
            ("123.0", "N/A"),
            ("noSuchInstance", "2026-02-30 00:00:00"),
            (" 12", "2026-03-02T14:15:00+09:00"),
            ("99999999999999999999", None),
            ("ERR timeout", "2026-03-02 00:00:00.5"),
        ],
        "v string, ts string",
    )
    out = df.select(
        strict_integer("v", "bigint").alias("b"),
        strict_integer("v", "int").alias("i"),
        whole_number("v", "bigint").alias("w"),
        utc_timestamp("ts").alias("t"),
    ).collect()
    assert [r.b for r in out] == [123, 5, None, None, None, None, None]
    assert [r.w for r in out] == [123, 5, 123, None, None, None, None]
    assert [r.t for r in out] == [
        datetime(2026, 3, 2, 0, 0),
        datetime(2026, 3, 2, 12, 40),
        None,
        None,
        datetime(2026, 3, 2, 5, 15),
        None,
        datetime(2026, 3, 2, 0, 0, 0, 500000),
    ]
    # The 32-bit form rejects what does not fit.
    big = spark.createDataFrame([("4294967295",)], "v string").select(strict_integer("v", "int").alias("i")).first()
    assert big.i is None


def test_plain_times_are_counted_in_utc_without_looking_up_a_zone(spark):
    texts = {"2026-03-08 02:30:00": 1772937000, "1969-12-31T23:59:59": -1, "2026-02-30 00:00:00": None, "2026-03-01 24:00:00": None, "2026-03-01 00:00:0 ": None}
    before = spark.conf.get("spark.sql.session.timeZone")
    # The first of these times does not exist in New York.
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        read = spark.createDataFrame([(t,) for t in texts], "t string").select("t", utc_timestamp("t").alias("at"))
        assert dict(map(tuple, read.select("t", F.unix_seconds("at")).collect())) == texts
        assert "timestamp_ntz" in read._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_whole_numbers_are_told_without_a_pattern(spark):
    texts = ["0", "-7", "+7", "", "+", "-", " 7", "7 ", "7\n", "\t7", "\x7f7", "7\x7f", "1.5", ".5", "5.", "1 2", "1e3", "--1", "٣", "7٣", "0x1", "7:", "/7", ",7", "1,000", None]
    df = spark.createDataFrame([(t,) for t in texts], "v string").select("v", strict_integer("v").alias("n"))
    assert [r.n for r in df.collect()] == [0, -7, 7] + [None] * (len(texts) - 3)
    assert "RLIKE" not in df._jdf.queryExecution().optimizedPlan().toString()


def test_row_hash_does_not_escape(spark):
    df = spark.createDataFrame([("a", None), ("a", "<null>"), ("a", "b")], "x string, y string")
    hashes = [r.h for r in df.select(row_hash(["x", "y"]).alias("h")).collect()]
    assert hashes[0] == hashes[1] != hashes[2]
    import hashlib

    assert hashes[2] == hashlib.sha256(b"a||b").hexdigest()


def test_dedupe_keeps_first_landing_then_lowest_hash(spark):
    cols = "device_id string, interface_id string, poll_ts string, in_octets string, out_octets string, " \
           "if_speed_mbps string, admin_status string, sys_uptime_s string, poll_id string, landing int"
    rows = [
        ("d", "i", "2026-03-02 00:00:00", "10", "1", "10", "up", "5", "p1", 1),
        ("d", "i", "2026-03-02 00:00:00", "20", "1", "10", "up", "5", "p1", 0),
        ("d", "i", "2026-03-02 00:00:00", "30", "1", "10", "up", "5", "p1", 0),
        ("d", "i", "2026-03-02 00:05:00", "40", "1", "10", "up", "5", None, 0),
        ("d", "i", "2026-03-02 00:10:00", "50", "1", "10", "up", "5", None, 1),
    ]
    df = spark.createDataFrame(rows, cols)
    from octetflow.schemas import POLL_COLUMNS

    ranked = df.withColumn("row_hash", row_hash(POLL_COLUMNS))
    out = {r.poll_id: r for r in clean_polls(ranked, ("landing", "row_hash")).collect()}
    assert len(out) == 2
    hashes = {r.in_octets: r.h for r in ranked.select("in_octets", F.col("row_hash").alias("h")).collect()}
    expected = min(("20", hashes["20"]), ("30", hashes["30"]), key=lambda p: p[1])[0]
    assert out["p1"].in_octets == int(expected)
    assert out[None].in_octets == 40


def test_dimension_trims_spaces_only_and_refuses_duplicates(spark):
    raw = spark.createDataFrame(
        [("DEV ", "if\t", "s", "1G", "core"), (" dev", "if", None, "100", "edge")],
        "device_id string, interface_id string, site string, rated_mbps string, role string",
    )
    dim = clean_dimension(raw).collect()
    assert [(r.device_id, r.interface_id, r.rated_mbps) for r in dim] == [("DEV", "if\t", None), ("dev", "if", 100)]
    require_unique_keys(clean_dimension(raw))
    dup = raw.unionByName(spark.createDataFrame([("dev  ", "if", "s", "10", "edge")], raw.schema))
    with pytest.raises(CheckFailed) as err:
        require_unique_keys(clean_dimension(dup))
    assert "dev" in str(err.value) and err.value.check_name == "interface_keys_unique"
