"""Expectations, batch concatenation and rebasing a series at a marked row."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from octetflow.operators.checks import append_batches, expectations, require
from octetflow.operators.series import rebase_at, running_total
from octetflow.sources.store import CheckFailed


def test_expectations_in_one_pass(spark):
    df = spark.createDataFrame([(1, True), (2, None), (3, False)], "v int, f boolean")
    checks = {
        "rows": (F.count(F.lit(1)), 3),
        "flags": (F.count(F.when(F.col("f"), 1)), 1),
        "largest": (F.max("v"), 4),
    }
    got = {r.check_name: (r.actual, r.expected, r.passed) for r in expectations(df, checks).collect()}
    assert got == {"rows": (3.0, 3.0, True), "flags": (1.0, 1.0, True), "largest": (3.0, 4.0, False)}
    with pytest.raises(CheckFailed) as err:
        require(df, checks)
    assert err.value.check_name == "largest"


def test_append_batches_keeps_repeats(spark):
    a = spark.createDataFrame([(1, "x")], "n int, s string")
    b = spark.createDataFrame([("x", 1), ("y", 2)], "s string, n int")
    assert sorted(tuple(r) for r in append_batches(a, b, a).collect()) == [(1, "x"), (1, "x"), (1, "x"), (2, "y")]


def test_rebase_at_marked_row(spark):
    rows = [("a", i, v, i == 3) for i, v in enumerate([10, 20, 30, 40, 50])] + [("b", i, v, False) for i, v in enumerate([1, 2])]
    df = spark.createDataFrame(rows, "k string, n int, v bigint, m boolean")
    out = rebase_at(df, ["k"], ["n"], {"r": "v"}, F.col("m"), offset=5)
    got = {(r.k, r.n): r.r for r in out.collect()}
    assert [got[("a", i)] for i in range(5)] == [10, 20, 30, 5, 15]
    assert [got[("b", i)] for i in range(2)] == [1, 2]


def test_running_total_skips_and_folds(spark):
    rows = [("a", i, v) for i, v in enumerate([3, 4, 5, 6])]
    df = spark.createDataFrame(rows, "k string, n int, v bigint")
    out = running_total(df, ["k"], ["n"], "v", "t", skip=F.col("n") == 1, modulus=10)
    assert [r.t for r in out.orderBy("n").collect()] == [3, 3, 8, 4]
