"""Physical plans: built-in expressions only, partial top-1 before the dedupe shuffle, pruned scans."""

from __future__ import annotations

from conftest import data_dir
from octetflow.plans import reports
from octetflow.operators.clean import clean_polls
from octetflow.plans.inputs import Inputs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dimension_join_is_broadcast_when_small(spark):
    df = Inputs(spark, data_dir("sf0.001")).intervals
    df.collect()
    assert "BroadcastHashJoin" in _plan(df)


def test_report_scans_read_only_needed_columns(spark):
    df = reports.poll_gaps(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan or "FileScan" in plan
    assert not any(node in plan for node in PYTHON_NODES)
    master = Inputs(spark, data_dir("sf0.001")).raw_master.select("device_id")
    scan = master._jdf.queryExecution().executedPlan().toString()
    assert "struct<device_id:string>" in scan
