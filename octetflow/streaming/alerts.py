"""Utilisation alerts raised as polls stream in, withdrawn when late polls disprove them.

The alert table is maintained by the interval stream (see
:mod:`octetflow.streaming.intervals`): each batch rewrites the alerts of every series
it touched, so an alert on an interval that a late poll split is replaced by the
alerts, if any, of the two new intervals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from octetflow.plans.inputs import INTERVAL_CHAIN_SQL, with_ctes
from octetflow.streaming.intervals import ALERT_COLUMNS, current_by_slice, interval_stream_run


def threshold_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for every interval above 80% utilisation, as the stream leaves them."""
    state = interval_stream_run(spark, data_dir)
    return current_by_slice(state.alerts, ALERT_COLUMNS)


THRESHOLD_ALERTS_SQL = with_ctes(INTERVAL_CHAIN_SQL, """
SELECT device_id, interface_id, site, rated_mbps, bucket_start, util_pct FROM intervals WHERE util_pct > 80""")
