"""The hourly traffic history: each day's intervals are rolled in, and hours past their time dropped."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from octetflow.functions.counters import COUNTER_MODULUS, POLL_SECONDS
from octetflow.plans.inputs import INTERVAL_ROWS_SQL, POLL_CHAIN_SQL, POLL_DELTAS_SQL, Inputs, with_ctes
from octetflow.plans.reports import DAY_START
from octetflow.schemas import SERIES_KEYS
from octetflow.sources.store import TableStore

HISTORY = "traffic_history"
KEPT_DAYS = 14


def hourly_range(intervals: DataFrame) -> DataFrame:
    """Lowest and highest inbound rate, in whole kbit/s, per interface and UTC hour of the intervals' start.

    Deltas that one counter interval cannot hold are left out.
    """
    usable = intervals.where(F.col("in_octets_delta").between(0, COUNTER_MODULUS - 1))
    hours = F.floor(F.unix_micros("bucket_start") / F.lit(3_600_000_000)).cast("int")
    hour = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(hours=hours)
    kbps = F.expr(f"in_octets_delta * 8 div {POLL_SECONDS * 1000}")
    rates = usable.select(*SERIES_KEYS, hour.alias("hour"), kbps.alias("kbps"))
    return rates.groupBy(*SERIES_KEYS, "hour").agg(F.min("kbps").alias("min_in_kbps"), F.max("kbps").alias("max_in_kbps"))


def rolled(history: DataFrame, hours: DataFrame, first_hour: datetime) -> DataFrame:
    """Both merged to one row per interface and hour, from ``first_hour`` on. Merging the same hours again changes nothing."""
    columns = [*SERIES_KEYS, "hour", "min_in_kbps", "max_in_kbps"]
    both = history.select(*columns).unionByName(hours.select(*columns))
    recent = both.where(F.col("hour") >= F.lit(first_hour.isoformat(" ")).cast("timestamp_ntz"))
    return recent.groupBy(*SERIES_KEYS, "hour").agg(F.min("min_in_kbps").alias("min_in_kbps"), F.max("max_in_kbps").alias("max_in_kbps"))


def roll_traffic_history(spark: SparkSession, data_dir: str, day: str = DAY_START, store: TableStore | None = None) -> DataFrame:
    """Roll ``day``'s intervals into the hourly traffic history, which then covers the two weeks up to the day's end."""
    store = store or TableStore.for_inputs(spark, data_dir)
    inputs = Inputs(spark, data_dir)
    first_hour = datetime.fromisoformat(day) + timedelta(days=1 - KEPT_DAYS)
    return store.publish_and_read(HISTORY, rolled(inputs.raw(HISTORY), hourly_range(inputs.traffic_once), first_hour))


ROLL_TRAFFIC_HISTORY_SQL = with_ctes((*POLL_CHAIN_SQL, POLL_DELTAS_SQL, INTERVAL_ROWS_SQL), """
SELECT device_id, interface_id, hour, min(low) AS min_in_kbps, max(high) AS max_in_kbps
FROM (
  SELECT device_id, interface_id, hour, min_in_kbps AS low, max_in_kbps AS high FROM traffic_history
  UNION ALL
  SELECT device_id, interface_id, date_trunc('hour', bucket_start), in_octets_delta * 8 // 300000, in_octets_delta * 8 // 300000
  FROM interval_rows WHERE in_octets_delta BETWEEN 0 AND 4294967295
)
WHERE hour >= TIMESTAMP '2026-02-17 00:00:00'
GROUP BY device_id, interface_id, hour""")
