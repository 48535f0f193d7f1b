"""Hourly traffic per interface from the poll stream, with an event-time lateness allowance.

Spark keeps a small state for each interface: the last poll whose turn has come, the hour that is being
summed, and the polls that still wait for the watermark, since an earlier one may yet arrive. When the watermark passes
a waiting poll, it closes the interval from the poll before it, however long ago that was. A poll in a later hour
ends the hour, which is then reported once. A poll that arrives after its turn is dropped as too late.
Hours that no later poll has ended yet can be read as provisional rows from the landed polls.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from octetflow.functions.counters import COUNTER_MODULUS, POLL_SECONDS
from octetflow.functions.parsing import utc_hour
from octetflow.operators.clean import type_polls
from octetflow.operators.intervals import interval_rows
from octetflow.schemas import POLL_COLUMNS, SERIES_KEYS
from octetflow.sources import tables
from octetflow.sources.store import TableStore, new_run_id
from octetflow.streaming.sources import poll_stream

KEYS = list(SERIES_KEYS)
HOUR = 3_600_000_000
READING = ("at", "poll_id", "in_octets", "out_octets", "sys_uptime_s")
# Readings travel and are kept as text: taking one value instead of one for each column or reading is most of the speed.
READINGS = "readings string"
TOTALS = "intervals long, in_octets long, out_octets long, max_in_mbps double"
HOURLY = f"device_id string, interface_id string, hour timestamp, {TOTALS}"
HOURLY_COLUMNS = ["device_id", "interface_id", "hour", "intervals", "in_octets", "out_octets", "max_in_mbps"]
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def octets_between(before: int | None, after: int | None, rebooted: bool) -> int | None:
    """Bytes between two readings of a counter, which may have wrapped once; unknown after a reboot."""
    if rebooted or before is None or after is None:
        return None
    return after - before + (COUNTER_MODULUS if after < before else 0)


def _sum(total: int | None, more: int | None) -> int | None:
    return total if more is None else (total or 0) + more


def _from_text(readings: Iterable[str]) -> list[tuple]:
    return [tuple(reading.get(c) for c in READING) for reading in json.loads(f"[{','.join(readings)}]")]


def _in_order(readings: Iterable[tuple]) -> list[tuple]:
    """Readings by time, then by id and values, NULL first."""
    readings = list(readings)
    try:
        return sorted(readings)
    except TypeError:  # a NULL had to be compared
        return sorted(readings, key=lambda reading: tuple((value is not None, value) for value in reading))


class HourlyTotals(StatefulProcessor):
    """Sums one interface's intervals by the hour in which they start."""

    def init(self, handle) -> None:
        self.handle = handle
        self.waiting = handle.getValueState("waiting", READINGS)
        self.last = handle.getValueState("last", READINGS)
        self.hour = handle.getValueState("hour", f"hour long, {TOTALS}")

    def _last(self) -> tuple | None:
        kept = self.last.get()
        return tuple(json.loads(kept[0])) if kept else None

    def _waiting(self) -> list[tuple]:
        kept = self.waiting.get()
        return [tuple(reading) for reading in json.loads(kept[0])] if kept else []

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        last, before = self._last(), self._waiting()
        # A repeated poll keeps its first reading, the earliest one of a batch. One without an id is known by its reading.
        polls = {reading[1] or reading: reading for reading in before}
        for reading in _in_order(reading for part in rows for reading in _from_text(part["reading"])):
            if last is None or reading[0] > last[0]:
                polls.setdefault(reading[1] or reading, reading)
        if len(polls) > len(before):
            self._wait(list(polls.values()))
        return iter(())

    def _wait(self, polls: list[tuple]) -> None:
        self.waiting.update((json.dumps(polls),))
        self.handle.registerTimer(min(reading[0] for reading in polls) // 1000 + 1)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        passed = timerValues.getCurrentWatermarkInMs() * 1000
        waiting = _in_order(self._waiting())
        ready = [reading for reading in waiting if reading[0] <= passed]
        if not ready:
            return
        last, hour, ended = self._last(), self.hour.get(), []
        for reading in ready:
            if last is not None:
                rebooted = None not in (last[4], reading[4]) and reading[4] < last[4]
                received, sent = (octets_between(last[k], reading[k], rebooted) for k in (2, 3))
                rate = None if received is None else received * 8 / POLL_SECONDS / 1e6
                count, total_in, total_out, peak = hour[1:] if hour else (0, None, None, None)
                peak = rate if peak is None else peak if rate is None else max(peak, rate)
                hour = (last[0] // HOUR * HOUR, count + 1, _sum(total_in, received), _sum(total_out, sent), peak)
                if reading[0] // HOUR * HOUR > hour[0]:
                    ended.append((*key, *hour))
                    hour = None
            last = reading
        self.last.update((json.dumps(last),))
        if hour:
            self.hour.update(hour)
        else:
            self.hour.clear()
        if len(ready) < len(waiting):
            self._wait(waiting[len(ready) :])
        else:
            self.waiting.clear()
        if ended:
            # As objects, whole numbers stay exact beside missing ones.
            hours = pd.DataFrame(ended, columns=HOURLY_COLUMNS, dtype=object)
            yield hours.assign(hour=pd.to_datetime(hours["hour"].astype("int64"), unit="us", utc=True))

    def close(self) -> None:
        pass


def _timed(polls: DataFrame) -> DataFrame:
    return type_polls(polls.select(*POLL_COLUMNS)).where(F.col("poll_ts").isNotNull())


def hourly_stream(polls: DataFrame, lateness: str = "30 minutes") -> DataFrame:
    """Streaming hourly traffic from a raw poll stream; a row appears when its hour has ended."""
    timed = _timed(polls).withWatermark("poll_ts", lateness).withColumn("at", F.unix_micros("poll_ts"))
    readings = timed.select(*KEYS, "poll_ts", F.to_json(F.struct(*READING)).alias("reading"))
    return readings.groupBy(*KEYS).transformWithStateInPandas(HourlyTotals(), HOURLY, "append", "eventTime")


def open_hours(polls: DataFrame, closed: DataFrame) -> DataFrame:
    """Traffic so far of the hours that each interface has yet to end, from the raw polls landed up to now."""
    ended = closed.groupBy(*KEYS).agg(F.max("hour").alias("_ended"))
    timed = _timed(polls).dropDuplicates(["poll_id"]).join(ended, KEYS, "left")
    later = timed.where(F.col("_ended").isNull() | (F.col("poll_ts") >= F.col("_ended") + F.expr("INTERVAL 1 HOUR")))
    intervals = interval_rows(later.drop("_ended")).withColumn("hour", utc_hour("bucket_start"))
    return intervals.groupBy(*KEYS, "hour").agg(
        F.count(F.lit(1)).alias("intervals"),
        F.sum("in_octets_delta").alias("in_octets"),
        F.sum("out_octets_delta").alias("out_octets"),
        (F.max("in_octets_delta") * 8 / F.lit(float(POLL_SECONDS)) / 1e6).alias("max_in_mbps"),
    )


def run_hourly_stream(spark: SparkSession, sources: list[str], table: str, checkpoint: str, lateness: str = "30 minutes") -> None:
    """Process what the poll sources hold now into the hourly Parquet table, then stop.

    The file sink and the checkpoint together make each hour appear exactly once across stops and restarts.
    """
    streams = [poll_stream(spark, path) for path in sources]
    both = streams[0]
    for other in streams[1:]:
        both = both.unionByName(other)
    before = spark.conf.get(STATE_STORE)
    # Keyed state with timers needs this store; the setting is read when a stream starts.
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        query = (
            hourly_stream(both, lateness)
            .writeStream.format("parquet")
            .outputMode("append")
            .option("path", table)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        spark.conf.set(STATE_STORE, before)


def stream_hourly_throughput(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Run the hourly stream over both poll landings into a Parquet sink, with one restart.

    ``provisional`` marks each interface's latest hours, which no later poll has ended yet.
    """
    store = store or TableStore.for_inputs(spark, data_dir)
    run = store.folder("streams", "hourly", new_run_id())
    sources = [tables.table_path(data_dir, n) for n in tables.POLL_LANDINGS]
    for _attempt in range(2):
        run_hourly_stream(spark, sources, f"{run}/table", f"{run}/checkpoint")
    closed = spark.read.parquet(f"{run}/table")
    first, second = (tables.read_raw(spark, data_dir, n).select(*POLL_COLUMNS) for n in tables.POLL_LANDINGS)
    still_open = open_hours(first.unionByName(second), closed)
    return closed.withColumn("provisional", F.lit(False)).unionByName(still_open.withColumn("provisional", F.lit(True)))
