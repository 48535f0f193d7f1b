"""Traffic figures over any period from small hourly sketches, without the intervals themselves.

A sketch of an hour's rates can be merged with those of other hours, which an hour's percentile cannot. So the
95th percentile of two weeks, as carriers bill it, takes a few bytes for each interface and hour. Distinct
interfaces of a site are counted the same way: one that answers every hour counts once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from octetflow.functions.parsing import utc_hour
from octetflow.plans.exports import cross_day_intervals
from octetflow.schemas import SERIES_KEYS
from octetflow.sources.store import TableStore, written_once

#: Size of a rate sketch. A percentile's rank is off by less than 1 % of the samples; up to this many samples it is exact.
RATE_SKETCH = 512
#: Size of an interface sketch, as a power of two. Counts are off by about 1 %.
INTERFACE_SKETCH = 13


def hourly_rate_sketches(intervals: DataFrame) -> DataFrame:
    """One row for each interface and hour with a known inbound rate: samples, greatest rate and a sketch of all rates."""
    hourly = intervals.where(F.col("in_mbps").isNotNull()).groupBy(*SERIES_KEYS, utc_hour("bucket_start").alias("hour"))
    return hourly.agg(
        F.count(F.lit(1)).alias("samples"), F.max("in_mbps").alias("max_in_mbps"), F.kll_sketch_agg_double("in_mbps", RATE_SKETCH).alias("rates")
    )


def hourly_site_sketches(intervals: DataFrame) -> DataFrame:
    """One row for each site and hour with a sketch of the interfaces that had an interval."""
    interface = F.to_json(F.struct(*SERIES_KEYS))
    return intervals.groupBy("site", utc_hour("bucket_start").alias("hour")).agg(F.hll_sketch_agg(interface, INTERFACE_SKETCH).alias("interfaces"))


def in_period(sketches: DataFrame, start: datetime | None = None, end: datetime | None = None) -> DataFrame:
    """The hours from ``start`` up to, but without, ``end``."""
    bounds = [F.col("hour") >= F.lit(start)] * (start is not None) + [F.col("hour") < F.lit(end)] * (end is not None)
    for bound in bounds:
        sketches = sketches.where(bound)
    return sketches


def rate_percentiles(sketches: DataFrame, start: datetime | None = None, end: datetime | None = None) -> DataFrame:
    """Per interface, samples, median, 95th percentile and greatest inbound rate of a period."""
    merged = in_period(sketches, start, end).groupBy(*SERIES_KEYS).agg(
        F.sum("samples").alias("samples"), F.kll_merge_agg_double("rates", RATE_SKETCH).alias("rates"), F.max("max_in_mbps").alias("max_in_mbps")
    )
    median, p95 = (F.kll_sketch_get_quantile_double("rates", F.lit(share)) for share in (0.5, 0.95))
    return merged.select(*SERIES_KEYS, "samples", median.alias("median_in_mbps"), p95.alias("p95_in_mbps"), "max_in_mbps")


def site_interfaces(sketches: DataFrame, start: datetime | None = None, end: datetime | None = None) -> DataFrame:
    """Per site, about how many different interfaces had an interval in a period."""
    merged = in_period(sketches, start, end).groupBy("site").agg(F.hll_union_agg("interfaces").alias("interfaces"))
    return merged.select("site", F.hll_sketch_estimate("interfaces").alias("interfaces"))


def period_rate_percentiles(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store hourly sketches of both days' intervals, and read each interface's percentiles over all of them."""
    store = store or TableStore.for_inputs(spark, data_dir)
    intervals = written_once(cross_day_intervals(spark, data_dir), "both-days")
    store.publish("hourly_site_sketches", hourly_site_sketches(intervals))
    return rate_percentiles(store.publish_and_read("hourly_rate_sketches", hourly_rate_sketches(intervals)))
