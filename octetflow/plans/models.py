"""Learned views of traffic: anomalies against a time-of-day baseline, and next-day peak forecasts.

Both learn per interface from the intervals of every day available: yesterday's staged
polls and today's clean polls together. All statistics are grouped aggregates
(``percentile_approx`` keeps a mergeable summary per group), so the work is partial
before the shuffle and no series is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from octetflow.functions.parsing import utc_day
from octetflow.plans.exports import cross_day_intervals
from octetflow.schemas import SERIES_KEYS

KEYS = list(SERIES_KEYS)
# Scale from median absolute deviation to a standard deviation under normal noise.
MAD_TO_SIGMA = 1.4826
# Stands in for the hour of day in baselines over all hours.
WHOLE_DAY = -1


def all_day_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return cross_day_intervals(spark, data_dir)


def time_of_day_anomalies(
    intervals: DataFrame, threshold: float = 4.0, min_samples: int = 6, floor_mbps: float = 0.5
) -> DataFrame:
    """Intervals whose inbound rate departs from the interface's usual rate at that hour of day.

    The baseline is the median rate per (interface, UTC hour of day) and the spread its
    median absolute deviation; an interval is flagged when it lies more than
    ``threshold`` robust standard deviations (at least ``floor_mbps``) from the median.
    Where an hour of day has fewer than ``min_samples`` intervals, the baseline covers the
    interface's whole day instead. ``samples`` counts the intervals that a baseline rests on.
    """
    hour_of_day = (F.floor(F.unix_micros("bucket_start") / F.lit(3_600_000_000)) % 24).cast("int")
    rated = intervals.where(F.col("in_mbps").isNotNull()).withColumn("hour_of_day", hour_of_day)
    group = [*KEYS, "basis"]
    # Every interval counts for its hour of day and for the whole day.
    basis = rated.select(*KEYS, "in_mbps", F.explode(F.array("hour_of_day", F.lit(WHOLE_DAY))).alias("basis"))
    centre = basis.groupBy(*group).agg(
        F.percentile_approx("in_mbps", 0.5).alias("baseline_mbps"), F.count(F.lit(1)).alias("samples")
    )
    spread = basis.join(centre, group).groupBy(*group, "baseline_mbps", "samples").agg(
        F.percentile_approx(F.abs(F.col("in_mbps") - F.col("baseline_mbps")), 0.5).alias("mad")
    )
    enough = centre.where((F.col("samples") >= min_samples) & (F.col("basis") != WHOLE_DAY))
    hours = enough.select(*KEYS, F.col("basis").alias("hour_of_day"), F.col("basis").alias("own"))
    judged = rated.join(hours, [*KEYS, "hour_of_day"], "left").withColumn("basis", F.coalesce("own", F.lit(WHOLE_DAY)))
    scored = judged.join(spread, group).withColumn(
        "spread_mbps", F.greatest(F.col("mad") * MAD_TO_SIGMA, F.lit(floor_mbps / threshold))
    ).withColumn("score", (F.col("in_mbps") - F.col("baseline_mbps")) / F.col("spread_mbps"))
    return scored.where(F.abs(F.col("score")) > threshold).select(
        *KEYS, "bucket_start", "in_mbps", "baseline_mbps", "spread_mbps", "score", "samples",
        F.when(F.col("score") > 0, F.lit("high")).otherwise(F.lit("low")).alias("direction"),
    )


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intervals that depart from the interface's learned pattern for that time of day."""
    return time_of_day_anomalies(all_day_intervals(spark, data_dir))


def peak_forecast(intervals: DataFrame, quantile: float = 0.99) -> DataFrame:
    """Next-day peak utilisation per interface from its daily high-quantile utilisation.

    Each day's peak is the ``quantile`` of its utilisation, which resists single spikes.
    With two or more days the forecast extends the least-squares trend of the daily
    peaks one day ahead (never below zero); with one day it repeats that day's peak.
    """
    daily = (
        intervals.where(F.col("util_pct").isNotNull())
        .withColumn("day", utc_day("bucket_start"))
        .groupBy(*KEYS, "rated_mbps", "day")
        .agg(F.percentile_approx("util_pct", quantile).alias("peak_pct"), F.max("util_pct").alias("max_pct"))
        .withColumn("x", F.datediff("day", F.lit("1970-01-01")).cast("double"))
    )
    fit = daily.groupBy(*KEYS, "rated_mbps").agg(
        F.count(F.lit(1)).alias("days_observed"),
        F.max("day").alias("last_day"),
        F.max_by("peak_pct", "day").alias("last_peak_pct"),
        F.max("max_pct").alias("max_util_pct"),
        F.covar_pop("x", "peak_pct").alias("cov"),
        F.var_pop("x").alias("var"),
        F.avg("x").alias("mx"),
        F.avg("peak_pct").alias("my"),
    )
    slope = F.when(F.col("var") > 0, F.col("cov") / F.col("var")).otherwise(F.lit(0.0))
    next_x = F.datediff(F.date_add("last_day", 1), F.lit("1970-01-01")).cast("double")
    trend = F.col("my") + slope * (next_x - F.col("mx"))
    forecast = F.when(F.col("days_observed") >= 2, F.greatest(trend, F.lit(0.0))).otherwise(F.col("last_peak_pct"))
    return fit.select(
        *KEYS, "rated_mbps", "days_observed", "last_day", "last_peak_pct", "max_util_pct",
        F.date_add("last_day", 1).alias("forecast_day"), forecast.alias("forecast_peak_pct"),
    )


def utilisation_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each interface's forecast peak utilisation for the next day, for capacity planning."""
    return peak_forecast(all_day_intervals(spark, data_dir))
