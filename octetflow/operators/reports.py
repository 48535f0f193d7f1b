"""Reports over the interval table and the clean polls.

Each function takes DataFrames and returns a DataFrame; none triggers an action.
Aggregations are plain ``groupBy`` with partial aggregation before the shuffle, so a
hot group (a busy site or device) is combined on the map side first. Per-series
orderings use the sliced operators of :mod:`octetflow.operators.series`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from octetflow.functions.counters import COUNTER_MODULUS, POLL_SECONDS, corrected_delta, rate_mbps, utilisation_pct
from octetflow.functions.parsing import normalised_status, seconds_between, utc_day, utc_hour
from octetflow.operators import series
from octetflow.operators.intervals import poll_deltas
from octetflow.schemas import SERIES_KEYS

KEYS = list(SERIES_KEYS)
THRESHOLD_PCT = 80.0


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` is true; 0 (never NULL) on empty input."""
    return F.count(F.when(cond, F.lit(1)))


def ranked(totals: DataFrame, *order: Column) -> DataFrame:
    """``totals`` sorted as a whole.

    Sorting reads its input twice, first to find the ranges. The totals are shuffled before, so that only they are
    read again and the series behind them are ordered and summed once.
    """
    return totals.hint("rebalance").orderBy(*order)


# Interval-table reports ------------------------------------------------------------


def throughput_report(intervals: DataFrame) -> DataFrame:
    """Every interval's rates, rounded for reading, ordered by interface and time."""
    return intervals.select(
        *KEYS,
        "bucket_start",
        F.round("in_mbps", 3).alias("in_mbps"),
        F.round("out_mbps", 3).alias("out_mbps"),
        F.round("util_pct", 1).alias("util_pct"),
    ).orderBy(*KEYS, "bucket_start")


def time_above_threshold(intervals: DataFrame, threshold: float = THRESHOLD_PCT, by_day: bool = False, minutes_per_interval: int = 5) -> DataFrame:
    """Minutes per link above ``threshold`` percent (strict, unrounded), busiest first."""
    hot = intervals.where(F.col("util_pct") > threshold)
    group = [*KEYS, "rated_mbps"]
    if by_day:
        hot = hot.withColumn("day", utc_day("bucket_start"))
        group.append("day")
    out = hot.groupBy(*group).agg((F.count(F.lit(1)) * minutes_per_interval).cast("bigint").alias("minutes_above_80"))
    if by_day:
        return ranked(out, F.col("day").asc(), F.col("minutes_above_80").desc())
    return ranked(out, F.col("minutes_above_80").desc())


def wraps_per_series(intervals: DataFrame) -> DataFrame:
    """Wraps per (interface, rated_mbps); NULL when every flag is NULL. Busiest first."""
    wraps = intervals.groupBy(*KEYS, "rated_mbps").agg(F.sum(F.col("wrap_flag").cast("int")).cast("bigint").alias("wraps"))
    return ranked(wraps, F.col("wraps").desc_nulls_last())


def wrap_range_by(intervals: DataFrame, group: str = "role") -> DataFrame:
    """Per ``group`` value: interfaces with a wrap count, and the least and most wraps."""
    per_series = intervals.groupBy(*KEYS, "rated_mbps", group).agg(
        F.sum(F.col("wrap_flag").cast("int")).cast("bigint").alias("wraps")
    )
    return per_series.groupBy(group).agg(
        F.count("wraps").alias("interfaces"),
        F.min("wraps").alias("min_wraps"),
        F.max("wraps").alias("max_wraps"),
    )


def interval_summary(intervals: DataFrame, threshold: float = THRESHOLD_PCT) -> DataFrame:
    """One row of health figures over the interval table; counts are 0 on empty input."""
    over = count_where(F.col("util_pct") > threshold)
    return intervals.agg(
        F.count(F.lit(1)).alias("rows"),
        count_where(F.col("wrap_flag")).alias("wraps"),
        count_where(F.col("reboot_flag")).alias("reboots"),
        count_where(F.col("in_mbps").isNull()).alias("null_in_mbps"),
        F.max("in_octets_delta").alias("max_delta"),
        count_where(F.col("util_pct") > 100).alias("over_100pct"),
        over.alias("intervals_over_80"),
        (over * 5).alias("minutes_over_80"),
    )


def hourly_throughput(intervals: DataFrame) -> DataFrame:
    """Hourly traffic per interface: bytes moved, mean and peak rate, peak utilisation."""
    return (
        intervals.withColumn("hour", utc_hour("bucket_start"))
        .groupBy(*KEYS, "hour")
        .agg(
            F.count(F.lit(1)).alias("intervals"),
            F.sum("in_octets_delta").alias("in_octets"),
            F.sum("out_octets_delta").alias("out_octets"),
            F.avg("in_mbps").alias("avg_in_mbps"),
            F.max("in_mbps").alias("max_in_mbps"),
            F.max("util_pct").alias("max_util_pct"),
        )
    )


def busiest_hour(hourly: DataFrame) -> DataFrame:
    """Per interface, the hour with the most inbound bytes (earliest hour on ties)."""
    ranked = hourly.where(F.col("in_octets").isNotNull())
    order = F.struct(F.col("in_octets"), (-F.unix_micros("hour")).alias("h"))
    best = F.max_by(F.struct("hour", "in_octets"), order)
    return ranked.groupBy(*KEYS).agg(best.alias("b")).select(
        *KEYS, F.col("b.hour").alias("busiest_hour"), F.col("b.in_octets").alias("in_octets")
    )


def daily_interface_summary(intervals: DataFrame) -> DataFrame:
    """One row per interface and UTC day with volume, wraps, reboots and utilisation."""
    return (
        intervals.withColumn("day", utc_day("bucket_start"))
        .groupBy(*KEYS, "day", "rated_mbps")
        .agg(
            F.count(F.lit(1)).alias("intervals"),
            F.sum("in_octets_delta").alias("in_octets"),
            F.sum("out_octets_delta").alias("out_octets"),
            count_where(F.col("wrap_flag")).alias("wraps"),
            count_where(F.col("reboot_flag")).alias("reboots"),
            count_where(F.col("in_octets_delta").isNull()).alias("null_intervals"),
            F.avg("util_pct").alias("avg_util_pct"),
            F.max("util_pct").alias("max_util_pct"),
        )
        .select(*KEYS, "day", "rated_mbps", "intervals", "in_octets", "out_octets", "wraps", "reboots",
                "null_intervals", "avg_util_pct", "max_util_pct")
    )


def site_hourly_load(intervals: DataFrame) -> DataFrame:
    """Traffic per site and UTC hour, with reporting interfaces and the busiest interval."""
    return (
        intervals.where(F.col("site").isNotNull())
        .withColumn("hour", utc_hour("bucket_start"))
        .groupBy("site", "hour")
        .agg(
            F.count_distinct(*KEYS).alias("interfaces"),
            F.sum("in_octets_delta").alias("in_octets"),
            F.sum("out_octets_delta").alias("out_octets"),
            F.max("in_mbps").alias("max_in_mbps"),
        )
    )


def role_daily_summary(intervals: DataFrame) -> DataFrame:
    """Traffic, wraps, reboots and mean utilisation per role (NULL is a group) and day."""
    return (
        intervals.withColumn("day", utc_day("bucket_start"))
        .groupBy("role", "day")
        .agg(
            F.count_distinct(*KEYS).alias("interfaces"),
            F.count(F.lit(1)).alias("intervals"),
            F.sum("in_octets_delta").alias("in_octets"),
            count_where(F.col("wrap_flag")).alias("wraps"),
            count_where(F.col("reboot_flag")).alias("reboots"),
            F.avg("util_pct").alias("avg_util_pct"),
        )
    )


def top_talkers(intervals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` interfaces that moved the most bytes both ways, ranked 1..k.

    ``orderBy().limit()`` plans a per-partition top-k followed by a merge of k rows per
    partition, so no task sees more than its own share plus the final k.
    """
    totals = intervals.groupBy(*KEYS).agg(
        (F.coalesce(F.sum("in_octets_delta"), F.lit(0)) + F.coalesce(F.sum("out_octets_delta"), F.lit(0)))
        .cast("bigint")
        .alias("total_octets")
    )
    top = totals.orderBy(F.col("total_octets").desc(), *[F.col(c).asc() for c in KEYS]).limit(k)
    w = Window.orderBy(F.col("total_octets").desc(), *[F.col(c).asc() for c in KEYS])
    return top.select(F.row_number().over(w).alias("rank"), *KEYS, "total_octets")


def busiest_interfaces_per_site(intervals: DataFrame, top: int = 3) -> DataFrame:
    """Per site, interfaces at dense ranks 1..``top`` by peak utilisation, ties kept."""
    peaks = (
        intervals.where(F.col("site").isNotNull() & F.col("util_pct").isNotNull())
        .groupBy("site", *KEYS)
        .agg(F.max("util_pct").alias("peak_util_pct"))
    )
    w = Window.partitionBy("site").orderBy(F.col("peak_util_pct").desc())
    ranked = peaks.withColumn("rank", F.dense_rank().over(w)).where(F.col("rank") <= top)
    return ranked.select("site", F.col("rank").cast("int"), *KEYS, "peak_util_pct")


def congestion_episodes(intervals: DataFrame, threshold: float = THRESHOLD_PCT, minutes_per_interval: int = 5) -> DataFrame:
    """Maximal runs of consecutive intervals above ``threshold`` per series.

    ``intervals`` must carry the closing poll's ``poll_ts`` and ``poll_id``, which order them
    even where two start at the same time.
    """
    hot = series.runs(intervals, F.col("util_pct") > threshold, ts="poll_ts", tiebreak="poll_id")
    return hot.groupBy(*KEYS, "run_no").agg(
        F.min("bucket_start").alias("episode_start"),
        F.max("bucket_start").alias("episode_last"),
        F.count(F.lit(1)).alias("intervals"),
        F.max("util_pct").alias("peak_util_pct"),
    ).select(
        *KEYS, "episode_start", "episode_last", "intervals",
        (F.col("intervals") * minutes_per_interval).cast("bigint").alias("minutes"), "peak_util_pct",
    )


def stuck_counters(interval_rows: DataFrame, min_intervals: int = 3, slice_seconds: int = series.SLICE_SECONDS) -> DataFrame:
    """Runs of at least ``min_intervals`` flat intervals while the link reported up.

    ``interval_rows`` must carry the closing poll's ``admin_status``, and its ``poll_ts`` and
    ``poll_id``, which order intervals that start at the same time.
    """
    flat = (
        (F.col("in_octets_delta") == 0)
        & (F.col("out_octets_delta") == 0)
        & ~F.col("reboot_flag")
        & (normalised_status("admin_status") == "up")
    )
    in_runs = series.runs(interval_rows, flat, ts="poll_ts", tiebreak="poll_id", slice_seconds=slice_seconds)
    return (
        in_runs.groupBy(*KEYS, "run_no")
        .agg(
            F.min("bucket_start").alias("run_start"),
            F.max("bucket_start").alias("run_last"),
            F.count(F.lit(1)).alias("intervals"),
        )
        .where(F.col("intervals") >= min_intervals)
        .select(*KEYS, "run_start", "run_last", "intervals")
    )


def traffic_since_reboot(intervals: DataFrame, slice_seconds: int = series.SLICE_SECONDS) -> DataFrame:
    """Per series, bytes since the last detected reboot (or over all intervals).

    With ``slice_seconds`` of 0 each series is taken whole and ``intervals`` is read once, otherwise it is read several times.
    """
    if not slice_seconds:
        reboot = F.when(F.col("reboot_flag"), F.col("bucket_start"))
        marked = intervals.withColumn("last_reboot", F.max(reboot).over(Window.partitionBy(*KEYS)))
        since = F.col("last_reboot").isNull() | (F.col("bucket_start") > F.col("last_reboot"))
        octets = {f"{d}_octets_since": F.sum(F.when(since, F.col(f"{d}_octets_delta"))) for d in ("in", "out")}
        return marked.groupBy(*KEYS).agg(
            F.max("last_reboot").alias("last_reboot"),
            F.count_if(since).alias("intervals_since"),
            *[F.coalesce(total, F.lit(0)).cast("bigint").alias(name) for name, total in octets.items()],
        )
    last = intervals.groupBy(*KEYS).agg(F.max(F.when(F.col("reboot_flag"), F.col("bucket_start"))).alias("last_reboot"))
    joined = intervals.join(last, KEYS, "inner")
    since = joined.where(F.col("last_reboot").isNull() | (F.col("bucket_start") > F.col("last_reboot")))
    sums = since.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("intervals_since"),
        F.coalesce(F.sum("in_octets_delta"), F.lit(0)).alias("in_octets_since"),
        F.coalesce(F.sum("out_octets_delta"), F.lit(0)).alias("out_octets_since"),
    )
    return last.join(sums, KEYS, "left").select(
        *KEYS,
        "last_reboot",
        F.coalesce("intervals_since", F.lit(0)).cast("bigint").alias("intervals_since"),
        F.coalesce("in_octets_since", F.lit(0)).cast("bigint").alias("in_octets_since"),
        F.coalesce("out_octets_since", F.lit(0)).cast("bigint").alias("out_octets_since"),
    )


def device_reboots(intervals: DataFrame) -> DataFrame:
    """One row per device and restart time, with how many interfaces showed it."""
    return (
        intervals.where(F.col("reboot_flag"))
        .groupBy("device_id", "bucket_start")
        .agg(F.count_distinct("interface_id").alias("interfaces"))
    )


def implausible_intervals(intervals: DataFrame, modulus: int = COUNTER_MODULUS) -> DataFrame:
    """Intervals above rated capacity, or with deltas no single 32-bit interval allows."""

    def bad(c: str) -> Column:
        return F.coalesce((F.col(c) < 0) | (F.col(c) >= modulus), F.lit(False))

    flagged = intervals.withColumns(
        {
            "over_capacity": F.coalesce(F.col("util_pct") > 100, F.lit(False)),
            "out_of_range": bad("in_octets_delta") | bad("out_octets_delta"),
        }
    )
    return flagged.where(F.col("over_capacity") | F.col("out_of_range")).select(
        *KEYS, "bucket_start", "in_octets_delta", "out_octets_delta", "util_pct", "over_capacity", "out_of_range"
    )


def suspect_wraps(interval_rows: DataFrame) -> DataFrame:
    """Wrap intervals whose uptime gained less than half the elapsed time.

    ``interval_rows`` must carry both polls' times and uptimes (``prev_*`` columns).
    """
    rows = interval_rows.where(F.col("wrap_flag")).withColumns(
        {
            "elapsed_s": seconds_between("poll_ts", "prev_poll_ts"),
            "uptime_gain_s": F.col("sys_uptime_s") - F.col("prev_sys_uptime_s"),
        }
    )
    return rows.where(F.col("uptime_gain_s") < 0.5 * F.col("elapsed_s")).select(
        *KEYS, "bucket_start", "elapsed_s", "uptime_gain_s", "in_octets_delta"
    )


def elapsed_rates(interval_rows_enriched: DataFrame) -> DataFrame:
    """Rates over the real seconds between the two polls of each interval."""
    df = interval_rows_enriched.withColumn("elapsed_s", seconds_between("poll_ts", "prev_poll_ts"))
    df = df.withColumns(
        {
            "in_mbps": rate_mbps("in_octets_delta", F.col("elapsed_s")),
            "out_mbps": rate_mbps("out_octets_delta", F.col("elapsed_s")),
        }
    ).withColumn("util_pct", utilisation_pct("in_mbps", "rated_mbps"))
    return df.select(*KEYS, "bucket_start", "elapsed_s", "in_octets_delta", "out_octets_delta", "in_mbps", "out_mbps", "util_pct")


def multi_wrap_risk(intervals: DataFrame, interfaces: DataFrame, min_rated_mbps: int = 115, near_fraction: float = 0.9, modulus: int = COUNTER_MODULUS) -> DataFrame:
    """Fast interfaces where one poll period can exceed the counter range."""
    near = int(near_fraction * modulus)
    fast = interfaces.where(F.col("rated_mbps") >= min_rated_mbps).select(*KEYS, "rated_mbps")
    per_series = intervals.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("intervals"),
        F.max("in_mbps").alias("max_in_mbps"),
        count_where(F.col("in_octets_delta") >= near).alias("near_limit"),
    )
    return fast.join(per_series, KEYS, "left").select(
        *KEYS,
        "rated_mbps",
        F.coalesce("intervals", F.lit(0)).cast("bigint").alias("intervals"),
        "max_in_mbps",
        F.coalesce("near_limit", F.lit(0)).cast("bigint").alias("near_limit"),
    )


def p95_inbound(intervals: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 95th-percentile inbound rate per interface.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so the
    aggregation is partial before the shuffle; its rank error is at most
    ``samples / accuracy``.
    """
    rated = intervals.where(F.col("in_mbps").isNotNull()).groupBy(*KEYS, "rated_mbps").agg(
        F.count(F.lit(1)).alias("samples"),
        F.percentile_approx("in_mbps", 0.95, accuracy).alias("p95_in_mbps"),
        F.max("in_mbps").alias("max_in_mbps"),
    )
    return rated.select(
        *KEYS, "rated_mbps", "samples", "p95_in_mbps",
        utilisation_pct("p95_in_mbps", "rated_mbps").alias("p95_util_pct"), "max_in_mbps",
    )


def p95_inbound_exact(intervals: DataFrame, percentile: float = 0.95) -> DataFrame:
    """Exact 95th-percentile inbound rate per interface: the value at rank ceil(0.95 * samples).

    ``percentile_disc`` holds one group's values while it sorts them; a group is one
    interface's intervals, whose count is bounded by its poll rate.
    """
    rated = intervals.where(F.col("in_mbps").isNotNull()).groupBy(*KEYS, "rated_mbps").agg(
        F.count(F.lit(1)).alias("samples"),
        F.expr(f"percentile_disc({percentile}) WITHIN GROUP (ORDER BY in_mbps)").alias("p95_in_mbps"),
        F.max("in_mbps").alias("max_in_mbps"),
    )
    return rated.select(
        *KEYS, "rated_mbps", "samples", "p95_in_mbps",
        utilisation_pct("p95_in_mbps", "rated_mbps").alias("p95_util_pct"), "max_in_mbps",
    )


# Clean-poll reports -------------------------------------------------------------------


def counter_deltas(polls: DataFrame, slice_seconds: int = series.SLICE_SECONDS) -> DataFrame:
    """Every clean poll with its raw deltas (first polls and NULL times included)."""
    return poll_deltas(polls, slice_seconds=slice_seconds)


def counter_health(
    polls: DataFrame,
    interfaces: DataFrame,
    modulus: int = COUNTER_MODULUS,
    interval_s: int = POLL_SECONDS,
    slice_seconds: int = series.SLICE_SECONDS,
) -> DataFrame:
    """Per known interface: wraps, reboots and peak utilisation straight from the polls."""
    d = counter_deltas(polls, slice_seconds)
    reboot = F.col("uptime_delta") < 0
    octets = corrected_delta("raw_in", reboot, modulus)
    dim = interfaces.select(*KEYS, "rated_mbps")
    joined = d.join(dim, KEYS, "inner")
    pct = octets * 8 / F.lit(float(interval_s)) / 1e6 / F.nullif(F.col("rated_mbps"), F.lit(0)) * 100
    health = joined.groupBy(*KEYS, "rated_mbps").agg(
        count_where((F.col("raw_in") < 0) & (F.col("uptime_delta") >= 0)).alias("wraps"),
        count_where(reboot).alias("reboots"),
        F.round(F.max(pct), 1).alias("peak_pct"),
    )
    return ranked(health, F.col("wraps").desc(), F.col("peak_pct").desc_nulls_last())


def counter_audit(polls: DataFrame, slice_seconds: int = series.SLICE_SECONDS) -> DataFrame:
    """Falling counters before correction, split into wraps and reboots, both directions."""
    d = counter_deltas(polls, slice_seconds)
    up_ok = F.col("uptime_delta") >= 0
    return d.agg(
        count_where(F.col("raw_in") < 0).alias("neg_in"),
        count_where((F.col("raw_in") < 0) & up_ok).alias("in_wraps"),
        count_where(F.col("uptime_delta") < 0).alias("reboots"),
        count_where(F.col("raw_out") < 0).alias("neg_out"),
        count_where((F.col("raw_out") < 0) & up_ok).alias("out_wraps"),
    )


def wraps_by_direction(polls: DataFrame, slice_seconds: int = series.SLICE_SECONDS) -> DataFrame:
    """Per series: polls, inbound and outbound wraps, and reboots."""
    d = counter_deltas(polls, slice_seconds)
    up_ok = F.col("uptime_delta") >= 0
    return d.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("polls"),
        count_where((F.col("raw_in") < 0) & up_ok).alias("in_wraps"),
        count_where((F.col("raw_out") < 0) & up_ok).alias("out_wraps"),
        count_where(F.col("uptime_delta") < 0).alias("reboots"),
    )


def admin_status_changes(polls: DataFrame) -> DataFrame:
    """Per series with at least one flip: up/down changes, down polls, first down time."""
    p = polls.where(F.col("poll_ts").isNotNull() & F.col("admin_status").isNotNull()).withColumn(
        "status", normalised_status("admin_status")
    )
    d = series.with_previous(p, KEYS, "poll_ts", "poll_id", ["status"])
    return (
        d.groupBy(*KEYS)
        .agg(
            count_where(F.col("status") != F.col("prev_status")).alias("changes"),
            count_where(F.col("status") == "down").alias("down_polls"),
            F.min(F.when(F.col("status") == "down", F.col("poll_ts"))).alias("first_down"),
        )
        .where(F.col("changes") > 0)
    )


def poll_gaps(polls: DataFrame, min_gap_s: float = 450.0, period_s: int = POLL_SECONDS) -> DataFrame:
    """Consecutive polls more than ``min_gap_s`` apart, with the slots missed between."""
    p = polls.where(F.col("poll_ts").isNotNull())
    d = series.with_previous(p, KEYS, "poll_ts", "poll_id")
    gap = seconds_between("poll_ts", "prev_poll_ts")
    return (
        d.withColumn("gap_s", gap)
        .where(F.col("gap_s") > min_gap_s)
        .select(
            *KEYS,
            F.col("prev_poll_ts").alias("gap_start"),
            F.col("poll_ts").alias("gap_end"),
            "gap_s",
            (F.floor(F.col("gap_s") / period_s + 0.5) - 1).cast("bigint").alias("missed_slots"),
        )
    )


def series_summary(polls: DataFrame) -> DataFrame:
    """Per exact series: clean poll count and first and last non-NULL time."""
    return polls.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("polls"),
        F.min("poll_ts").alias("first_ts"),
        F.max("poll_ts").alias("last_ts"),
    )


def series_inventory(polls: DataFrame, interfaces: DataFrame) -> DataFrame:
    """Every series seen in the polls, and whether the dimension knows it."""
    known = interfaces.select(*KEYS).distinct().withColumn("in_master", F.lit(True))
    return series_summary(polls).join(known, KEYS, "left").select(
        *KEYS, "polls", "first_ts", "last_ts", F.coalesce("in_master", F.lit(False)).alias("in_master")
    )


def unmatched_polled_interfaces(polls: DataFrame, interfaces: DataFrame) -> DataFrame:
    """Series that poll but have no dimension row."""
    return series_summary(polls).join(interfaces.select(*KEYS), KEYS, "left_anti")


def silent_master_interfaces(polls: DataFrame, interfaces: DataFrame) -> DataFrame:
    """Dimension rows with no clean poll at all."""
    return interfaces.join(polls.select(*KEYS), KEYS, "left_anti").select(*KEYS, "site", "role", "rated_mbps")


def speed_mismatch(polls: DataFrame, interfaces: DataFrame) -> DataFrame:
    """Interfaces whose reported speed disagrees with the rated capacity."""
    joined = polls.join(interfaces.select(*KEYS, "rated_mbps"), KEYS, "inner")
    bad = joined.where(
        F.col("if_speed_mbps").isNotNull()
        & (F.col("if_speed_mbps") != 0)
        & F.col("rated_mbps").isNotNull()
        & (F.col("if_speed_mbps") != F.col("rated_mbps"))
    )
    per_speed = bad.groupBy(*KEYS, "rated_mbps", "if_speed_mbps").agg(F.count(F.lit(1)).alias("n"))
    mode = F.max_by(F.col("if_speed_mbps"), F.struct(F.col("n"), (-F.col("if_speed_mbps")).alias("s")))
    return per_speed.groupBy(*KEYS, "rated_mbps").agg(
        mode.alias("reported_mbps"), F.sum("n").cast("bigint").alias("mismatched_polls")
    )


def slot_coverage(polls: DataFrame, start: str, slots: int = 288, step_seconds: int = POLL_SECONDS) -> DataFrame:
    """Distinct (series, slot) pairs holding a poll, with whether any of them said up."""
    from octetflow.functions.parsing import utc_timestamp

    start_us = F.unix_micros(utc_timestamp(F.lit(start)))
    offset = F.unix_micros("poll_ts") - start_us
    slot = F.floor(offset / F.lit(step_seconds * 1_000_000)).cast("int")
    placed = polls.where(F.col("poll_ts").isNotNull()).withColumn("slot", slot)
    placed = placed.where((F.col("slot") >= 0) & (F.col("slot") < slots))
    return placed.groupBy(*KEYS, "slot").agg(
        F.max((normalised_status("admin_status") == "up").cast("int")).alias("up")
    )


def missed_polls(polls: DataFrame, interfaces: DataFrame, start: str, slots: int = 288, step_seconds: int = POLL_SECONDS) -> DataFrame:
    """Every scheduled slot of a known interface that no clean poll covers."""
    grid = series.time_grid(interfaces.select(*KEYS), start, slots, step_seconds)
    covered = slot_coverage(polls, start, slots, step_seconds).select(*KEYS, "slot")
    return grid.join(covered, [*KEYS, "slot"], "left_anti").select(*KEYS, "slot", "slot_ts")


def interface_availability(polls: DataFrame, interfaces: DataFrame, start: str, slots: int = 288, step_seconds: int = POLL_SECONDS) -> DataFrame:
    """Share of scheduled slots each known interface answered, and answered up."""
    cov = slot_coverage(polls, start, slots, step_seconds)
    per = cov.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("polled_slots"), count_where(F.col("up") == 1).alias("up_slots")
    )
    joined = interfaces.select(*KEYS).join(per, KEYS, "left")
    polled = F.coalesce("polled_slots", F.lit(0)).cast("bigint")
    up = F.coalesce("up_slots", F.lit(0)).cast("bigint")
    return joined.select(
        *KEYS,
        polled.alias("polled_slots"),
        up.alias("up_slots"),
        (polled * 100.0 / slots).alias("availability_pct"),
        (up * 100.0 / slots).alias("up_pct"),
    )


def counter_totals(polls: DataFrame, modulus: int = COUNTER_MODULUS, slice_seconds: int = series.SLICE_SECONDS) -> DataFrame:
    """Timed polls with their deltas and flags, and ``total_in`` and ``total_out`` per series up to each poll."""
    from octetflow.operators.intervals import classify_deltas

    timed = polls.where(F.col("poll_ts").isNotNull())
    d = classify_deltas(poll_deltas(timed, slice_seconds=slice_seconds), modulus)
    return series.running_sum(
        d, {"total_in": F.col("in_octets_delta"), "total_out": F.col("out_octets_delta")}, slice_seconds=slice_seconds
    )


def unwrapped_counters(polls: DataFrame, modulus: int = COUNTER_MODULUS, slice_seconds: int = series.SLICE_SECONDS) -> DataFrame:
    """Per series, running totals of corrected deltas: a counter that never rolls over."""
    return counter_totals(polls, modulus, slice_seconds).select(*KEYS, "poll_ts", "total_in", "total_out")


def totals_since_restart(totals: DataFrame) -> DataFrame:
    """The totals of :func:`counter_totals`, starting again from zero at each series' last restart."""
    since = series.rebase_at(
        totals,
        KEYS,
        ["poll_ts", "poll_id"],
        {"since_in": "total_in", "since_out": "total_out"},
        F.col("reboot_flag"),
        last=True,
        reached="restarted",
    )
    return since.select(*KEYS, "poll_ts", "since_in", "since_out", "restarted")


def distinct_series_per_site(polls: DataFrame, interfaces: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct polled interfaces per site (HyperLogLog++, relative error ``rsd``)."""
    joined = polls.select(*KEYS).join(interfaces.select(*KEYS, "site"), KEYS, "inner").where(F.col("site").isNotNull())
    return joined.groupBy("site").agg(
        F.approx_count_distinct(F.struct(*KEYS), rsd).cast("bigint").alias("series_estimate")
    )
