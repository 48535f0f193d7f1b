"""Report jobs over one data folder: each reads the raw tables and returns its report.

Every job is one lazy Spark plan from the raw scans to the result. The DuckDB
statements beside them state the same results over views named after the raw tables;
the test suite runs both and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from octetflow.functions.parsing import seconds_between
from octetflow.operators import boots, reports, wraps
from octetflow.operators.intervals import counter_intervals, enrich, with_rates
from octetflow.schemas import SERIES_KEYS
from octetflow.sources.store import written_once
from octetflow.plans.inputs import INTERVAL_CHAIN_SQL, POLL_CHAIN_SQL, CLEAN_INTERFACES_SQL, POLL_DELTAS_SQL, Inputs, with_ctes

# Scheduled day the availability reports measure against, and its slots.
DAY_START = "2026-03-02 00:00:00"
DAY_SLOTS = 288


def time_above_80(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links that ran above 80% of rated capacity, and for how many minutes."""
    return reports.time_above_threshold(Inputs(spark, data_dir).intervals)


TIME_ABOVE_80_SQL = with_ctes(INTERVAL_CHAIN_SQL, """
SELECT device_id, interface_id, rated_mbps, count(*) * 5 AS minutes_above_80
FROM intervals WHERE util_pct > 80
GROUP BY device_id, interface_id, rated_mbps
ORDER BY minutes_above_80 DESC""")


def time_above_80_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes above 80% of rated capacity per link and UTC day."""
    return reports.time_above_threshold(Inputs(spark, data_dir).intervals, by_day=True)


TIME_ABOVE_80_BY_DAY_SQL = with_ctes(INTERVAL_CHAIN_SQL, """
SELECT device_id, interface_id, rated_mbps, CAST(bucket_start AS DATE) AS day, count(*) * 5 AS minutes_above_80
FROM intervals WHERE util_pct > 80
GROUP BY ALL
ORDER BY day, minutes_above_80 DESC""")


def throughput_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every interval's rates and utilisation, rounded, ordered by interface and time."""
    inputs = Inputs(spark, data_dir)
    if inputs.slice_seconds:
        return reports.throughput_report(inputs.intervals)
    # Dealt out by ranges of interfaces, whole series lie in the report's order already, and their intervals need not move.
    polls = inputs.clean_polls.repartitionByRange(*SERIES_KEYS)
    return reports.throughput_report(counter_intervals(polls, inputs.clean_interfaces, slice_seconds=0))


THROUGHPUT_REPORT_SQL = with_ctes(INTERVAL_CHAIN_SQL, """
SELECT device_id, interface_id, bucket_start,
       CAST(round(CAST(in_mbps AS DECIMAL(38, 12)), 3) AS DOUBLE) AS in_mbps,
       CAST(round(CAST(out_mbps AS DECIMAL(38, 12)), 3) AS DOUBLE) AS out_mbps,
       CAST(round(CAST(util_pct AS DECIMAL(38, 12)), 1) AS DOUBLE) AS util_pct
FROM intervals ORDER BY device_id, interface_id, bucket_start""")


def wraps_per_interface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counter wraps per interface from the interval table, busiest wrappers first."""
    return reports.wraps_per_series(Inputs(spark, data_dir).intervals)


WRAPS_PER_INTERFACE_SQL = with_ctes(INTERVAL_CHAIN_SQL, """
SELECT device_id, interface_id, rated_mbps, CAST(sum(CAST(wrap_flag AS INTEGER)) AS BIGINT) AS wraps
FROM intervals GROUP BY device_id, interface_id, rated_mbps ORDER BY wraps DESC NULLS LAST""")


def wrap_range_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per role, the lowest and highest number of wraps on one interface."""
    return reports.wrap_range_by(Inputs(spark, data_dir).intervals, "role")


WRAP_RANGE_BY_ROLE_SQL = with_ctes(INTERVAL_CHAIN_SQL, """
SELECT role, count(wraps) AS interfaces, min(wraps) AS min_wraps, max(wraps) AS max_wraps
FROM (SELECT device_id, interface_id, rated_mbps, role, CAST(sum(CAST(wrap_flag AS INTEGER)) AS BIGINT) AS wraps
      FROM intervals GROUP BY ALL)
GROUP BY role""")


def interval_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of health figures over the interval table."""
    return reports.interval_summary(Inputs(spark, data_dir).intervals)


INTERVAL_CHECKS_SQL = with_ctes(INTERVAL_CHAIN_SQL, """
SELECT count(*) AS rows,
       count(*) FILTER (WHERE wrap_flag) AS wraps,
       count(*) FILTER (WHERE reboot_flag) AS reboots,
       count(*) FILTER (WHERE in_mbps IS NULL) AS null_in_mbps,
       max(in_octets_delta) AS max_delta,
       count(*) FILTER (WHERE util_pct > 100) AS over_100pct,
       count(*) FILTER (WHERE util_pct > 80) AS intervals_over_80,
       5 * count(*) FILTER (WHERE util_pct > 80) AS minutes_over_80
FROM intervals""")


def hourly_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly traffic per interface: bytes, mean and peak rate, peak utilisation."""
    return reports.hourly_throughput(Inputs(spark, data_dir).intervals)


HOURLY_THROUGHPUT_SQL = with_ctes(INTERVAL_CHAIN_SQL, """
SELECT device_id, interface_id, date_trunc('hour', bucket_start) AS hour, count(*) AS intervals,
       CAST(sum(in_octets_delta) AS BIGINT) AS in_octets, CAST(sum(out_octets_delta) AS BIGINT) AS out_octets,
       avg(in_mbps) AS avg_in_mbps, max(in_mbps) AS max_in_mbps, max(util_pct) AS max_util_pct
FROM intervals GROUP BY ALL""")


def busiest_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each interface, the hour in which it received the most bytes."""
    return reports.busiest_hour(reports.hourly_throughput(Inputs(spark, data_dir).intervals))


BUSIEST_HOUR_SQL = with_ctes(INTERVAL_CHAIN_SQL, """
SELECT device_id, interface_id, hour AS busiest_hour, in_octets
FROM (SELECT device_id, interface_id, date_trunc('hour', bucket_start) AS hour,
             CAST(sum(in_octets_delta) AS BIGINT) AS in_octets
      FROM intervals GROUP BY ALL)
WHERE in_octets IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY device_id, interface_id ORDER BY in_octets DESC, hour ASC) = 1""")


def daily_interface_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per interface and day: volume, wraps, reboots, unusable intervals, utilisation."""
    return reports.daily_interface_summary(Inputs(spark, data_dir).intervals)


DAILY_INTERFACE_SUMMARY_SQL = with_ctes(INTERVAL_CHAIN_SQL, """
SELECT device_id, interface_id, CAST(bucket_start AS DATE) AS day, rated_mbps, count(*) AS intervals,
       CAST(sum(in_octets_delta) AS BIGINT) AS in_octets, CAST(sum(out_octets_delta) AS BIGINT) AS out_octets,
       count(*) FILTER (WHERE wrap_flag) AS wraps, count(*) FILTER (WHERE reboot_flag) AS reboots,
       count(*) FILTER (WHERE in_octets_delta IS NULL) AS null_intervals,
       avg(util_pct) AS avg_util_pct, max(util_pct) AS max_util_pct
FROM intervals GROUP BY device_id, interface_id, CAST(bucket_start AS DATE), rated_mbps""")


def site_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total traffic per site and hour, reporting interfaces and busiest interval."""
    return reports.site_hourly_load(Inputs(spark, data_dir).intervals)


SITE_HOURLY_LOAD_SQL = with_ctes(INTERVAL_CHAIN_SQL, """
SELECT site, date_trunc('hour', bucket_start) AS hour, count(DISTINCT (device_id, interface_id)) AS interfaces,
       CAST(sum(in_octets_delta) AS BIGINT) AS in_octets, CAST(sum(out_octets_delta) AS BIGINT) AS out_octets,
       max(in_mbps) AS max_in_mbps
FROM intervals WHERE site IS NOT NULL GROUP BY ALL""")


def role_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic, wraps, reboots and mean utilisation per role and day."""
    return reports.role_daily_summary(Inputs(spark, data_dir).intervals)


ROLE_DAILY_SUMMARY_SQL = with_ctes(INTERVAL_CHAIN_SQL, """
SELECT role, CAST(bucket_start AS DATE) AS day, count(DISTINCT (device_id, interface_id)) AS interfaces,
       count(*) AS intervals, CAST(sum(in_octets_delta) AS BIGINT) AS in_octets,
       count(*) FILTER (WHERE wrap_flag) AS wraps, count(*) FILTER (WHERE reboot_flag) AS reboots,
       avg(util_pct) AS avg_util_pct
FROM intervals GROUP BY role, CAST(bucket_start AS DATE)""")


def top_talkers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten interfaces that moved the most bytes in both directions."""
    return reports.top_talkers(Inputs(spark, data_dir).traffic, 10)


TOP_TALKERS_SQL = with_ctes(INTERVAL_CHAIN_SQL, """
SELECT CAST(row_number() OVER (ORDER BY total_octets DESC, device_id, interface_id) AS INTEGER) AS rank,
       device_id, interface_id, total_octets
FROM (SELECT device_id, interface_id,
             CAST(coalesce(sum(in_octets_delta), 0) + coalesce(sum(out_octets_delta), 0) AS BIGINT) AS total_octets
      FROM intervals GROUP BY ALL)
ORDER BY rank LIMIT 10""")


def busiest_interfaces_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, interfaces at the top three peak-utilisation ranks, ties kept."""
    return reports.busiest_interfaces_per_site(Inputs(spark, data_dir).intervals, 3)


BUSIEST_INTERFACES_PER_SITE_SQL = with_ctes(INTERVAL_CHAIN_SQL, """
SELECT site, CAST(rank AS INTEGER) AS rank, device_id, interface_id, peak_util_pct
FROM (SELECT site, device_id, interface_id, peak_util_pct,
             dense_rank() OVER (PARTITION BY site ORDER BY peak_util_pct DESC) AS rank
      FROM (SELECT site, device_id, interface_id, max(util_pct) AS peak_util_pct
            FROM intervals WHERE site IS NOT NULL AND util_pct IS NOT NULL GROUP BY ALL))
WHERE rank <= 3""")


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive intervals above 80% utilisation, with start, length and peak."""
    inputs = Inputs(spark, data_dir)
    rated = with_rates(enrich(inputs.traffic, inputs.clean_interfaces))
    kept = rated.select("device_id", "interface_id", "bucket_start", "poll_ts", "poll_id", "util_pct")
    return reports.congestion_episodes(written_once(kept, "utilisation"))


CONGESTION_EPISODES_SQL = with_ctes(INTERVAL_CHAIN_SQL, """
, marked AS (
  SELECT *, coalesce(util_pct > 80, false) AS hot,
         row_number() OVER (PARTITION BY device_id, interface_id ORDER BY poll_ts, poll_id NULLS FIRST) AS rn
  FROM (SELECT r.*, r.in_octets_delta * 8 / 300 / 1e6 / NULLIF(m.rated_mbps, 0) * 100 AS util_pct
        FROM interval_rows r LEFT JOIN clean_interfaces m ON m.device_id = r.device_id AND m.interface_id = r.interface_id)
), grouped AS (
  SELECT *, rn - row_number() OVER (PARTITION BY device_id, interface_id, hot ORDER BY rn) AS grp
  FROM marked
)
SELECT device_id, interface_id, min(bucket_start) AS episode_start, max(bucket_start) AS episode_last,
       count(*) AS intervals, 5 * count(*) AS minutes, max(util_pct) AS peak_util_pct
FROM grouped WHERE hot GROUP BY device_id, interface_id, grp""")


def stuck_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of three or more intervals where an up interface's counters stood still."""
    inputs = Inputs(spark, data_dir)
    return reports.stuck_counters(inputs.traffic, slice_seconds=inputs.slice_seconds)


STUCK_COUNTERS_SQL = with_ctes(POLL_CHAIN_SQL + (POLL_DELTAS_SQL,), """
, rows AS (
  SELECT device_id, interface_id, prev_poll_ts AS bucket_start, poll_ts, poll_id,
         coalesce(
           (CASE WHEN uptime_delta < 0 THEN NULL WHEN raw_in < 0 THEN raw_in + 4294967296 ELSE raw_in END) = 0
           AND (CASE WHEN uptime_delta < 0 THEN NULL WHEN raw_out < 0 THEN raw_out + 4294967296 ELSE raw_out END) = 0
           AND NOT (uptime_delta < 0)
           AND lower(trim(admin_status, ' ')) = 'up', false) AS flat
  FROM poll_deltas WHERE prev_poll_ts IS NOT NULL
), marked AS (
  SELECT *, row_number() OVER (PARTITION BY device_id, interface_id ORDER BY poll_ts, poll_id NULLS FIRST)
          - row_number() OVER (PARTITION BY device_id, interface_id, flat ORDER BY poll_ts, poll_id NULLS FIRST) AS grp
  FROM rows
)
SELECT device_id, interface_id, min(bucket_start) AS run_start, max(bucket_start) AS run_last, count(*) AS intervals
FROM marked WHERE flat GROUP BY device_id, interface_id, grp HAVING count(*) >= 3""")


def traffic_since_reboot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per interface, bytes carried since its last detected reboot."""
    inputs = Inputs(spark, data_dir)
    if inputs.short_series:
        return reports.traffic_since_reboot(inputs.traffic_once, slice_seconds=0)
    return reports.traffic_since_reboot(written_once(inputs.traffic, "traffic"))


TRAFFIC_SINCE_REBOOT_SQL = with_ctes(INTERVAL_CHAIN_SQL, """
, last AS (
  SELECT device_id, interface_id, max(CASE WHEN reboot_flag THEN bucket_start END) AS last_reboot
  FROM intervals GROUP BY ALL
)
SELECT l.device_id, l.interface_id, l.last_reboot,
       count(i.bucket_start) AS intervals_since,
       CAST(coalesce(sum(i.in_octets_delta), 0) AS BIGINT) AS in_octets_since,
       CAST(coalesce(sum(i.out_octets_delta), 0) AS BIGINT) AS out_octets_since
FROM last l LEFT JOIN intervals i
  ON i.device_id = l.device_id AND i.interface_id = l.interface_id
 AND (l.last_reboot IS NULL OR i.bucket_start > l.last_reboot)
GROUP BY l.device_id, l.interface_id, l.last_reboot""")


def device_reboots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detected device restarts, with how many interfaces showed each."""
    return reports.device_reboots(Inputs(spark, data_dir).traffic)


DEVICE_REBOOTS_SQL = with_ctes(INTERVAL_CHAIN_SQL, """
SELECT device_id, bucket_start, count(DISTINCT interface_id) AS interfaces
FROM intervals WHERE reboot_flag GROUP BY device_id, bucket_start""")


def device_boots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every boot of each device, from the uptimes of all its interfaces."""
    return boots.device_boots(Inputs(spark, data_dir).clean_polls)


DEVICE_BOOTS_SQL = with_ctes((*POLL_CHAIN_SQL, """
told AS (
  SELECT device_id, interface_id, poll_ts, poll_ts - to_seconds(sys_uptime_s) AS up_since
  FROM clean_polls WHERE poll_ts IS NOT NULL AND sys_uptime_s BETWEEN 0 AND 42949672
), gaps AS (
  SELECT *, up_since - lag(up_since) OVER (PARTITION BY device_id ORDER BY up_since) <= INTERVAL 60 SECOND AS goes_on FROM told
), numbered AS (
  SELECT *, count(*) FILTER (WHERE goes_on IS NOT TRUE) OVER (PARTITION BY device_id ORDER BY up_since RANGE UNBOUNDED PRECEDING) AS nr FROM gaps
), starts AS (
  SELECT device_id, nr, min(up_since) AS start FROM numbered GROUP BY device_id, nr
), followed AS (
  SELECT *, abs(epoch(start) - epoch(lag(start) OVER (PARTITION BY device_id ORDER BY nr)) - 42949673) <= 60 AS rolled FROM starts
), boots AS (
  SELECT *, count(*) FILTER (WHERE rolled IS NOT TRUE) OVER (PARTITION BY device_id ORDER BY nr) AS boot FROM followed
)"""), """
SELECT device_id, min(up_since) AS boot_ts, min(poll_ts) AS first_poll_ts, max(poll_ts) AS last_poll_ts,
       count(*) AS polls, count(DISTINCT interface_id) AS interfaces
FROM numbered JOIN boots USING (device_id, nr) GROUP BY device_id, boot""")


def implausible_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intervals above rated capacity, or with deltas outside one 32-bit interval."""
    return reports.implausible_intervals(Inputs(spark, data_dir).intervals)


IMPLAUSIBLE_INTERVALS_SQL = with_ctes(INTERVAL_CHAIN_SQL, """
SELECT * FROM (
  SELECT device_id, interface_id, bucket_start, in_octets_delta, out_octets_delta, util_pct,
         coalesce(util_pct > 100, false) AS over_capacity,
         coalesce(in_octets_delta < 0 OR in_octets_delta >= 4294967296, false)
           OR coalesce(out_octets_delta < 0 OR out_octets_delta >= 4294967296, false) AS out_of_range
  FROM intervals)
WHERE over_capacity OR out_of_range""")


def suspect_wraps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wraps counted although uptime barely advanced: likely missed back-to-back restarts."""
    return reports.suspect_wraps(Inputs(spark, data_dir).traffic)


SUSPECT_WRAPS_SQL = with_ctes(POLL_CHAIN_SQL + (POLL_DELTAS_SQL,), """
SELECT device_id, interface_id, bucket_start, elapsed_s, uptime_gain_s, in_octets_delta FROM (
  SELECT device_id, interface_id, prev_poll_ts AS bucket_start,
         (epoch_us(poll_ts) - epoch_us(prev_poll_ts)) / 1e6 AS elapsed_s,
         uptime_delta AS uptime_gain_s,
         CASE WHEN uptime_delta < 0 THEN NULL WHEN raw_in < 0 THEN raw_in + 4294967296 ELSE raw_in END AS in_octets_delta,
         (raw_in < 0) AND NOT (uptime_delta < 0) AS wrap_flag
  FROM poll_deltas WHERE prev_poll_ts IS NOT NULL)
WHERE wrap_flag AND uptime_gain_s < 0.5 * elapsed_s""")


def elapsed_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interval rates over the real seconds between polls."""
    inputs = Inputs(spark, data_dir)
    return reports.elapsed_rates(enrich(inputs.traffic, inputs.clean_interfaces))


ELAPSED_RATE_INTERVALS_SQL = with_ctes(POLL_CHAIN_SQL + (CLEAN_INTERFACES_SQL, POLL_DELTAS_SQL), """
, rows AS (
  SELECT device_id, interface_id, prev_poll_ts AS bucket_start,
         (epoch_us(poll_ts) - epoch_us(prev_poll_ts)) / 1e6 AS elapsed_s,
         CASE WHEN uptime_delta < 0 THEN NULL WHEN raw_in < 0 THEN raw_in + 4294967296 ELSE raw_in END AS in_octets_delta,
         CASE WHEN uptime_delta < 0 THEN NULL WHEN raw_out < 0 THEN raw_out + 4294967296 ELSE raw_out END AS out_octets_delta
  FROM poll_deltas WHERE prev_poll_ts IS NOT NULL
)
SELECT r.device_id, r.interface_id, r.bucket_start, r.elapsed_s, r.in_octets_delta, r.out_octets_delta,
       r.in_octets_delta * 8 / r.elapsed_s / 1e6 AS in_mbps,
       r.out_octets_delta * 8 / r.elapsed_s / 1e6 AS out_mbps,
       r.in_octets_delta * 8 / r.elapsed_s / 1e6 / NULLIF(m.rated_mbps, 0) * 100 AS util_pct
FROM rows r LEFT JOIN clean_interfaces m ON m.device_id = r.device_id AND m.interface_id = r.interface_id""")


def multi_wrap_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interfaces fast enough to wrap a 32-bit counter more than once per poll."""
    inputs = Inputs(spark, data_dir)
    return reports.multi_wrap_risk(inputs.intervals, inputs.clean_interfaces)


MULTI_WRAP_RISK_SQL = with_ctes(INTERVAL_CHAIN_SQL, """
SELECT m.device_id, m.interface_id, m.rated_mbps, count(i.bucket_start) AS intervals, max(i.in_mbps) AS max_in_mbps,
       count(*) FILTER (WHERE i.in_octets_delta >= 3865470566) AS near_limit
FROM clean_interfaces m LEFT JOIN intervals i ON i.device_id = m.device_id AND i.interface_id = m.interface_id
WHERE m.rated_mbps >= 115
GROUP BY m.device_id, m.interface_id, m.rated_mbps""")


def multi_wrap_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """True traffic of links that may wrap more than once a poll, with the confidence of each interval."""
    inputs = Inputs(spark, data_dir)
    rows = enrich(inputs.traffic_once, inputs.clean_interfaces).withColumn("seconds", seconds_between("poll_ts", "prev_poll_ts"))
    rows = written_once(rows.select("device_id", "interface_id", "rated_mbps", "bucket_start", "seconds", "in_octets_delta", "out_octets_delta"), "timed-intervals")
    return wraps.restore_wraps(rows, wraps.usual_change_of(rows))


def approx_p95_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 95th-percentile inbound rate and utilisation per interface."""
    return reports.p95_inbound(Inputs(spark, data_dir).intervals)


def p95_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 95th-percentile inbound rate and utilisation per interface."""
    return reports.p95_inbound_exact(Inputs(spark, data_dir).intervals)


P95_UTILISATION_SQL = with_ctes(INTERVAL_CHAIN_SQL, """
, ranked AS (
  SELECT device_id, interface_id, rated_mbps, in_mbps,
         row_number() OVER (PARTITION BY device_id, interface_id, rated_mbps ORDER BY in_mbps) AS rn,
         count(*) OVER (PARTITION BY device_id, interface_id, rated_mbps) AS samples,
         max(in_mbps) OVER (PARTITION BY device_id, interface_id, rated_mbps) AS max_in_mbps
  FROM intervals WHERE in_mbps IS NOT NULL
)
SELECT device_id, interface_id, rated_mbps, samples, in_mbps AS p95_in_mbps,
       in_mbps / NULLIF(rated_mbps, 0) * 100 AS p95_util_pct, max_in_mbps
FROM ranked WHERE rn = CAST(ceil(0.95 * samples) AS BIGINT)""")


# Poll-based reports ----------------------------------------------------------------------


def counter_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known interface: wraps, reboots and peak utilisation straight from the clean polls."""
    inputs = Inputs(spark, data_dir)
    return reports.counter_health(inputs.clean_polls, inputs.clean_interfaces, slice_seconds=inputs.slice_seconds)


COUNTER_HEALTH_SQL = with_ctes(POLL_CHAIN_SQL + (CLEAN_INTERFACES_SQL, POLL_DELTAS_SQL), """
SELECT d.device_id, d.interface_id, m.rated_mbps,
       count(*) FILTER (WHERE raw_in < 0 AND uptime_delta >= 0) AS wraps,
       count(*) FILTER (WHERE uptime_delta < 0) AS reboots,
       CAST(round(CAST(max((CASE WHEN uptime_delta < 0 THEN NULL WHEN raw_in < 0 THEN raw_in + 4294967296 ELSE raw_in END)
                 * 8 / 300 / 1e6 / NULLIF(m.rated_mbps, 0) * 100) AS DECIMAL(38, 12)), 1) AS DOUBLE) AS peak_pct
FROM poll_deltas d JOIN clean_interfaces m ON m.device_id = d.device_id AND m.interface_id = d.interface_id
GROUP BY d.device_id, d.interface_id, m.rated_mbps
ORDER BY wraps DESC, peak_pct DESC NULLS LAST""")


def counter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Falling counters in the clean polls before correction, as wraps and reboots."""
    inputs = Inputs(spark, data_dir)
    return reports.counter_audit(inputs.clean_polls, slice_seconds=inputs.slice_seconds)


COUNTER_AUDIT_SQL = with_ctes(POLL_CHAIN_SQL + (POLL_DELTAS_SQL,), """
SELECT count(*) FILTER (WHERE raw_in < 0) AS neg_in,
       count(*) FILTER (WHERE raw_in < 0 AND uptime_delta >= 0) AS in_wraps,
       count(*) FILTER (WHERE uptime_delta < 0) AS reboots,
       count(*) FILTER (WHERE raw_out < 0) AS neg_out,
       count(*) FILTER (WHERE raw_out < 0 AND uptime_delta >= 0) AS out_wraps
FROM poll_deltas""")


def wraps_by_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per interface, inbound and outbound wraps and reboots from the clean polls."""
    inputs = Inputs(spark, data_dir)
    return reports.wraps_by_direction(inputs.clean_polls, slice_seconds=inputs.slice_seconds)


WRAPS_BY_DIRECTION_SQL = with_ctes(POLL_CHAIN_SQL + (POLL_DELTAS_SQL,), """
SELECT device_id, interface_id, count(*) AS polls,
       count(*) FILTER (WHERE raw_in < 0 AND uptime_delta >= 0) AS in_wraps,
       count(*) FILTER (WHERE raw_out < 0 AND uptime_delta >= 0) AS out_wraps,
       count(*) FILTER (WHERE uptime_delta < 0) AS reboots
FROM poll_deltas GROUP BY device_id, interface_id""")


def admin_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each interface's reported status flipped between up and down."""
    return reports.admin_status_changes(Inputs(spark, data_dir).clean_polls)


ADMIN_STATUS_CHANGES_SQL = with_ctes(POLL_CHAIN_SQL, """
, s AS (
  SELECT device_id, interface_id, poll_ts, lower(trim(admin_status, ' ')) AS status,
         lag(lower(trim(admin_status, ' '))) OVER (PARTITION BY device_id, interface_id
                                                   ORDER BY poll_ts, poll_id NULLS FIRST) AS prev_status
  FROM clean_polls WHERE poll_ts IS NOT NULL AND admin_status IS NOT NULL
)
SELECT device_id, interface_id, count(*) FILTER (WHERE status <> prev_status) AS changes,
       count(*) FILTER (WHERE status = 'down') AS down_polls,
       min(CASE WHEN status = 'down' THEN poll_ts END) AS first_down
FROM s GROUP BY device_id, interface_id HAVING count(*) FILTER (WHERE status <> prev_status) > 0""")


def poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps longer than one and a half poll periods between consecutive polls."""
    return reports.poll_gaps(Inputs(spark, data_dir).clean_polls)


POLL_GAPS_SQL = with_ctes(POLL_CHAIN_SQL, """
SELECT device_id, interface_id, gap_start, gap_end, gap_s, CAST(floor(gap_s / 300 + 0.5) - 1 AS BIGINT) AS missed_slots
FROM (SELECT device_id, interface_id,
             lag(poll_ts) OVER w AS gap_start, poll_ts AS gap_end,
             (epoch_us(poll_ts) - epoch_us(lag(poll_ts) OVER w)) / 1e6 AS gap_s
      FROM clean_polls WHERE poll_ts IS NOT NULL
      WINDOW w AS (PARTITION BY device_id, interface_id ORDER BY poll_ts, poll_id NULLS FIRST))
WHERE gap_s > 450""")


def series_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every interface series in the clean polls, with counts, time range and master status."""
    inputs = Inputs(spark, data_dir)
    return reports.series_inventory(inputs.clean_polls, inputs.clean_interfaces)


SERIES_INVENTORY_SQL = with_ctes(POLL_CHAIN_SQL + (CLEAN_INTERFACES_SQL,), """
SELECT p.device_id, p.interface_id, count(*) AS polls, min(poll_ts) AS first_ts, max(poll_ts) AS last_ts,
       bool_or(m.device_id IS NOT NULL) AS in_master
FROM clean_polls p LEFT JOIN (SELECT DISTINCT device_id, interface_id FROM clean_interfaces) m
  ON m.device_id = p.device_id AND m.interface_id = p.interface_id
GROUP BY p.device_id, p.interface_id""")


def unmatched_polled_interfaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interfaces that send polls but have no master row."""
    inputs = Inputs(spark, data_dir)
    return reports.unmatched_polled_interfaces(inputs.clean_polls, inputs.clean_interfaces)


UNMATCHED_POLLED_INTERFACES_SQL = with_ctes(POLL_CHAIN_SQL + (CLEAN_INTERFACES_SQL,), """
SELECT device_id, interface_id, count(*) AS polls, min(poll_ts) AS first_ts, max(poll_ts) AS last_ts
FROM clean_polls p
WHERE NOT EXISTS (SELECT 1 FROM clean_interfaces m WHERE m.device_id = p.device_id AND m.interface_id = p.interface_id)
GROUP BY device_id, interface_id""")


def silent_master_interfaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interfaces on the books that never answered a poll."""
    inputs = Inputs(spark, data_dir)
    return reports.silent_master_interfaces(inputs.clean_polls, inputs.clean_interfaces)


SILENT_MASTER_INTERFACES_SQL = with_ctes(POLL_CHAIN_SQL + (CLEAN_INTERFACES_SQL,), """
SELECT device_id, interface_id, site, role, rated_mbps FROM clean_interfaces m
WHERE NOT EXISTS (SELECT 1 FROM clean_polls p WHERE m.device_id = p.device_id AND m.interface_id = p.interface_id)""")


def speed_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interfaces whose reported speed disagrees with the rated capacity."""
    inputs = Inputs(spark, data_dir)
    return reports.speed_mismatch(inputs.clean_polls, inputs.clean_interfaces)


SPEED_MISMATCH_SQL = with_ctes(POLL_CHAIN_SQL + (CLEAN_INTERFACES_SQL,), """
, bad AS (
  SELECT p.device_id, p.interface_id, m.rated_mbps, p.if_speed_mbps, count(*) AS n
  FROM clean_polls p JOIN clean_interfaces m ON m.device_id = p.device_id AND m.interface_id = p.interface_id
  WHERE p.if_speed_mbps IS NOT NULL AND p.if_speed_mbps <> 0 AND m.rated_mbps IS NOT NULL
    AND p.if_speed_mbps <> m.rated_mbps
  GROUP BY ALL
)
SELECT device_id, interface_id, rated_mbps, if_speed_mbps AS reported_mbps,
       CAST(sum(n) OVER (PARTITION BY device_id, interface_id, rated_mbps) AS BIGINT) AS mismatched_polls
FROM bad
QUALIFY row_number() OVER (PARTITION BY device_id, interface_id, rated_mbps ORDER BY n DESC, if_speed_mbps ASC) = 1""")


def expected_poll_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per known interface and scheduled poll time of the day."""
    from octetflow.operators.series import time_grid

    dim = Inputs(spark, data_dir).clean_interfaces.select("device_id", "interface_id")
    return time_grid(dim, DAY_START, DAY_SLOTS, 300)


EXPECTED_POLL_GRID_SQL = with_ctes((CLEAN_INTERFACES_SQL,), """
SELECT device_id, interface_id, CAST(k AS INTEGER) AS slot,
       TIMESTAMP '2026-03-02 00:00:00' + to_seconds(300 * k) AS slot_ts
FROM clean_interfaces, range(288) t(k)""")


def missed_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scheduled slot in which a known interface returned no clean poll."""
    inputs = Inputs(spark, data_dir)
    return reports.missed_polls(inputs.clean_polls, inputs.clean_interfaces, DAY_START, DAY_SLOTS)


_COVERED_SLOTS_SQL = """
, covered AS (
  SELECT device_id, interface_id, CAST(floor((epoch_us(poll_ts) - epoch_us(TIMESTAMP '2026-03-02 00:00:00')) / 300000000) AS INTEGER) AS slot,
         max(CASE WHEN lower(trim(admin_status, ' ')) = 'up' THEN 1 ELSE 0 END) AS up
  FROM clean_polls WHERE poll_ts IS NOT NULL
  GROUP BY ALL
), grid AS (
  SELECT device_id, interface_id, CAST(k AS INTEGER) AS slot,
         TIMESTAMP '2026-03-02 00:00:00' + to_seconds(300 * k) AS slot_ts
  FROM clean_interfaces, range(288) t(k)
)"""

MISSED_POLLS_SQL = with_ctes(POLL_CHAIN_SQL + (CLEAN_INTERFACES_SQL,), _COVERED_SLOTS_SQL + """
SELECT g.device_id, g.interface_id, g.slot, g.slot_ts FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM covered c WHERE c.device_id = g.device_id AND c.interface_id = g.interface_id
                  AND c.slot = g.slot)""")


def interface_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the day's scheduled polls each known interface answered, and answered up."""
    inputs = Inputs(spark, data_dir)
    return reports.interface_availability(inputs.clean_polls, inputs.clean_interfaces, DAY_START, DAY_SLOTS)


INTERFACE_AVAILABILITY_SQL = with_ctes(POLL_CHAIN_SQL + (CLEAN_INTERFACES_SQL,), _COVERED_SLOTS_SQL + """
SELECT m.device_id, m.interface_id, count(c.slot) AS polled_slots, count(*) FILTER (WHERE c.up = 1) AS up_slots,
       100.0 * count(c.slot) / 288 AS availability_pct, 100.0 * count(*) FILTER (WHERE c.up = 1) / 288 AS up_pct
FROM clean_interfaces m LEFT JOIN (SELECT * FROM covered WHERE slot >= 0 AND slot < 288) c
  ON c.device_id = m.device_id AND c.interface_id = m.interface_id
GROUP BY m.device_id, m.interface_id""")


def unwrapped_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each interface's running byte totals from corrected deltas, free of wraps."""
    inputs = Inputs(spark, data_dir)
    return reports.unwrapped_counters(inputs.clean_polls, slice_seconds=inputs.slice_seconds)


UNWRAPPED_COUNTERS_SQL = with_ctes(POLL_CHAIN_SQL, """
, d AS (
  SELECT device_id, interface_id, poll_ts, poll_id,
         in_octets - lag(in_octets) OVER w AS raw_in, out_octets - lag(out_octets) OVER w AS raw_out,
         sys_uptime_s - lag(sys_uptime_s) OVER w AS up_d
  FROM clean_polls WHERE poll_ts IS NOT NULL
  WINDOW w AS (PARTITION BY device_id, interface_id ORDER BY poll_ts, poll_id NULLS FIRST)
)
SELECT device_id, interface_id, poll_ts,
       CAST(sum(coalesce(CASE WHEN up_d < 0 THEN NULL WHEN raw_in < 0 THEN raw_in + 4294967296 ELSE raw_in END, 0))
            OVER w AS BIGINT) AS total_in,
       CAST(sum(coalesce(CASE WHEN up_d < 0 THEN NULL WHEN raw_out < 0 THEN raw_out + 4294967296 ELSE raw_out END, 0))
            OVER w AS BIGINT) AS total_out
FROM d
WINDOW w AS (PARTITION BY device_id, interface_id ORDER BY poll_ts, poll_id NULLS FIRST
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""")



def totals_since_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each interface's running byte totals, counted from its last detected restart on."""
    inputs = Inputs(spark, data_dir)
    totals = reports.counter_totals(inputs.clean_polls, slice_seconds=inputs.slice_seconds)
    kept = totals.select("device_id", "interface_id", "poll_ts", "poll_id", "total_in", "total_out", "reboot_flag")
    return reports.totals_since_restart(written_once(kept, "counter-totals"))


TOTALS_SINCE_RESTART_SQL = with_ctes(POLL_CHAIN_SQL, """
, d AS (
  SELECT device_id, interface_id, poll_ts, poll_id,
         in_octets - lag(in_octets) OVER w AS raw_in, out_octets - lag(out_octets) OVER w AS raw_out,
         sys_uptime_s - lag(sys_uptime_s) OVER w AS up_d, row_number() OVER w AS place
  FROM clean_polls WHERE poll_ts IS NOT NULL
  WINDOW w AS (PARTITION BY device_id, interface_id ORDER BY poll_ts, poll_id NULLS FIRST)
), restarts AS (
  SELECT device_id, interface_id, max(place) AS marker FROM d WHERE up_d < 0 GROUP BY ALL
)
SELECT d.device_id, d.interface_id, d.poll_ts,
       CAST(sum(CASE WHEN marker IS NOT NULL AND place <= marker AND after THEN 0
                     WHEN up_d < 0 THEN 0 WHEN raw_in < 0 THEN raw_in + 4294967296 ELSE coalesce(raw_in, 0) END) OVER w AS BIGINT) AS since_in,
       CAST(sum(CASE WHEN marker IS NOT NULL AND place <= marker AND after THEN 0
                     WHEN up_d < 0 THEN 0 WHEN raw_out < 0 THEN raw_out + 4294967296 ELSE coalesce(raw_out, 0) END) OVER w AS BIGINT) AS since_out,
       after AS restarted
FROM (SELECT d.*, marker, coalesce(place >= marker, false) AS after
      FROM d LEFT JOIN restarts r ON d.device_id = r.device_id AND d.interface_id = r.interface_id) d
WINDOW w AS (PARTITION BY device_id, interface_id, after ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""")

def approx_series_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct polled interfaces per site."""
    inputs = Inputs(spark, data_dir)
    return reports.distinct_series_per_site(inputs.clean_polls, inputs.clean_interfaces)
