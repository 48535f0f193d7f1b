"""The standard chain from a data folder's raw tables to clean polls, interfaces and intervals.

Raw scans, typing and hashing are lazy. Clean polls are written once in a job's run and
read back, because differencing reads them twice. The dimension's keys are checked before any join uses it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from octetflow.functions.hashing import row_hash
from octetflow.operators import clean, intervals
from octetflow.operators.series import slices_for
from octetflow.schemas import MASTER_COLUMNS, POLL_COLUMNS, SERIES_KEYS
from octetflow.sources import tables
from octetflow.sources.store import written_once


class Inputs:
    """Raw tables of one data folder and the clean tables derived from them."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, name: str) -> DataFrame:
        return tables.read_raw(self.spark, self.data_dir, name)

    def raw_polls(self, name: str) -> DataFrame:
        return self.raw(name).select(*POLL_COLUMNS)

    @cached_property
    def ranked_polls(self) -> DataFrame:
        """Both poll landings with ``landing`` (0 first) and ``row_hash``, repeats kept."""
        parts = [
            self.raw_polls(name).withColumn("landing", F.lit(rank))
            for rank, name in enumerate(tables.POLL_LANDINGS)
        ]
        both = parts[0].unionByName(parts[1])
        return both.withColumn("row_hash", row_hash(POLL_COLUMNS))

    @cached_property
    def typed_polls(self) -> DataFrame:
        """Every raw poll row of both landings, typed, not deduplicated."""
        return clean.type_polls(self.ranked_polls)

    @cached_property
    def first_polls(self) -> DataFrame:
        """The clean polls before they are written, for jobs that read them once."""
        return clean.clean_polls(self.ranked_polls, order_by=("landing", "row_hash"))

    @cached_property
    def clean_polls(self) -> DataFrame:
        return written_once(self.first_polls, "clean-polls")

    @cached_property
    def raw_master(self) -> DataFrame:
        return self.raw(tables.MASTER).select(*MASTER_COLUMNS)

    @cached_property
    def clean_interfaces(self) -> DataFrame:
        """The interface dimension, after checking that trimmed key pairs are unique."""
        dim = clean.clean_dimension(self.raw_master)
        clean.require_unique_keys(dim)
        return dim

    @cached_property
    def slice_seconds(self) -> int:
        """How the series of the clean polls are cut for differencing; 0 where all are short."""
        return slices_for(self.clean_polls)

    @cached_property
    def intervals(self) -> DataFrame:
        return intervals.counter_intervals(self.clean_polls, self.clean_interfaces, slice_seconds=self.slice_seconds)

    @cached_property
    def traffic(self) -> DataFrame:
        """Intervals from polls alone, without site, role or capacity; the master is not read."""
        return intervals.interval_rows(self.clean_polls, slice_seconds=self.slice_seconds)

    @cached_property
    def short_series(self) -> bool:
        """Whether a task can order any series whole. Cleaning only drops polls, so counting the raw ones is enough."""
        first, second = (self.raw_polls(name).select(*SERIES_KEYS) for name in tables.POLL_LANDINGS)
        return not slices_for(first.unionByName(second))

    @cached_property
    def traffic_once(self) -> DataFrame:
        """The same as ``traffic``, for jobs that read it once: the polls of short series are not stored on the way."""
        return intervals.interval_rows(self.first_polls, slice_seconds=0) if self.short_series else self.traffic


# DuckDB statements of the same chain, used to test the Spark plans. Each constant is
# a list of common table expressions over views named after the raw tables.

# Both poll landings with their landing order and row hash.
HASHED_POLLS_SQL = """
hashed_polls AS (
  SELECT *, sha256(concat_ws('||',
      coalesce(device_id, '<null>'), coalesce(interface_id, '<null>'), coalesce(poll_ts, '<null>'),
      coalesce(in_octets, '<null>'), coalesce(out_octets, '<null>'), coalesce(if_speed_mbps, '<null>'),
      coalesce(admin_status, '<null>'), coalesce(sys_uptime_s, '<null>'), coalesce(poll_id, '<null>'))) AS row_hash
  FROM (
    SELECT device_id, interface_id, poll_ts, in_octets, out_octets, if_speed_mbps, admin_status,
           sys_uptime_s, poll_id, 0 AS landing FROM if_polls
    UNION ALL
    SELECT device_id, interface_id, poll_ts, in_octets, out_octets, if_speed_mbps, admin_status,
           sys_uptime_s, poll_id, 1 AS landing FROM if_polls_late
  )
)"""

# Every landed poll typed under the cleaning rules, repeats kept.
TYPED_POLLS_SQL = """
typed_polls AS (
  SELECT device_id, interface_id,
    CASE WHEN regexp_full_match(poll_ts,
           '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?')
         THEN CASE WHEN regexp_matches(poll_ts, '(Z|[+-][0-9]{2}:[0-9]{2})$')
                   THEN timezone('UTC', TRY_CAST(poll_ts AS TIMESTAMPTZ))
                   ELSE TRY_CAST(poll_ts AS TIMESTAMP) END
    END AS poll_ts,
    CASE WHEN regexp_full_match(in_octets, '[+-]?[0-9]+') THEN TRY_CAST(in_octets AS BIGINT) END AS in_octets,
    CASE WHEN regexp_full_match(out_octets, '[+-]?[0-9]+') THEN TRY_CAST(out_octets AS BIGINT) END AS out_octets,
    CASE WHEN regexp_full_match(if_speed_mbps, '[+-]?[0-9]+') THEN TRY_CAST(if_speed_mbps AS INTEGER) END AS if_speed_mbps,
    admin_status,
    CASE WHEN regexp_full_match(sys_uptime_s, '[+-]?[0-9]+') THEN TRY_CAST(sys_uptime_s AS BIGINT) END AS sys_uptime_s,
    poll_id, landing, row_hash
  FROM hashed_polls
)"""

# One row per poll_id: first landing, then lowest row hash.
CLEAN_POLLS_SQL = """
clean_polls AS (
  SELECT device_id, interface_id, poll_ts, in_octets, out_octets, if_speed_mbps, admin_status, sys_uptime_s, poll_id
  FROM typed_polls
  QUALIFY row_number() OVER (PARTITION BY poll_id ORDER BY landing, row_hash) = 1
)"""

# The interface dimension: keys trimmed of spaces, capacity typed.
CLEAN_INTERFACES_SQL = """
clean_interfaces AS (
  SELECT trim(device_id, ' ') AS device_id, trim(interface_id, ' ') AS interface_id, site,
         CASE WHEN regexp_full_match(rated_mbps, '[+-]?[0-9]+') THEN TRY_CAST(rated_mbps AS INTEGER) END AS rated_mbps,
         role
  FROM if_master
)"""

# Each clean poll with raw deltas against its predecessor in the series.
POLL_DELTAS_SQL = """
poll_deltas AS (
  SELECT *,
    lag(poll_ts) OVER w AS prev_poll_ts,
    lag(sys_uptime_s) OVER w AS prev_sys_uptime_s,
    in_octets - lag(in_octets) OVER w AS raw_in,
    out_octets - lag(out_octets) OVER w AS raw_out,
    sys_uptime_s - lag(sys_uptime_s) OVER w AS uptime_delta
  FROM clean_polls
  WINDOW w AS (PARTITION BY device_id, interface_id ORDER BY poll_ts ASC NULLS FIRST, poll_id ASC NULLS FIRST)
)"""

# Interval rows with flags and corrected deltas, before the dimension join.
INTERVAL_ROWS_SQL = """
interval_rows AS (
  SELECT *,
    CASE WHEN uptime_delta < 0 THEN NULL WHEN raw_in < 0 THEN raw_in + 4294967296 ELSE raw_in END AS in_octets_delta,
    CASE WHEN uptime_delta < 0 THEN NULL WHEN raw_out < 0 THEN raw_out + 4294967296 ELSE raw_out END AS out_octets_delta,
    uptime_delta < 0 AS reboot_flag,
    (raw_in < 0) AND NOT (uptime_delta < 0) AS wrap_flag,
    prev_poll_ts AS bucket_start
  FROM poll_deltas
  WHERE prev_poll_ts IS NOT NULL
)"""

# The interval table.
INTERVALS_SQL = """
intervals AS (
  SELECT r.device_id, r.interface_id, m.site, m.role, m.rated_mbps, r.bucket_start,
         r.in_octets_delta, r.out_octets_delta,
         r.in_octets_delta * 8 / 300 / 1e6 AS in_mbps,
         r.out_octets_delta * 8 / 300 / 1e6 AS out_mbps,
         r.in_octets_delta * 8 / 300 / 1e6 / NULLIF(m.rated_mbps, 0) * 100 AS util_pct,
         r.wrap_flag, r.reboot_flag
  FROM interval_rows r LEFT JOIN clean_interfaces m
    ON m.device_id = r.device_id AND m.interface_id = r.interface_id
)"""

POLL_CHAIN_SQL = (HASHED_POLLS_SQL, TYPED_POLLS_SQL, CLEAN_POLLS_SQL)
INTERVAL_CHAIN_SQL = (*POLL_CHAIN_SQL, CLEAN_INTERFACES_SQL, POLL_DELTAS_SQL, INTERVAL_ROWS_SQL, INTERVALS_SQL)


def with_ctes(ctes: tuple[str, ...], body: str) -> str:
    """A DuckDB statement: the given common table expressions, then ``body``."""
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n" + body.strip()
