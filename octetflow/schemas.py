"""Column lists and schemas of the raw and cleaned tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

SERIES_KEYS = ("device_id", "interface_id")

# The nine columns of a raw poll, in table order; every one is text when landed.
POLL_COLUMNS = (
    "device_id",
    "interface_id",
    "poll_ts",
    "in_octets",
    "out_octets",
    "if_speed_mbps",
    "admin_status",
    "sys_uptime_s",
    "poll_id",
)

# The five columns of the raw interface master, in table order.
MASTER_COLUMNS = ("device_id", "interface_id", "site", "rated_mbps", "role")

LINEAGE_COLUMNS = ("source_file", "ingested_at", "row_hash")

RAW_POLLS = StructType([StructField(c, StringType()) for c in POLL_COLUMNS])
RAW_MASTER = StructType([StructField(c, StringType()) for c in MASTER_COLUMNS])
RAW_STAGED = StructType([StructField("stage_file", StringType())] + list(RAW_POLLS.fields))

CLEAN_POLLS = StructType(
    [
        StructField("device_id", StringType()),
        StructField("interface_id", StringType()),
        StructField("poll_ts", TimestampType()),
        StructField("in_octets", LongType()),
        StructField("out_octets", LongType()),
        StructField("if_speed_mbps", IntegerType()),
        StructField("admin_status", StringType()),
        StructField("sys_uptime_s", LongType()),
        StructField("poll_id", StringType()),
    ]
)

# The warehouse keeps poll times without a zone.
STAGED_POLLS = StructType(
    [
        StructField(f.name, TimestampNTZType()) if f.name == "poll_ts" else f
        for f in CLEAN_POLLS.fields
    ]
)

CLEAN_INTERFACES = StructType(
    [
        StructField("device_id", StringType()),
        StructField("interface_id", StringType()),
        StructField("site", StringType()),
        StructField("rated_mbps", IntegerType()),
        StructField("role", StringType()),
    ]
)

INTERVALS = StructType(
    [
        StructField("device_id", StringType()),
        StructField("interface_id", StringType()),
        StructField("site", StringType()),
        StructField("role", StringType()),
        StructField("rated_mbps", IntegerType()),
        StructField("bucket_start", TimestampType()),
        StructField("in_octets_delta", LongType()),
        StructField("out_octets_delta", LongType()),
        StructField("in_mbps", DoubleType()),
        StructField("out_mbps", DoubleType()),
        StructField("util_pct", DoubleType()),
        StructField("wrap_flag", BooleanType()),
        StructField("reboot_flag", BooleanType()),
    ]
)

INTERVAL_COLUMNS = tuple(f.name for f in INTERVALS.fields)
