"""Boots of a device, worked out from the uptimes that all its interfaces report.

An uptime tells when the device booted, whatever the interface and however long ago the poll before was. So a quick
second restart shows even if no uptime falls, and the uptime counter's own rollover does not look like a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Seconds after which the uptime counter starts again from 0: it holds hundredths of a second in 32 bits.
UPTIME_ROLLOVER_S = 42_949_673
#: Boot times that lie no further apart belong to one boot; clocks and polls are not exact.
TOLERANCE_S = 60
SECOND = 1_000_000


def device_boots(polls: DataFrame, tolerance_s: int = TOLERANCE_S) -> DataFrame:
    """One row for each device and boot: when it was, the polls that tell of it, and their interfaces.

    Polls without a time or a plausible uptime tell nothing. A boot one counter rollover after the boot before it is that same boot.
    A device's polls are first summed by interface and boot time, of which a boot has few, so that
    no task sees all polls of a large device.
    """
    timed = polls.where(F.col("poll_ts").isNotNull() & F.col("sys_uptime_s").between(0, UPTIME_ROLLOVER_S - 1))
    told = timed.withColumn("_boot", F.unix_micros("poll_ts") - F.col("sys_uptime_s") * SECOND)
    sums = told.groupBy("device_id", "interface_id", "_boot").agg(
        F.min("poll_ts").alias("first_poll_ts"), F.max("poll_ts").alias("last_poll_ts"), F.count(F.lit(1)).alias("polls")
    )
    times = sums.select("device_id", "_boot").distinct()
    in_order = Window.partitionBy("device_id").orderBy("_boot")
    gap = F.col("_boot") - F.lag("_boot").over(in_order)
    new = times.withColumn("_start", F.when(gap.isNull() | (gap > tolerance_s * SECOND), F.col("_boot")))
    new = new.withColumn("_start", F.last("_start", ignorenulls=True).over(in_order))
    # The start before this boot's own one, on all of its rows.
    starts = new.select("device_id", "_start").distinct()
    by_start = Window.partitionBy("device_id").orderBy("_start")
    off = F.abs(F.col("_start") - F.lag("_start").over(by_start) - UPTIME_ROLLOVER_S * SECOND)
    starts = starts.withColumn("boot", F.when(off.isNull() | (off > tolerance_s * SECOND), F.col("_start")))
    starts = starts.withColumn("boot", F.last("boot", ignorenulls=True).over(by_start))
    boots = new.join(starts, ["device_id", "_start"]).select("device_id", "_boot", "boot")
    return (
        sums.join(boots, ["device_id", "_boot"])
        .groupBy("device_id", "boot", "interface_id")
        .agg(F.min("first_poll_ts").alias("first_poll_ts"), F.max("last_poll_ts").alias("last_poll_ts"), F.sum("polls").alias("polls"))
        .groupBy("device_id", F.timestamp_micros("boot").alias("boot_ts"))
        .agg(F.min("first_poll_ts").alias("first_poll_ts"), F.max("last_poll_ts").alias("last_poll_ts"), F.sum("polls").alias("polls"), F.count("interface_id").alias("interfaces"))
    )
