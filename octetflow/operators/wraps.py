"""True traffic of links that wrap their 32-bit counters more than once between two polls.

Two readings tell the bytes between them only up to a multiple of 2^32. The capacity bounds that multiple, and traffic
changes from poll to poll by a factor near one, far less than a wrong multiple would make it. So the multiples of a day are chosen
together: dynamic programming along the intervals finds the likeliest sequence, and how sure each choice is. Where traffic
jumps by half a wrap or more from poll to poll (57 Mbit/s at five minutes), nothing can tell, and the confidence is low.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from octetflow.functions.counters import COUNTER_MODULUS
from octetflow.operators.series import slice_of
from octetflow.schemas import SERIES_KEYS

#: Share of changes between neighbouring rates that are bursts, of any size.
BURSTS = 0.01
#: The spread of changes where there is no slow link to measure it on.
UNMEASURED_CHANGE = 0.25
#: Rates below this many Mbit/s count as equally idle.
IDLE_MBPS = 0.1
RESTORED = (
    "device_id string, interface_id string, rated_mbps int, direction string, bucket_start long, seconds double, "
    "octets_delta long, extra_wraps int, octets long, mbps double, confidence double"
)


def likeliest_wraps(octets: np.ndarray, seconds: np.ndarray, rated_mbps: float, usual_change: float) -> tuple[np.ndarray, np.ndarray]:
    """Full wraps to add to each interval's octets, and the probability of each choice given all intervals.

    A rate follows the one before by a factor whose logarithm is spread around 0 by ``usual_change``, apart from bursts.
    """
    own, level = [], []
    for known, length in zip(octets, seconds):
        # An interval has as many choices as its link can carry full wraps in it, so a long gap has many and its neighbours few.
        most = max(1, int((rated_mbps * 1e6 / 8 * length - known) // COUNTER_MODULUS) + 1)
        level.append(np.log((known + np.arange(most) * float(COUNTER_MODULUS)) * 8 / length / 1e6 + IDLE_MBPS))
        # A density over rates, not over their logarithms: without this, ever higher rates would look ever steadier.
        own.append(-level[-1])
    changes = ((after[None, :] - before[:, None]) / usual_change for before, after in zip(level, level[1:]))
    steps = [np.log(np.exp(-(change**2) / 2) / usual_change + BURSTS) for change in changes]
    best, forward, backward, came_from = [own[0]], [own[0]], [np.zeros(len(own[-1]))], []
    for step, here in zip(steps, own[1:]):
        reached = best[-1][:, None] + step
        came_from.append(reached.argmax(axis=0))
        best.append(reached.max(axis=0) + here)
        forward.append(np.logaddexp.reduce(forward[-1][:, None] + step, axis=0) + here)
    for step, here in zip(reversed(steps), own[:0:-1]):
        backward.append(np.logaddexp.reduce(step + (here + backward[-1])[None, :], axis=1))
    chosen = [int(best[-1].argmax())]
    for before in reversed(came_from):
        chosen.append(int(before[chosen[-1]]))
    together = [a + b for a, b in zip(forward, reversed(backward))]
    sure = [np.exp(t[k] - np.logaddexp.reduce(t)) for t, k in zip(together, reversed(chosen))]
    return np.array(chosen[::-1]), np.minimum(sure, 1.0)


def _fast() -> Column:
    """Whether the link can carry 2^32 bytes in the interval."""
    return F.col("rated_mbps") * 1e6 / 8 * F.col("seconds") >= COUNTER_MODULUS


def usual_change_of(intervals: DataFrame) -> float:
    """How much the logarithm of a rate changes between neighbouring intervals, as its spread on links that cannot wrap twice.

    Takes the median change, which bursts do not move. Without such links it is ``UNMEASURED_CHANGE``.
    """
    slow = intervals.where(~_fast() & (F.col("in_octets_delta") > 0) & (F.col("seconds") > 0))
    rate = F.ln(F.col("in_octets_delta") / F.col("seconds"))
    in_order = Window.partitionBy(*SERIES_KEYS, slice_of("bucket_start")).orderBy("bucket_start")
    changes = slow.select(F.abs(rate - F.lag(rate).over(in_order)).alias("change"))
    middle = changes.agg(F.percentile_approx("change", 0.5)).first()[0]
    return middle / 0.6745 if middle else UNMEASURED_CHANGE


def restore_wraps(intervals: DataFrame, usual_change: float) -> DataFrame:
    """Restored traffic of every interval and direction on links fast enough to wrap more than once a poll.

    ``intervals`` holds the one-wrap deltas, the real ``seconds`` between the polls and ``rated_mbps``. Intervals without a
    delta, as after a reboot, are left out, and so are links that cannot carry 2^32 bytes in any of their intervals. Each
    UTC day of a link is solved on its own, so no task holds more than a day of one link.
    """
    both = F.inline(F.array(*[F.struct(F.lit(d).alias("direction"), F.col(f"{d}_octets_delta").alias("octets_delta")) for d in ("in", "out")]))
    sides = intervals.select(*SERIES_KEYS, "rated_mbps", "bucket_start", "seconds", both).where("octets_delta IS NOT NULL AND seconds > 0")
    fast = sides.where(_fast()).select(*SERIES_KEYS, slice_of("bucket_start").alias("_day")).distinct()
    daily = sides.withColumn("_day", slice_of("bucket_start")).join(fast, [*SERIES_KEYS, "_day"], "left_semi")
    # Times travel as numbers, which mean the same in every session time zone.
    daily = daily.withColumn("bucket_start", F.unix_micros("bucket_start"))

    def restore(day: pa.Table) -> pa.Table:
        day = day.sort_by([("bucket_start", "ascending"), ("octets_delta", "ascending")])
        octets, seconds = day["octets_delta"].to_numpy(), day["seconds"].to_numpy()
        wraps, sure = likeliest_wraps(octets, seconds, day["rated_mbps"][0].as_py(), usual_change)
        restored = octets + wraps * COUNTER_MODULUS
        columns = {name: day[name] for name in (*SERIES_KEYS, "rated_mbps", "direction", "bucket_start", "seconds", "octets_delta")}
        return pa.table(columns | {"extra_wraps": wraps.astype(np.int32), "octets": restored, "mbps": restored * 8 / seconds / 1e6, "confidence": sure})

    restored = daily.groupBy(*SERIES_KEYS, "direction", "_day").applyInArrow(restore, RESTORED)
    return restored.withColumn("bucket_start", F.timestamp_micros("bucket_start"))
