"""Per-series window operators for time-ordered readings.

The central one is :func:`with_previous`, which gives every reading its predecessor in
the series. A plain ``lag`` over ``partitionBy(series)`` puts a whole series in one
task, which does not survive one very long or very hot series. Here each series is cut
into time slices; a slice's window sees its own readings plus the last reading of the
series' previous non-empty slice, carried forward. The result is exactly the global
``lag``, while no task holds more than one slice of one series.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from octetflow.functions.parsing import utc_timestamp
from octetflow.schemas import SERIES_KEYS

# Default slice: one UTC day. A task then holds at most one day of one series, which
# is bounded by the poll rate (288 readings at five-minute polling).
SLICE_SECONDS = 86400
# Readings of one series that a single task sorts with ease: a year at five-minute polling.
SHORT_SERIES = 105_120


def slices_for(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, short: int = SHORT_SERIES) -> int:
    """The slice length that ``df`` needs: 0, one window per series, where no series has more than ``short`` readings.

    Counts the readings of each series, so ``df`` should be stored. Either way gives the same result; whole series
    are shuffled and sorted once, slices several times.
    """
    longest = df.groupBy(*keys).count().agg(F.max("count")).first()[0]
    return 0 if (longest or 0) <= short else SLICE_SECONDS


def slice_of(ts: str | Column, slice_seconds: int = SLICE_SECONDS) -> Column:
    """Slice number of a timestamp (NULL for a NULL time)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(ts) / F.lit(slice_seconds * 1_000_000)).cast("bigint")


def with_previous(
    df: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    ts: str = "poll_ts",
    tiebreak: str = "poll_id",
    columns: Sequence[str] = (),
    prefix: str = "prev_",
    slice_seconds: int = SLICE_SECONDS,
    id_prefix: int = 6,
) -> DataFrame:
    """Add ``prev_<c>`` for ``ts``, ``tiebreak`` and each of ``columns``.

    Order within a series is ``ts`` with NULLs first, then ``tiebreak`` with NULLs
    first, so readings without a time come first and a series' first reading has
    NULL predecessors. ``ts`` must be a timestamp.

    Readings without a time are ordered by ``tiebreak`` alone; when it is text they are
    sliced by its first ``id_prefix`` characters, which keeps their order, so even a
    series whose readings all lack a time is split across tasks.
    """
    keys = list(keys)
    carried_cols = list(dict.fromkeys([ts, tiebreak, *columns]))
    major, minor, carried_flag = "_slice", "_subslice", "_carried"
    text_tiebreak = isinstance(df.schema[tiebreak].dataType, StringType)
    untimed_part = F.substring(F.col(tiebreak), 1, id_prefix) if text_tiebreak else F.lit("")

    sliced = df.withColumns(
        {
            major: slice_of(ts, slice_seconds),
            minor: F.when(F.col(ts).isNull(), untimed_part).otherwise(F.lit("")),
            carried_flag: F.lit(False),
        }
    )
    slice_order = [F.col(major).asc_nulls_first(), F.col(minor).asc_nulls_first()]

    # Last reading of each (series, slice): a partial aggregation, one row per slice.
    last = sliced.groupBy(*keys, major, minor).agg(F.max(F.struct(*carried_cols)).alias("_last"))
    # Hand it to the series' next non-empty slice. This window sorts one row per slice.
    by_slice = Window.partitionBy(*keys).orderBy(*slice_order)
    carried = (
        last.withColumns({"_next": F.lead(major).over(by_slice), "_next_minor": F.lead(minor).over(by_slice)})
        .where(F.col("_next").isNotNull() | F.col("_next_minor").isNotNull())
        .select(*keys, F.col("_next").alias(major), F.col("_next_minor").alias(minor), "_last.*")
        .withColumn(carried_flag, F.lit(True))
    )

    combined = sliced.unionByName(carried, allowMissingColumns=True)
    w = Window.partitionBy(*keys, major, minor).orderBy(
        F.col(ts).asc_nulls_first(), F.col(tiebreak).asc_nulls_first()
    )
    prev = {f"{prefix}{c}": F.lag(c).over(w) for c in carried_cols}
    return combined.withColumns(prev).where(~F.col(carried_flag)).drop(major, minor, carried_flag)


NULL_SLICE = -(2**62)


def _slice_key(ts: str, slice_seconds: int) -> Column:
    """Slice number with readings without a time in one slice that sorts first."""
    return F.coalesce(slice_of(ts, slice_seconds), F.lit(NULL_SLICE).cast("bigint"))


def running_sum(
    df: DataFrame,
    values: dict[str, Column],
    keys: Sequence[str] = SERIES_KEYS,
    ts: str = "poll_ts",
    tiebreak: str = "poll_id",
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Add each ``values`` entry's cumulative sum per series, current row included.

    NULL adds zero. Each slice sums its own rows; the totals of earlier slices come
    from a small per-slice table, so a long series is never summed in one task. With
    ``slice_seconds`` of 0 each series is summed in one window.
    """
    keys = list(keys)
    if not slice_seconds:
        w = Window.partitionBy(*keys).orderBy(F.col(ts).asc_nulls_first(), F.col(tiebreak).asc_nulls_first())
        so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.withColumns({k: F.sum(F.coalesce(v.cast("bigint"), F.lit(0).cast("bigint"))).over(so_far) for k, v in values.items()})
    slice_col = "_slice"
    sliced = df.withColumn(slice_col, _slice_key(ts, slice_seconds)).withColumns(
        {f"_v_{k}": F.coalesce(v.cast("bigint"), F.lit(0).cast("bigint")) for k, v in values.items()}
    )
    within = (
        Window.partitionBy(*keys, slice_col)
        .orderBy(F.col(ts).asc_nulls_first(), F.col(tiebreak).asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    part = sliced.withColumns({f"_in_{k}": F.sum(f"_v_{k}").over(within) for k in values})
    totals = sliced.groupBy(*keys, slice_col).agg(*[F.sum(f"_v_{k}").alias(f"_t_{k}") for k in values])
    before = (
        Window.partitionBy(*keys).orderBy(slice_col).rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(
        *keys, slice_col, *[F.coalesce(F.sum(f"_t_{k}").over(before), F.lit(0)).alias(f"_o_{k}") for k in values]
    )
    joined = part.join(offsets, [*keys, slice_col], "left")
    result = joined.withColumns({k: F.col(f"_o_{k}") + F.col(f"_in_{k}") for k in values})
    helper = [slice_col] + [f"_{p}_{k}" for k in values for p in ("v", "in", "o")]
    return result.drop(*helper)


def runs(
    df: DataFrame,
    flag: Column,
    keys: Sequence[str] = SERIES_KEYS,
    ts: str = "bucket_start",
    tiebreak: str = "bucket_start",
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Flagged rows with ``run_no``: maximal runs of consecutive flagged rows share one.

    A run starts at a flagged row whose predecessor is missing or unflagged; the run
    number is the running count of starts, so grouping by (series, run_no) gives the
    runs. Built from :func:`with_previous` and :func:`running_sum`, both sliced unless
    ``slice_seconds`` is 0.
    """
    flagged = df.withColumn("_flag", F.coalesce(flag, F.lit(False)))
    if slice_seconds:
        with_prev = with_previous(flagged, keys, ts, tiebreak, ["_flag"], prefix="_prev", slice_seconds=slice_seconds)
    else:
        with_prev = with_previous_unsliced(flagged, keys, ts, tiebreak, ["_flag"], prefix="_prev")
    starts = with_prev.withColumn(
        "_start", F.col("_flag") & ~F.coalesce(F.col("_prev_flag"), F.lit(False))
    )
    drop = [c for c in starts.columns if c.startswith("_prev")]
    numbered = running_sum(starts.drop(*drop), {"run_no": F.col("_start").cast("int")}, keys, ts, tiebreak, slice_seconds)
    return numbered.where(F.col("_flag")).drop("_flag", "_start")


def with_previous_unsliced(
    df: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    ts: str = "poll_ts",
    tiebreak: str = "poll_id",
    columns: Sequence[str] = (),
    prefix: str = "prev_",
) -> DataFrame:
    """The same result as :func:`with_previous` from one window over whole series."""
    carried_cols = list(dict.fromkeys([ts, tiebreak, *columns]))
    w = Window.partitionBy(*keys).orderBy(F.col(ts).asc_nulls_first(), F.col(tiebreak).asc_nulls_first())
    return df.withColumns({f"{prefix}{c}": F.lag(c).over(w) for c in carried_cols})


def time_grid(entities: DataFrame, start: str, slots: int, step_seconds: int = 300) -> DataFrame:
    """One row per entity and expected reading time: ``slot`` 0..slots-1 and ``slot_ts``.

    ``start`` is read as UTC. Each entity row expands in place into its slots, so the
    grid is generated on the executors and grows with the entity table.
    """
    start_ts = utc_timestamp(F.lit(start))
    return entities.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1)))).withColumn(
        "slot_ts", start_ts + F.make_dt_interval(secs=F.col("slot") * step_seconds)
    )


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: str,
    out: str,
    skip: Column | None = None,
    modulus: int | None = None,
) -> DataFrame:
    """Cumulative sum of ``value`` per series, including the current row.

    Rows matching ``skip`` add zero; NULL values add zero. With ``modulus`` the total is
    folded into ``[0, modulus)``, as a hardware counter would hold it. This is one
    running window per series, ordered by any columns; for time-ordered series of any
    length use :func:`running_sum`, which slices them.
    """
    inc = F.coalesce(F.col(value), F.lit(0))
    if skip is not None:
        inc = F.when(skip, F.lit(0)).otherwise(inc)
    w = Window.partitionBy(*keys).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum(inc).over(w)
    if modulus is not None:
        total = F.pmod(total, F.lit(modulus))
    return df.withColumn(out, total)


def rebase_at(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    values: Mapping[str, str],
    marker: Column,
    offset: int = 0,
    last: bool = False,
    reached: str | None = None,
) -> DataFrame:
    """Restart counters at a series' first (or ``last``) marked row.

    ``values`` maps each new column to the counter it restates: from the marked row on it
    is the counter less its value at that row, plus ``offset``; before it, and in series
    without a marked row, the counter itself. ``reached`` names a column that tells
    whether a row is the marked one or comes after it.

    The marked row of each series is found by a grouped aggregation and joined back, so
    no window ever holds a whole series. ``df`` is read twice.
    """
    keys = list(keys)
    position = F.struct(*[F.col(c) for c in order_by])
    pick = F.max_by if last else F.min_by
    anchor = F.struct(position.alias("_at"), *[F.col(c).alias(f"_from_{out}") for out, c in values.items()])
    marks = df.where(marker).groupBy(*keys).agg(pick(anchor, position).alias("_m")).select(*keys, "_m.*")
    joined = df.join(marks, keys, "left").withColumn("_reached", F.col("_at").isNotNull() & F.coalesce(position >= F.col("_at"), F.lit(False)))
    rebased = {
        out: F.when(F.col("_reached"), F.col(c) - F.col(f"_from_{out}") + F.lit(offset)).otherwise(F.col(c))
        for out, c in values.items()
    }
    if reached:
        rebased[reached] = F.col("_reached")
    return joined.withColumns(rebased).drop("_at", "_reached", *[f"_from_{out}" for out in values])
