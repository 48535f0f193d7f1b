"""Keeping the interval table current while polls stream in, out of order and repeated.

State lives in append-only tables under one folder, one committed run per micro-batch:

* ``clean``: every poll accepted so far, partitioned by day slice of ``poll_ts``. A
  batch's poll is new when no earlier batch holds its poll_id (NULL ids count as one);
  within a batch the lowest row hash wins, so the state equals the batch cleaning rules.
* ``intervals`` and ``alerts``: per batch, the recomputed rows of every (series, slice)
  the batch can have changed, plus one marker row per such (series, slice). An
  interval belongs to the slice of its ``bucket_start``. The current table takes, for
  each (series, slice), the rows of the latest batch that marked it; an interval split
  by a late poll, or an alert a late poll disproves, is thereby replaced.

A new poll at time t changes only intervals that start at or after its predecessor, so
a batch recomputes each touched series from the slice before its earliest new poll
onward, reading only those slices of the state. Intervals wholly inside those slices
need no earlier polls: the first poll of the window only closes an interval that
starts earlier, and that interval is unchanged. Polls without a time never start or
end an interval and change nothing.

Runs are keyed by batch and every read is bounded by the batch key, so replaying a
batch after a failure recomputes exactly the same rows and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from octetflow.functions.hashing import row_hash
from octetflow.operators.clean import dedupe_first, type_polls
from octetflow.operators.intervals import counter_intervals
from octetflow.operators.series import NULL_SLICE, SLICE_SECONDS, slice_of, slices_for
from octetflow.schemas import INTERVAL_COLUMNS, POLL_COLUMNS, SERIES_KEYS
from octetflow.sources import tables
from octetflow.sources.store import AppendTable, TableStore, new_run_id, written_once
from octetflow.streaming.sources import run_landings

KEYS = list(SERIES_KEYS)
ALERT_COLUMNS = ["device_id", "interface_id", "site", "rated_mbps", "bucket_start", "util_pct"]
NULL_ID = "\u0000no poll id"
# Slices searched before a series' earliest new poll before the whole state is.
LOOKBACK_SLICES = 7
# Runs a state table may gather before they are compacted into one.
COMPACT_EVERY = 16


def _slice(ts_col: str, slice_seconds: int):
    return F.coalesce(slice_of(ts_col, slice_seconds), F.lit(NULL_SLICE).cast("bigint"))


def unseen(batch: DataFrame, earlier: DataFrame | None, ids: DataFrame | None = None) -> DataFrame:
    """Rows of ``batch`` whose poll_id no row of ``earlier`` holds; NULL ids count as one id.

    Earlier rows are first narrowed to the batch's poll_id range (plus NULL ids). The
    range is a plain filter on the scan, so Parquet statistics skip runs and row groups
    whose ids lie outside it; collectors number polls in increasing order, so old runs
    are skipped. The narrowing is exact: an id outside the range cannot match. ``ids``
    is a cheaper frame holding the same poll_ids as ``batch`` (such as its raw rows),
    used to find the range.
    """
    if earlier is None:
        return batch
    bounds = (ids if ids is not None else batch).agg(F.min("poll_id").alias("lo"), F.max("poll_id").alias("hi")).first()
    candidates = earlier.select("poll_id")
    if bounds["lo"] is not None:
        in_range = F.col("poll_id").between(bounds["lo"], bounds["hi"]) | F.col("poll_id").isNull()
        candidates = candidates.where(in_range)
    else:
        candidates = candidates.where(F.col("poll_id").isNull())
    seen = candidates.select(F.coalesce("poll_id", F.lit(NULL_ID)).alias("_id")).distinct()
    keyed = batch.withColumn("_id", F.coalesce("poll_id", F.lit(NULL_ID)))
    return keyed.join(seen, "_id", "left_anti").drop("_id")


class IntervalState:
    """The state tables of one interval stream."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interfaces: DataFrame,
        threshold: float = 80.0,
        slice_seconds: int = SLICE_SECONDS,
    ):
        self.spark = spark
        self.clean = AppendTable(spark, f"{folder}/clean")
        self.intervals = AppendTable(spark, f"{folder}/intervals")
        self.alerts = AppendTable(spark, f"{folder}/alerts")
        self.interfaces = interfaces
        self.threshold = threshold
        self.slice_seconds = slice_seconds

    def new_polls(self, raw_batch: DataFrame, batch_key: str) -> DataFrame:
        """The batch's polls whose poll_id no earlier batch holds, lowest row hash first."""
        typed = type_polls(raw_batch.select(*POLL_COLUMNS).withColumn("row_hash", row_hash(POLL_COLUMNS)))
        firsts = unseen(dedupe_first(typed, "poll_id", ("row_hash",)), self.clean.read(before=batch_key), raw_batch)
        return firsts.select(*POLL_COLUMNS).withColumn("_slice", _slice("poll_ts", self.slice_seconds))

    def recompute_from(self, state: DataFrame, earliest: DataFrame, lowest: int) -> DataFrame:
        """Per touched series, the slice to recompute from: the last non-empty slice before
        its earliest new poll, or that poll's own slice when it has none.

        Slices within ``LOOKBACK_SLICES`` before the earliest new poll are searched first,
        reading only those partitions; only series silent for longer are looked up in
        the whole state.
        """
        recent = state.where((F.col("_slice") >= lowest - LOOKBACK_SLICES) & (F.col("_slice") != NULL_SLICE))

        def previous(polls: DataFrame, series: DataFrame) -> DataFrame:
            # A series has few slices, so these move between machines instead of its polls.
            before = polls.select(*KEYS, "_slice").distinct().join(series, KEYS).where(F.col("_slice") < F.col("_first_new"))
            return before.groupBy(*KEYS).agg(F.max("_slice").alias("_prev"))

        found = previous(recent, earliest)
        missing = earliest.join(found, KEYS, "left_anti")
        if missing.limit(1).count():
            older = state.where(F.col("_slice") != NULL_SLICE)
            found = found.unionByName(previous(older, missing))
        return earliest.join(found, KEYS, "left").select(*KEYS, F.coalesce("_prev", "_first_new").alias("_from"))

    def handle(self, raw_batch: DataFrame, batch_key: str) -> None:
        """Apply one batch; a batch that is in all three tables already is done and skipped."""
        if all(table.has_run(batch_key) for table in (self.clean, self.intervals, self.alerts)):
            return
        accepted = self.clean.append(self.new_polls(raw_batch, batch_key), run_key=batch_key, partition_by=("_slice",))
        new_rows = self.spark.read.parquet(accepted.path).where(F.col("poll_ts").isNotNull())
        earliest = new_rows.groupBy(*KEYS).agg(F.min("_slice").alias("_first_new"))
        bounds = earliest.agg(F.min("_first_new").alias("lo")).first()
        if bounds is None or bounds["lo"] is None:
            return
        state = self.clean.read(upto=batch_key)
        # One row per touched series; kept in memory while this batch uses it twice.
        start = self.recompute_from(state, earliest, int(bounds["lo"])).cache()
        try:
            lowest_from = int(start.agg(F.min("_from")).first()[0])
            window = (
                state.where(F.col("_slice") >= lowest_from)
                .join(start, KEYS, "inner")
                .where(F.col("_slice") >= F.col("_from"))
            )
            slices = slices_for(state.where(F.col("_slice") >= lowest_from))
            fresh = counter_intervals(window.select(*POLL_COLUMNS), self.interfaces, slice_seconds=slices).withColumn(
                "_slice", slice_of("bucket_start", self.slice_seconds)
            )
            marked = window.select(*KEYS, "_slice").distinct().withColumn("_marker", F.lit(True))
            rows = fresh.withColumn("_marker", F.lit(False)).unionByName(marked, allowMissingColumns=True)
            written = self.intervals.append(rows.withColumn("_batch", F.lit(batch_key)), run_key=batch_key)
        finally:
            start.unpersist()
        # Alerts come from the rows just written, so the window is not computed twice.
        recomputed = self.spark.read.parquet(written.path)
        alert_rows = recomputed.where(
            F.col("_marker") | (F.col("util_pct") > self.threshold)
        ).select(*ALERT_COLUMNS, "_slice", "_marker", "_batch")
        self.alerts.append(alert_rows, run_key=batch_key)
        self.maybe_compact()

    def maybe_compact(self, every: int = COMPACT_EVERY) -> None:
        """Fold the state tables into one run each once they have gathered ``every`` runs.

        Accepted polls are kept whole; the interval and alert logs keep only their
        current rows and the latest marker of each (series, slice).
        """
        if len(self.clean.committed_runs()) < every:
            return
        self.clean.compact(partition_by=("_slice",))
        self.intervals.compact(keep=log_view)
        self.alerts.compact(keep=log_view)


def current_rows(df: DataFrame) -> DataFrame:
    """Rows of the latest batch that marked each (series, slice), markers dropped.

    Every row has a marker of its own batch, so only slices that several batches marked are looked up. They are few where
    few polls come late, and are stored first, so that Spark knows their size and leaves the rows where they are.
    """
    batches = df.where(F.col("_marker")).groupBy(*KEYS, "_slice").agg(F.min("_batch").alias("_first"), F.max("_batch").alias("_latest"))
    replaced = written_once(batches.where("_first < _latest").drop("_first"), "replaced-slices")
    rows = df.where(~F.col("_marker")).join(replaced, [*KEYS, "_slice"], "left")
    return rows.where("_latest IS NULL OR _batch = _latest").drop("_latest")


def log_view(df: DataFrame) -> DataFrame:
    """A change log reduced to its current rows plus the latest marker per (series, slice)."""
    latest = df.where(F.col("_marker")).groupBy(*KEYS, "_slice").agg(F.max("_batch").alias("_batch"))
    return current_rows(df).unionByName(latest.withColumn("_marker", F.lit(True)), allowMissingColumns=True)


def current_by_slice(log: AppendTable, columns: list[str]) -> DataFrame | None:
    """The current rows of a change log."""
    df = log.read()
    return None if df is None else current_rows(df).select(*columns)


def run_interval_stream(spark: SparkSession, landings, state: IntervalState, checkpoint_root: str) -> None:
    run_landings(spark, landings, state.handle, checkpoint_root)


def interval_stream_run(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> IntervalState:
    """Stream if_polls then if_polls_late through a fresh interval state, with one restart."""
    from octetflow.plans.inputs import Inputs

    store = store or TableStore.for_inputs(spark, data_dir)
    run = store.folder("streams", "intervals", new_run_id())
    interfaces_path = f"{run}/interfaces"
    Inputs(spark, data_dir).clean_interfaces.write.parquet(interfaces_path)
    state = IntervalState(spark, f"{run}/state", spark.read.parquet(interfaces_path))
    landings = [(name, tables.table_path(data_dir, name)) for name in tables.POLL_LANDINGS]
    run_interval_stream(spark, landings[:1], state, f"{run}/checkpoints")
    run_interval_stream(spark, landings, state, f"{run}/checkpoints")
    return state


def stream_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interval table kept current by the poll stream, read once the stream is done."""
    state = interval_stream_run(spark, data_dir)
    return current_by_slice(state.intervals, list(INTERVAL_COLUMNS))
