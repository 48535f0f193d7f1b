"""Clean polls and interfaces laid out by series, so that reports on them move no polls between machines.

Both tables are cut into the same buckets by interface. Whatever orders, joins or sums by interface then
finds all its rows in one bucket. The shuffle is paid once, when the tables are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from octetflow.operators import reports
from octetflow.operators.intervals import counter_intervals
from octetflow.plans.inputs import Inputs
from octetflow.schemas import SERIES_KEYS
from octetflow.sources import tables
from octetflow.sources.store import TableStore, new_run_id

#: Bytes of polls that a bucket should hold, and how many a poll takes as Parquet.
BUCKET_BYTES, POLL_BYTES = 128 << 20, 40


def write_by_series(store: TableStore, frame: DataFrame, name: str, buckets: int, order: tuple[str, ...] = ()) -> DataFrame:
    """Save ``frame`` as a catalog table in one sorted file for each bucket, in a new folder of the store."""
    run = new_run_id()
    table = f"{name}_{run.replace('-', '_')}"
    writer = frame.repartition(buckets, *SERIES_KEYS).write.bucketBy(buckets, *SERIES_KEYS).sortBy(*SERIES_KEYS, *order)
    writer.option("path", store.folder(name, f"v{run}")).saveAsTable(table)
    return store.spark.table(table)


def series_tables(spark: SparkSession, data_dir: str, store: TableStore) -> tuple[DataFrame, DataFrame]:
    """The clean polls and interfaces of a data folder by series."""
    inputs = Inputs(spark, data_dir)
    # The raw polls are counted, so that the clean ones are written only once, by series.
    raw = sum(inputs.raw(name).count() for name in tables.POLL_LANDINGS)
    buckets = max(8, -(-raw * POLL_BYTES // BUCKET_BYTES))
    return (
        write_by_series(store, inputs.first_polls, "polls_by_series", buckets, ("poll_ts", "poll_id")),
        write_by_series(store, inputs.clean_interfaces, "interfaces_by_series", buckets),
    )


def time_above_80_by_series(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Links above 80% of capacity and for how many minutes, from tables laid out by series.

    A series is ordered in one go here, so it should not be longer than a task can sort.
    """
    polls, interfaces = series_tables(spark, data_dir, store or TableStore.for_inputs(spark, data_dir))
    return reports.time_above_threshold(counter_intervals(polls, interfaces, slice_seconds=0))
