"""Continuous bronze landing of the poll feed.

Every micro-batch is appended as one committed run of the landed table, keyed by its
batch; a batch replayed after a failure rewrites nothing and adds nothing, so rows are
never lost or landed twice across stops and restarts.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from octetflow.operators.landing import land
from octetflow.schemas import POLL_COLUMNS
from octetflow.sources import tables
from octetflow.sources.store import AppendTable, TableStore, new_run_id
from octetflow.streaming.sources import run_landings


def land_batch(target: AppendTable) -> callable:
    def handle(df: DataFrame, batch_key: str) -> None:
        at = datetime.now(timezone.utc)
        landed = land(df, F.col("source_file"), at, POLL_COLUMNS)
        target.append(landed, run_key=batch_key)

    return handle


def land_polls_stream(spark: SparkSession, landings, target: AppendTable, checkpoint_root: str) -> None:
    """Land each poll landing's stream into ``target``, in landing order."""
    run_landings(spark, landings, land_batch(target), checkpoint_root)


def stream_land_polls(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Land if_polls then if_polls_late as streams, stopping after the first and resuming.

    The second run restarts from the checkpoints: the first landing has nothing new,
    the second lands in full. The result is the landed table read back from storage.
    """
    store = store or TableStore.for_inputs(spark, data_dir)
    run = store.folder("streams", "land_polls", new_run_id())
    target = AppendTable(spark, f"{run}/table")
    landings = [(name, tables.table_path(data_dir, name)) for name in tables.POLL_LANDINGS]
    land_polls_stream(spark, landings[:1], target, f"{run}/checkpoints")
    land_polls_stream(spark, landings, target, f"{run}/checkpoints")
    return target.read()
