"""CSV files through to the interval table in one run, and raw tables handed out as CSV folders."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from octetflow.functions.parsing import whole_number
from octetflow.operators.clean import clean_dimension, require_unique_keys
from octetflow.operators.intervals import counter_intervals
from octetflow.plans import csv_drops
from octetflow.plans.inputs import Inputs
from octetflow.plans.tables import publish_clean_polls, publish_intervals
from octetflow.schemas import MASTER_COLUMNS, POLL_COLUMNS
from octetflow.sources import fs, tables
from octetflow.sources.csv import export_csv
from octetflow.sources.csv_ranges import csv_folder_records
from octetflow.sources.store import CheckFailed, Published, TableStore, new_run_id

log = logging.getLogger(__name__)


def intervals_from_landed(store: TableStore, landed: DataFrame, raw_master: DataFrame) -> DataFrame:
    """Clean polls and intervals of landed CSV polls, each published as a table of its own.

    Exporters write integers through a float type, so ``123.0`` counts as a whole number here.
    """
    interfaces = clean_dimension(raw_master)
    require_unique_keys(interfaces)
    polls = publish_clean_polls(store, landed, name="clean_csv_polls", integer=whole_number)
    return publish_intervals(store, counter_intervals(polls, interfaces), "csv_intervals")


def refresh_from_csv_folder(spark: SparkSession, folder: str, raw_master: DataFrame, store: TableStore) -> DataFrame:
    """The interval table of all CSV poll files under ``folder``, which may be of any size."""
    return intervals_from_landed(store, csv_drops.land_csv_folder(spark, folder, store), raw_master)


def refresh_from_csv(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """The interval table of the delivered CSV files, each in its latest version."""
    store = store or TableStore.for_inputs(spark, data_dir)
    return intervals_from_landed(store, csv_drops.land_csv_files(spark, data_dir, store), Inputs(spark, data_dir).raw_master)


def replace_csv_folder(store: TableStore, name: str, rows: DataFrame) -> str:
    """Write ``rows`` as headered CSV and make it the current folder of ``name``; returns its path.

    The folder is new, so no file of an earlier run is in it. It becomes current only after its records
    were counted from the files; :meth:`TableStore.current_path` then names it. NULL and empty texts are both empty fields.
    """
    path = store.folder(name, f"v{new_run_id()}")
    written = export_csv(rows, path)
    found = csv_folder_records(store.spark, path).count()
    if found != written:
        fs.remove_own(store.spark, path)
        raise CheckFailed("files_hold_all_rows", f"{name}: {found} records in the files, {written} rows in the table")
    store.commit(Published(name, path, {"rows": written}))
    return path


def read_csv_folder(spark: SparkSession, folder: str, columns: tuple[str, ...]) -> DataFrame:
    """Every record under ``folder`` as text, its fields named by position."""
    return csv_folder_records(spark, folder).select(*[F.get("fields", F.lit(i)).alias(c) for i, c in enumerate(columns)])


def replace_raw_csv(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Replace the CSV folders of the raw polls and of the interface master; returns the polls as their files hold them."""
    store = store or TableStore.for_inputs(spark, data_dir)
    first, late = (tables.read_raw(spark, data_dir, name).select(*POLL_COLUMNS) for name in tables.POLL_LANDINGS)
    replace_csv_folder(store, "raw_csv/master", Inputs(spark, data_dir).raw_master.select(*MASTER_COLUMNS))
    return read_csv_folder(spark, replace_csv_folder(store, "raw_csv/polls", first.unionByName(late)), POLL_COLUMNS)


REPLACE_RAW_CSV_SQL = "SELECT " + ", ".join(f"nullif({c}, '') AS {c}" for c in POLL_COLUMNS) + """
FROM (SELECT * FROM if_polls UNION ALL BY NAME SELECT * FROM if_polls_late)"""
