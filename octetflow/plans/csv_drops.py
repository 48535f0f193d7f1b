"""CSV poll files that remote collectors deliver: landed as they are, or loaded typed and once.

``csv_drops`` holds one row per delivery, in order of ``drop_id``, with the file's name and
whole text. These are split into records and fields by built-in expressions, file by file. A folder of
files is read in byte ranges instead, so its files may be of any size.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from octetflow.functions.parsing import null_tokens, whole_number
from octetflow.operators import landing
from octetflow.schemas import POLL_COLUMNS, STAGED_POLLS
from octetflow.sources import tables
from octetflow.sources.csv import csv_records
from octetflow.sources.csv_ranges import csv_folder_records
from octetflow.sources.staged import LoadResult
from octetflow.sources.store import AppendTable, CheckFailed, TableStore, new_run_id, written_once

log = logging.getLogger(__name__)

CSV_DROPS = "csv_drops"


def _data_records() -> Column:
    """The records after the header."""
    records = csv_records(F.col("content"))
    return F.slice(records, 2, F.greatest(F.size(records) - 1, F.lit(0)))


# Landing -------------------------------------------------------------------------------


def latest_files(drops: DataFrame) -> DataFrame:
    """The folder that the deliveries leave behind: per name, the text delivered last."""
    return drops.groupBy("file_name").agg(F.max_by("content", "drop_id").alias("content"))


def land_records(store: TableStore, records: DataFrame, expected: int, name: str = "bronze_csv_polls") -> DataFrame:
    """Land CSV records (``file_name``, ``fields``) unchanged as a bronze table, replacing the one before.

    Fields fill the poll columns by position; missing ones are NULL, and so are empty ones.
    As many rows as ``expected`` must land.
    """
    (at,) = landing.landing_times(1)
    raw = records.select("file_name", *[F.get("fields", F.lit(i)).alias(c) for i, c in enumerate(POLL_COLUMNS)])
    landed = landing.land(raw, F.col("file_name"), at, POLL_COLUMNS)

    def check(metrics, _written):
        if metrics["rows"] != expected:
            raise CheckFailed("landed_equals_source", f"actual {metrics['rows']}, expected {expected}")

    return store.publish_and_read(name, landed, metrics={"rows": F.count(F.lit(1))}, check=check)


def land_files(store: TableStore, files: DataFrame, name: str = "bronze_csv_polls") -> DataFrame:
    """Land whole CSV files (``file_name``, ``content``), each small enough for a task."""
    files = files.withColumn("_records", _data_records())
    expected = files.agg(F.coalesce(F.sum(F.size("_records")), F.lit(0))).first()[0]
    return land_records(store, files.select("file_name", F.explode("_records").alias("fields")), expected, name)


def land_csv_folder(spark: SparkSession, folder: str, store: TableStore) -> DataFrame:
    """Land every CSV file under ``folder``, however large."""
    records = csv_folder_records(spark, folder)
    return land_records(store, records, records.count())


def land_csv_files(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Land the delivered CSV files, each in its latest version, keeping every value as written."""
    store = store or TableStore.for_inputs(spark, data_dir)
    return land_files(store, latest_files(tables.read_raw(spark, data_dir, CSV_DROPS)))


# Loading -------------------------------------------------------------------------------


def _typed(field: str, raw: Column) -> Column:
    kind = STAGED_POLLS[field].dataType.simpleString()
    if kind == "timestamp_ntz":
        return F.when(raw.rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"), raw.try_cast(kind))
    return raw if kind == "string" else whole_number(raw, kind)


def typed_drops(drops: DataFrame) -> DataFrame:
    """Deliveries with their typed ``polls``, and as ``reason`` the first thing that does not convert, if any."""

    def poll(fields: Column) -> Column:
        raw = {c: null_tokens(F.get(fields, F.lit(i))) for i, c in enumerate(POLL_COLUMNS)}
        faults = [F.when(F.size(fields) != len(POLL_COLUMNS), F.concat(F.size(fields).cast("string"), F.lit(" fields")))]
        faults += [F.when(raw[c].isNotNull() & _typed(c, raw[c]).isNull(), F.concat(F.lit(f"{c}: "), raw[c])) for c in POLL_COLUMNS]
        return F.struct(*[_typed(c, raw[c]).alias(c) for c in POLL_COLUMNS], F.coalesce(*faults).alias("fault"))

    typed = drops.select("drop_id", "file_name", F.transform(_data_records(), poll).alias("polls"))
    return typed.withColumn("reason", F.get(F.filter("polls", lambda p: p["fault"].isNotNull()), F.lit(0))["fault"])


def load_new_drops(drops: DataFrame, target: AppendTable, rejected: AppendTable) -> LoadResult:
    """Load each file name once: its first delivery that converts in full.

    Deliveries of a name before that one are recorded in ``rejected`` with the reason;
    later ones are ignored. The result is that of a load after every single delivery.
    Row 0 of a loaded file stands for its header, so that a file without polls counts as
    loaded too; the polls are numbered from 1.
    """
    loaded, known = target.read(), rejected.read()
    if loaded is not None:
        drops = drops.join(loaded.where("record = 0").select(F.col("source_file").alias("file_name")), "file_name", "left_anti")
    if known is not None:
        drops = drops.join(known.select("drop_id"), "drop_id", "left_anti")
    typed = written_once(typed_drops(drops), "typed-drops")
    firsts = typed.where("reason IS NULL").groupBy("file_name").agg(F.min("drop_id").alias("first"))
    refused = typed.join(firsts, "file_name", "left").where("reason IS NOT NULL AND (first IS NULL OR drop_id < first)")
    refused = refused.select("drop_id", "file_name", "reason")
    count = {"rows": F.count(F.lit(1))}
    refusals = 0 if refused.isEmpty() else rejected.append(refused, metrics=count).metrics["rows"]
    if firsts.isEmpty():
        files = rows = 0
    else:
        taken = typed.join(firsts.select(F.col("first").alias("drop_id")), "drop_id", "left_semi")
        header = F.array(F.lit(None).cast(typed.schema["polls"].dataType.elementType))
        records = taken.select(F.col("file_name").alias("source_file"), F.posexplode(F.concat(header, "polls")).alias("record", "poll"))
        new = target.append(
            records.select(*[F.col(f"poll.{c}").alias(c) for c in POLL_COLUMNS], "source_file", "record"),
            metrics={**count, "files": F.count_if(F.col("record") == 0)},
        )
        files, rows = int(new.metrics["files"]), int(new.metrics["rows"] - new.metrics["files"])
    log.info("loaded %s file(s), %s row(s) into %s; rejected %s delivery(ies)", files, rows, target.path, refusals)
    return LoadResult(files, rows)


def load_csv_folder_once(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Load the delivered CSV files into a fresh typed table, twice; the second load must add nothing."""
    store = store or TableStore.for_inputs(spark, data_dir)
    run = store.folder("csv_loads", new_run_id())
    target, rejected = AppendTable(spark, f"{run}/polls"), AppendTable(spark, f"{run}/rejected")
    drops = tables.read_raw(spark, data_dir, CSV_DROPS)
    load_new_drops(drops, target, rejected)
    again = load_new_drops(drops, target, rejected)
    if again.files or again.rows:
        raise CheckFailed("second_load_adds_nothing", f"second load took {again.files} files, {again.rows} rows")
    loaded = target.read()
    if loaded is None:
        return spark.createDataFrame([], STAGED_POLLS).withColumn("source_file", F.lit(None).cast("string"))
    return loaded.where("record > 0").select(*POLL_COLUMNS, "source_file")
