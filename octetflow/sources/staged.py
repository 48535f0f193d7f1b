"""Load-once ingestion of staged files into a typed warehouse table.

A stage is a set of named files of poll rows. Each load appends every file that no
earlier load took, typed by position under the warehouse rules; a value that does
not convert fails the whole load, which then adds nothing. The loaded file names live
in the target itself, so a second load of the same stage adds 0 files and 0 rows.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from octetflow.schemas import POLL_COLUMNS, STAGED_POLLS
from octetflow.sources.csv import CSV_OPTIONS, WAREHOUSE_NULLS, record_fields, strictly, warehouse_value
from octetflow.sources.store import AppendTable, CheckFailed
from octetflow.functions.parsing import null_tokens

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    files: int
    rows: int


def staged_files(stage: DataFrame) -> DataFrame:
    """One copy of each staged file's rows: a name staged twice holds identical rows."""
    return stage.select("stage_file", *POLL_COLUMNS).distinct()


def typed_stage(stage: DataFrame) -> DataFrame:
    """Stage rows typed into the warehouse poll schema, plus ``_failed`` per row."""
    cols = [F.col("stage_file")]
    failed = None
    for field in STAGED_POLLS.fields:
        raw = null_tokens(F.col(field.name), WAREHOUSE_NULLS)
        value = warehouse_value(raw, field.dataType)
        cols.append(value.alias(field.name))
        one = raw.isNotNull() & value.isNull()
        failed = one if failed is None else (failed | one)
    return stage.select(*cols, failed.alias("_failed"))


def load_new_staged(stage: DataFrame, target: AppendTable) -> LoadResult:
    """Append the files of ``stage`` that ``target`` has not loaded; return what was loaded.

    A file name that occurs more than once in ``stage`` (a file staged twice) contributes one copy of its rows.
    """
    pending = staged_files(stage)
    loaded = target.read()
    if loaded is not None:
        pending = pending.join(loaded.select("stage_file").distinct(), "stage_file", "left_anti")
    n_files = pending.select("stage_file").distinct().count()
    if n_files == 0:
        log.info("loaded 0 files, 0 rows into %s", target.path)
        return LoadResult(0, 0)

    def check(metrics):
        if metrics["failed"]:
            raise CheckFailed("staged_values_convert", f"{metrics['failed']} row(s) hold a value that does not convert")

    typed = typed_stage(pending)
    result = target.append(
        typed,
        metrics={"rows": F.count(F.lit(1)), "failed": F.count(F.when(F.col("_failed"), F.lit(1)))},
        check=check,
        columns=["stage_file", *POLL_COLUMNS],
    )
    loaded_result = LoadResult(n_files, int(result.metrics["rows"]))
    log.info("loaded %s file(s), %s row(s) into %s", loaded_result.files, loaded_result.rows, target.path)
    return loaded_result


def loaded_polls(target: AppendTable) -> DataFrame:
    """The typed warehouse poll table: the nine poll columns of every committed load."""
    df = target.read()
    if df is None:
        return target.spark.createDataFrame([], STAGED_POLLS)
    return df.select(*POLL_COLUMNS)


def load_new_files(spark: SparkSession, folder: str, table: str, checkpoint: str) -> int:
    """Load every CSV file under ``folder`` that no earlier call loaded into the Parquet table at ``table``; returns the rows added.

    Spark's file stream source finds the new files, and its checkpoint is the only load history: a file is known by its
    path, so one that is rewritten is not loaded again. The files of a call are loaded together or, if
    a value does not convert or a record has too many or too few fields, not at all: the call then fails, and the next one tries them again.
    """
    text_schema = StructType([StructField(c, StringType()) for c in (*POLL_COLUMNS, "_more", "_broken")])
    files = (
        spark.readStream.schema(text_schema)
        .options(**CSV_OPTIONS, multiLine="true", enforceSchema="true", recursiveFileLookup="true", columnNameOfCorruptRecord="_broken")
        .csv(folder)
    )
    # Spark reports a record as broken unless it fills the schema; a poll record must miss the last column alone.
    fields = F.size(record_fields(F.col("_broken")))
    path = F.col("_metadata.file_path")
    whole = F.when(fields == len(POLL_COLUMNS), path).otherwise(F.raise_error(F.concat(path, F.lit(": a record has "), fields.cast("string"), F.lit(" fields"))))
    query = (
        files.select(whole.alias("stage_file"), *[strictly(F.col(f.name), f) for f in STAGED_POLLS.fields])
        .writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    rows = sum(progress["numInputRows"] for progress in query.recentProgress)
    log.info("loaded %s new row(s) into %s", rows, table)
    return rows
