"""Records of CSV files of any size: a large file is read in byte ranges, each by a task of its own.

A line break ends a record unless it lies inside quotes, and a task that starts in the middle of a file cannot
know that. So each line first says what it does in either case: a line without quotes leaves things as they are, another
one opens or closes a field. Running over the lines of a range, and then over the ranges of a file, this tells for
every line whether it starts a record. Files without a line break inside quotes need none of this and are not shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from octetflow.sources.csv import FIELD, QUOTED, record_fields
from octetflow.sources.store import written_once

#: A line that starts a record and ends inside a quoted field.
OPENS = rf"^(?:{FIELD},)*+{QUOTED}\z"
RANGE = ["file", "range"]


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line with its file, the start of its byte range, a number that rises within the range, and what it does to quotes.

    ``turns`` says that the line opens a quoted field outside of quotes and closes one inside. ``sets`` is 1 or 0 if a quoted
    field is open or not after the line in both cases.
    """
    text = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
    value, quoted = F.col("value"), F.col("value").contains('"')
    outside = F.when(quoted, value.rlike(OPENS)).otherwise(False)
    inside = F.when(quoted, F.concat(F.lit('"'), value).rlike(OPENS)).otherwise(True)
    return text.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("range"),
        F.monotonically_increasing_id().alias("line"),
        value,
        outside.alias("opens"),
        F.when(outside & ~inside, 1).otherwise(0).alias("turns"),
        F.when(outside == inside, outside.cast("int")).alias("sets"),
    )


def _running(window) -> tuple[Column, Column]:
    """Over rows with ``turns`` and ``sets``: the turns so far, and whether a field is open, NULL while that depends on the start."""
    turns = F.sum("turns").over(window)
    fixed = F.last(F.when(F.col("sets").isNotNull(), (F.col("sets") + turns) % 2), ignorenulls=True).over(window)
    return turns % 2, (fixed + turns) % 2


def _with_records(lines: DataFrame) -> DataFrame:
    """Lines with ``record``, the place at which their record starts, and ``whole`` where the line is all of it."""
    within = Window.partitionBy(*RANGE).orderBy("line")
    turns, open_ = _running(within)
    told = lines.withColumns({"_turns": turns, "_open": open_})
    ranges = told.groupBy(*RANGE).agg(F.max_by(F.struct("_turns", "_open"), "line").alias("_last"))
    ranges = ranges.select(*RANGE, F.col("_last._open").alias("sets"), F.when(F.col("_last._open").isNull(), F.col("_last._turns")).otherwise(0).alias("turns"))
    earlier = Window.partitionBy("file").orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    turns, open_ = _running(earlier)
    after = ranges.select(*RANGE, F.coalesce(open_, turns).alias("_after"))
    starts = after.select(*RANGE, F.coalesce(F.lag("_after").over(Window.partitionBy("file").orderBy("range")), F.lit(0)).alias("_start"))
    state = told.join(starts, RANGE).withColumn("_after", F.coalesce("_open", (F.col("_turns") + F.col("_start")) % 2))
    begins = F.coalesce(F.lag("_after").over(within), F.col("_start")) == 0
    placed = state.withColumn("_begins", begins).withColumn("_record", F.last(F.when(F.col("_begins"), F.struct("range", "line")), ignorenulls=True).over(within))
    # A record that goes on in later ranges started in the last range before them that starts any.
    firsts = placed.groupBy(*RANGE).agg(F.max("_record").alias("_latest"))
    before = Window.partitionBy("file").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    firsts = firsts.select(*RANGE, F.last("_latest", ignorenulls=True).over(before).alias("_earlier"))
    return placed.join(firsts, RANGE).select(
        "file", "file_name", "range", "line", "value", F.coalesce("_record", "_earlier").alias("record"), (F.col("_begins") & (F.col("_after") == 0)).alias("whole")
    )


def csv_folder_records(spark: SparkSession, folder: str) -> DataFrame:
    """The data records of all CSV files under ``folder``: ``file_name`` and ``fields``, an array of text.

    The grammar is that of :func:`octetflow.sources.csv.csv_records`. The first record of a file is its header and left out, and
    empty lines are no records. A file may be larger than a task's memory, but one record may not.
    """
    lines = _lines(spark, folder)
    blank = F.col("value").isin("", "\r")
    place = F.struct("range", "line")
    # One row for each file. A file in which no line opens a quoted field has one record on each line.
    files = written_once(lines.groupBy("file").agg(F.max("opens").alias("_broken"), F.min(F.when(~blank, place)).alias("_header")), "csv-files")
    plain = lines.join(files.where("NOT _broken"), "file").where(~blank & (place != F.col("_header"))).select("file_name", "value")
    told = _with_records(lines.join(files.where("_broken"), "file", "left_semi")).join(files, "file").where(F.col("record") != F.col("_header"))
    single = told.where(F.col("whole") & ~blank).select("file_name", "value")
    pieces = F.array_sort(F.collect_list(F.struct("range", "line", "value")))
    several = told.where(~F.col("whole")).groupBy("file", "file_name", "record").agg(F.array_join(F.transform(pieces, lambda p: p["value"]), "\n").alias("value"))
    records = plain.unionByName(single).unionByName(several.select("file_name", "value"))
    return records.select("file_name", record_fields(F.regexp_replace("value", r"\r\z", "")).alias("fields"))
