"""Reading the raw tables of a data folder.

A data folder holds one Parquet dataset per raw table, named ``<table>.parquet``:
``if_polls``, ``if_polls_late``, ``if_master`` and ``staged_polls``. Every column
is text, exactly as the collector or exporter wrote it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

POLLS = "if_polls"
LATE_POLLS = "if_polls_late"
MASTER = "if_master"
STAGED = "staged_polls"

# Poll landings in the order they arrive; earlier landings win deduplication.
POLL_LANDINGS = (POLLS, LATE_POLLS)


# A poll takes some 20 bytes in a Parquet file and 15 times as much in a task that sorts it, so tasks read less than Spark's 128 MB.
SPLIT_SETTING, SPLIT_SIZE = "spark.sql.files.maxPartitionBytes", "16m"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one raw table of a data folder, in parts that a task can sort in memory unless the session names their size."""
    if spark.conf.get(SPLIT_SETTING, None) is None:
        spark.conf.set(SPLIT_SETTING, SPLIT_SIZE)
    return spark.read.parquet(table_path(data_dir, name))


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file-stream source accepts: folders as they are, one file as a glob of itself."""
    from octetflow.sources import fs

    trimmed = path.rstrip("/")
    entries = fs.list_dir(spark, trimmed)
    is_file = len(entries) == 1 and entries[0].path.rstrip("/").endswith(trimmed.rsplit("/", 1)[-1]) and not entries[0].is_dir
    if is_file:
        return f"{trimmed[:-1]}[{trimmed[-1]}]"
    return trimmed
