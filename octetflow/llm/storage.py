"""Intermediate tables in the cluster's shared folder, and row numbers that no single task has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from octetflow.sources.store import new_run_id, shared_root


def run_folder(spark: SparkSession, label: str) -> str:
    """A new path under the folder named by spark.checkpoint.dir; every call gives another one."""
    return f"{shared_root(spark)}/{label}-{new_run_id()}"


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` once and read it back: later steps neither recompute it nor depend on one executor."""
    path = run_folder(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def numbered(frame: DataFrame, group: str, order: list[str], into: str, parts: int = 64) -> DataFrame:
    """Add ``into``: 0, 1, 2, ... without gaps within each value of ``group``.

    Each group is cut into ``parts`` slices by a hash of ``order``; rows are numbered within
    their slice, and each slice starts where the ones before it end. So a group that holds most
    of the rows is still spread over many tasks. ``frame`` is read twice: pass a stored one.
    Equal rows get different numbers, in no fixed order among themselves.
    """
    sliced = frame.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(parts)))
    sizes = sliced.groupBy(group, "_slice").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        F.col(group).alias("_group"),
        F.col("_slice").alias("_of"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"),
    )
    inside = Window.partitionBy(group, "_slice").orderBy(*order)
    return (
        sliced.withColumn("_place", F.row_number().over(inside) - 1)
        .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_slice") == F.col("_of")))
        .withColumn(into, F.col("_start") + F.col("_place"))
        .drop("_slice", "_place", "_group", "_of", "_start")
    )
