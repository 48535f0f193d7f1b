"""What a late landing changed in the interval table, as rows to remove and rows to add."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from octetflow.operators.clean import dedupe_first
from octetflow.operators.intervals import counter_intervals
from octetflow.plans.inputs import INTERVAL_CHAIN_SQL, Inputs, with_ctes
from octetflow.schemas import INTERVAL_COLUMNS, POLL_COLUMNS, SERIES_KEYS
from octetflow.sources.store import written_once


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that only one of two tables has, with ``change``: ``remove`` for one of ``old``, ``add`` for one of ``new``.

    Repeats count: a row comes as often as its numbers in the tables differ. NULLs are equal.
    """
    columns = new.columns
    both = old.select(F.lit(-1).alias("_n"), *columns).unionByName(new.select(F.lit(1).alias("_n"), *columns))
    left = both.groupBy(*columns).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    repeated = left.withColumn("_each", F.explode(F.array_repeat(F.lit(1), F.abs("_n").cast("int"))))
    return repeated.select(F.when(F.col("_n") < 0, "remove").otherwise("add").alias("change"), *columns)


def interval_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrections to the interval table of the first landing that the late landing makes necessary.

    The first landing wins every poll_id it has, so the late one only adds polls. Intervals are
    computed for the series that gained any, and for no others.
    """
    inputs = Inputs(spark, data_dir)
    polls = written_once(dedupe_first(inputs.typed_polls, "poll_id", ("landing", "row_hash")).select(*POLL_COLUMNS, "landing"), "clean-polls")
    late = polls.where("landing > 0").select(*SERIES_KEYS).distinct()
    changed = polls.join(late, list(SERIES_KEYS), "left_semi")
    old, new = (counter_intervals(p.select(*POLL_COLUMNS), inputs.clean_interfaces) for p in (changed.where("landing = 0"), changed))
    return row_changes(old.select(*INTERVAL_COLUMNS), new.select(*INTERVAL_COLUMNS))


# The chain once more over the first landing alone, under names of its own.
_OLD_CHAIN = [
    cte.replace("FROM if_polls_late", "FROM if_polls_late WHERE false")
    for cte in INTERVAL_CHAIN_SQL
]
INTERVAL_CHANGES_SQL = f"""
WITH old AS ({with_ctes(tuple(_OLD_CHAIN), "SELECT * FROM intervals")}),
new AS ({with_ctes(INTERVAL_CHAIN_SQL, "SELECT * FROM intervals")})
SELECT 'remove' AS change, * FROM (SELECT * FROM old EXCEPT ALL SELECT * FROM new)
UNION ALL
SELECT 'add' AS change, * FROM (SELECT * FROM new EXCEPT ALL SELECT * FROM old)"""
