"""Named expectations over a table: actual, expected and passed for each, from one aggregation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from octetflow.sources.store import CheckFailed


def expectations(df: DataFrame, checks: Mapping[str, tuple[Column, int | float | None]]) -> DataFrame:
    """Evaluate ``{name: (aggregate, expected)}`` over ``df`` in a single pass.

    Returns one row per check: ``check_name``, ``actual``, ``expected`` and ``passed``
    (NULL actual or expected compare as unequal). All aggregates share one ``agg``, so
    the table is scanned once however many checks there are.
    """
    names = list(checks)
    row = df.agg(*[checks[n][0].cast("double").alias(f"_c{i}") for i, n in enumerate(names)])
    cells = F.array(
        *[
            F.struct(
                F.lit(n).alias("check_name"),
                F.col(f"_c{i}").alias("actual"),
                F.lit(checks[n][1]).cast("double").alias("expected"),
            )
            for i, n in enumerate(names)
        ]
    )
    out = row.select(F.explode(cells).alias("c")).select("c.*")
    return out.withColumn("passed", F.coalesce(F.col("actual") == F.col("expected"), F.lit(False)))


def require(df: DataFrame, checks: Mapping[str, tuple[Column, int | float | None]]) -> list[tuple]:
    """Evaluate the expectations and raise :class:`CheckFailed` naming the first that fails."""
    results = [tuple(r) for r in expectations(df, checks).collect()]
    for name, actual, expected, passed in results:
        if not passed:
            raise CheckFailed(name, f"actual {actual}, expected {expected}")
    return results


def append_batches(*frames: DataFrame) -> DataFrame:
    """Concatenate batches by column name, keeping every row, repeats included."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
