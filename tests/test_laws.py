"""Laws of cleaning and intervals: row order, partitioning and repeated rows change nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, rows_of_spark
from octetflow.operators.clean import clean_polls
from octetflow.operators.intervals import counter_intervals
from octetflow.plans.inputs import Inputs


def test_order_partitioning_and_repeats_do_not_change_clean_polls_or_intervals(spark):
    inputs = Inputs(spark, data_dir("odd"))
    ranked = inputs.ranked_polls
    baseline = clean_polls(ranked, ("landing", "row_hash"))
    shuffled = ranked.unionByName(ranked.sample(fraction=0.3, seed=7)).orderBy(F.rand(11)).repartition(13)
    again = clean_polls(shuffled, ("landing", "row_hash"))
    assert_same_rows(rows_of_spark(again), rows_of_spark(baseline))

    dim = spark.createDataFrame([], "device_id string, interface_id string, site string, rated_mbps int, role string")
    assert_same_rows(
        rows_of_spark(counter_intervals(again.repartition(5), dim)),
        rows_of_spark(counter_intervals(baseline, dim)),
    )


def test_intervals_count_is_timed_polls_minus_series(spark):
    inputs = Inputs(spark, data_dir("sf0.01"))
    timed = inputs.clean_polls.where(F.col("poll_ts").isNotNull())
    series = timed.select("device_id", "interface_id").distinct().count()
    assert inputs.intervals.count() == timed.count() - series
