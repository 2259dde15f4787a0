"""Sessionize events per key, splitting on inactivity gaps."""

from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from scorewire.functions.times import to_micros, micros_between, period_index

# Maps each measure column to the aggregate function that merges it, such as F.sum or F.max.
Measures = Mapping[str, Callable[[str], Column]]


def merge_sessions(
    intervals: DataFrame, key: str, gap: timedelta, measures: Measures
) -> DataFrame:
    """Merge each key's intervals (`start_time` to `end_time`) that are at most `gap` apart.

    An interval is a single event or a session from an earlier call. Intervals that start in the
    same period of length `gap` always share a session, so they are aggregated before the shuffle.
    Even for a hot key, the subsequent window sees at most one row per period.
    """
    aggregations = [
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        *(agg_fn(name).alias(name) for name, agg_fn in measures.items()),
    ]
    periods = intervals.groupBy(
        key, period_index(col("start_time"), gap).alias("period")
    ).agg(*aggregations)
    window = Window.partitionBy(key).orderBy("period")
    max_prior_end = F.max("end_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        periods.withColumn(
            "after_gap",
            micros_between(max_prior_end, col("start_time")) > to_micros(gap),
        )
        .withColumn("session_no", count_if("after_gap").over(window))
        .groupBy(key, "session_no")
        .agg(*aggregations)
        .drop("session_no")
    )
