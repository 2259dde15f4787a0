"""Exact percentiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from scorewire.operators.timeline import RunningTotal, Total, scan_in_order


def rank_values(
    df: DataFrame, group_columns: Sequence[str], value_column: str
) -> DataFrame:
    """Return one row per group and distinct value, to be aggregated per group with `percentile`.

    `copies` is the value's row count, `last_position` is the cumulative count in ascending order
    and `group_size` is the group's row count. Values must not be null. Unlike Spark's built-in
    exact percentile, this never holds all of a group's values in one task's memory.
    """
    counts = df.groupBy(*group_columns, value_column).agg(count("*").alias("copies"))
    frequency = col("copies")
    return scan_in_order(
        counts,
        group_columns,
        [value_column],
        last_position=RunningTotal(frequency),
        group_size=Total(frequency),
    )


def percentile(value_column: str, percent: int) -> Column:
    """Aggregate the output of `rank_values` into a nearest-rank percentile.

    This is the smallest value that at least `percent` percent of the rows do not exceed.
    """
    meets_threshold = col("last_position") * 100 >= col("group_size") * percent
    return F.min(when(meets_threshold, col(value_column)))
