"""Fixed-size sketches for approximate whole-table aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, inline, lit, spark_partition_id

_MERGE_BUCKETS = 256

# Tracking this many values keeps the error of any estimate below 0.09% of the row count.
_MAX_TRACKED_VALUES = 3_000


def merge_bucket() -> Column:
    """Return a grouping column for merging per-task sketches in two stages.

    Sketches are merged per bucket (`lane`) first and then globally, so that no task has to read a
    sketch from every other task.
    """
    return (spark_partition_id() % _MERGE_BUCKETS).alias("lane")


def estimate_frequent_values(df: DataFrame, value: Column, count: int) -> DataFrame:
    """Estimate the `count` most frequent non-null values.

    Returns each `value`, its frequency `estimate` and the exact `total` count of non-null values.
    """
    max_tracked = lit(_MAX_TRACKED_VALUES)
    partial_sketches = (
        df.select(value.alias("value"))
        .filter(col("value").isNotNull())
        .groupBy(merge_bucket())
        .agg(
            call_function("approx_top_k_accumulate", col("value"), max_tracked).alias(
                "sketch"
            ),
            F.count("*").alias("total"),
        )
    )
    merged_sketch = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("total").alias("total"),
    )
    top_k = call_function("approx_top_k_estimate", col("sketch"), lit(count))
    return merged_sketch.select(inline(top_k).alias("value", "estimate"), "total")
