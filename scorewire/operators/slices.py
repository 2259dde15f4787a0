"""Split the ordered rows of hot keys into range slices that separate tasks can sort.

Slice boundaries are quantiles of a bounded sample, so they adapt to the data: a one-second burst
is split as evenly as a year of steady traffic. They only affect load balancing, never results.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    from_json,
    get,
    lit,
    row_number,
    struct,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DataType, TimestampType

from scorewire.operators.rows import sample_rows
from scorewire.settings import LARGE_GROUP_ROWS, SHUFFLE_PARTITIONS, SORT_TASK_ROWS
from scorewire.storage.scratch import materialize

SLICE_COLUMN = "_slice"

# Approximate cap on the number of boundaries; slices grow with the input to stay within it. This
# bounds the sorted sample, the boundary list, and any table with one row per slice.
MAX_CUTS = 16_384

_BOUNDARIES_PER_PARTITION = 16
_SAMPLES_PER_BOUNDARY = 16
_SAMPLES_PER_HOT_KEY = 256


@dataclass(frozen=True)
class Cuts:
    """Sorted slice boundaries for the hot keys.

    `place` is a row's sort key: a numeric struct of its key hash followed by its order columns.
    `places` holds the sort keys chosen as boundaries. `tasks` is the number of tasks needed to
    sort all rows, across all keys, with at most `SORT_TASK_ROWS` rows per task on average.
    """

    place: Column
    place_type: DataType
    places: Sequence[Row]
    tasks: int

    @classmethod
    def choose(
        cls,
        rows: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        row_id: Sequence[str] = (),
    ) -> "Cuts":
        """Choose boundaries by sampling `rows`, which must be materialized or have a `row_id`."""

        def to_numeric(name: str) -> Column:
            is_timestamp = isinstance(rows.schema[name].dataType, TimestampType)
            return (unix_micros(name) if is_timestamp else col(name)).alias(name)

        sort_key = struct(xxhash64(*key).alias("key_hash"), *map(to_numeric, order))
        if row_id:
            sample_rate = min(
                1.0, _SAMPLES_PER_HOT_KEY / LARGE_GROUP_ROWS.of(rows.sparkSession)
            )
            sampled = sample_rows(rows, row_id, sample_rate).select(
                sort_key.alias("place")
            )
            sort_keys = materialize(sampled.hint("rebalance"))
        else:
            sample_rate = 1.0
            sort_keys = rows.select(sort_key.alias("place"))
        count = sort_keys.count()
        num_tasks = math.ceil(
            count / sample_rate / SORT_TASK_ROWS.of(rows.sparkSession)
        )
        boundaries = _compute_hot_key_boundaries(
            sort_keys, count, sample_rate, num_tasks
        )
        return cls(sort_key, sort_keys.schema[0].dataType, boundaries, num_tasks)

    def shuffle(self, rows: DataFrame, *partition_cols: str) -> DataFrame:
        """Repartition into enough partitions to keep each sort bounded as the input grows."""
        if self.tasks <= 1:
            return rows.repartition(*partition_cols)
        # Without an explicit count, Spark would coalesce partitions by their compressed size.
        return rows.repartition(
            max(self.tasks, SHUFFLE_PARTITIONS.of(rows.sparkSession)), *partition_cols
        )

    def is_large_key(self) -> Column:
        """Return whether a row belongs to a hot key, i.e. one with slice boundaries."""
        return self.place["key_hash"].isin(
            sorted({boundary.key_hash for boundary in self.places})
        )

    def number_slices(self, rows: DataFrame) -> DataFrame:
        """Add `SLICE_COLUMN`, which increases in sort order for hot keys and is 0 for other keys.

        Rows between two boundaries get an odd slice ID. Rows exactly on a boundary get a dedicated
        even ID, so tied rows always share a slice.
        """
        sort_key = col("_place")
        index = col(SLICE_COLUMN)
        boundaries_json = json.dumps([boundary.asDict() for boundary in self.places])
        boundaries = from_json(lit(boundaries_json), ArrayType(self.place_type))
        strides = lit(
            [2**bit for bit in reversed(range(len(self.places).bit_length()))]
        )

        def binary_search_step(count: Column, stride: Column) -> Column:
            return when(
                get(boundaries, count + stride - 1) <= sort_key, count + stride
            ).otherwise(count)

        insertion_index = aggregate(strides, lit(0), binary_search_step)
        slice_id = 2 * index + when(
            sort_key == get(boundaries, index - 1), 0
        ).otherwise(1)
        return (
            rows.withColumn("_place", when(self.is_large_key(), self.place))
            .withColumn(SLICE_COLUMN, when(sort_key.isNotNull(), insertion_index))
            .withColumn(SLICE_COLUMN, zeroifnull(slice_id))
            .drop("_place")
        )


def is_boundary_slice() -> Column:
    """Return whether a slice holds the rows exactly on a boundary, all of which tie."""
    return (col(SLICE_COLUMN) > 0) & (col(SLICE_COLUMN) % 2 == 0)


def _compute_hot_key_boundaries(
    sort_keys: DataFrame, count: int, sample_rate: float, num_tasks: int
) -> list[Row]:
    """Compute slice boundaries from sampled sort keys, downsampling them to a bounded size."""
    spark = sort_keys.sparkSession
    hot_threshold = LARGE_GROUP_ROWS.of(spark) * sample_rate
    if count <= hot_threshold:
        return []
    max_boundaries = min(
        _BOUNDARIES_PER_PARTITION * max(num_tasks, SHUFFLE_PARTITIONS.of(spark)),
        MAX_CUTS,
    )
    fraction = min(
        _SAMPLES_PER_BOUNDARY * max_boundaries / count,
        _SAMPLES_PER_HOT_KEY / hot_threshold,
        1.0,
    )
    key_window = Window.partitionBy("place.key_hash")
    boundaries = (
        sort_keys.sample(fraction=fraction, seed=0)
        .select(
            "place",
            row_number().over(key_window.orderBy("place")).alias("probe_no"),
            F.count("*").over(key_window).alias("probes"),
        )
        .filter(
            (col("probes") > hot_threshold * fraction)
            & (col("probe_no") % _SAMPLES_PER_BOUNDARY == 0)
        )
    )
    return sorted(set(boundaries.select("place.*").collect()))
