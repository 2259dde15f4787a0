"""Skew-resistant window functions that never process a hot key in a single task.

A plain window sorts all rows of a key in one task. `scan_in_order` splits hot keys into
consecutive slices and evaluates the window within each. Every slice is also aggregated to one
summary row, which provides the carryover that the other slices need. Without hot keys, the plan
is a plain window. In both cases, the task count grows with the input rather than the task size.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    lag,
    last,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from scorewire.operators.rows import with_columns_once
from scorewire.operators.slices import SLICE_COLUMN, Cuts, is_boundary_slice
from scorewire.storage.scratch import materialize

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Scan(ABC):
    """A window function over `value` that can be computed per slice and then merged."""

    value: Column
    backwards: bool = False

    def window(self, partition_cols: Sequence[str], order: Sequence[str]) -> WindowSpec:
        direction = desc if self.backwards else asc
        return Window.partitionBy(*partition_cols).orderBy(*map(direction, order))

    @abstractmethod
    def in_slice(self, rows: WindowSpec) -> Column:
        """Return the partial result, computed from the rows of a single slice."""

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Return the per-slice aggregate from which other slices compute their carryover."""

    @abstractmethod
    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Return a slice's carryover, computed from the slice summaries of its key."""

    @abstractmethod
    def combine(self, partial: Column, carryover: Column) -> Column:
        """Merge the partial result with `carryover`, which is null for keys that were not split."""


class LastNonNull(Scan):
    """The last non-null value up to and including each row. The ordering must have no ties."""

    def in_slice(self, rows: WindowSpec) -> Column:
        return last(self.value, ignorenulls=True).over(
            rows.rowsBetween(*_CUMULATIVE_FRAME)
        )

    def summary(self, sort_key: Column) -> Column:
        last_by = min_by if self.backwards else max_by
        return last_by(self.value, when(self.value.isNotNull(), sort_key))

    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        return last(summary, ignorenulls=True).over(
            slice_window.rowsBetween(*_PRECEDING_FRAME)
        )

    def combine(self, partial: Column, carryover: Column) -> Column:
        return coalesce(partial, carryover)


class Lag(LastNonNull):
    """The previous row's value, or null for a key's first row. Values must be non-null."""

    def in_slice(self, rows: WindowSpec) -> Column:
        return lag(self.value).over(rows)


class Total(Scan):
    """The sum over all rows of the key."""

    def in_slice(self, rows: WindowSpec) -> Column:
        return F.sum(self.value).over(rows.rowsBetween(*_UNBOUNDED_FRAME))

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.sum(summary).over(slice_window.rowsBetween(*_UNBOUNDED_FRAME))

    def combine(self, partial: Column, carryover: Column) -> Column:
        return coalesce(carryover, partial)


class RunningTotal(Total):
    """The cumulative sum up to each row, including ties. Values must be non-null."""

    def in_slice(self, rows: WindowSpec) -> Column:
        return F.sum(self.value).over(rows.rangeBetween(*_CUMULATIVE_FRAME))

    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        inclusive, exclusive = (
            F.sum(summary).over(slice_window.rowsBetween(*frame))
            for frame in (_CUMULATIVE_FRAME, _PRECEDING_FRAME)
        )
        return when(is_boundary_slice(), inclusive).otherwise(exclusive)

    def combine(self, partial: Column, carryover: Column) -> Column:
        return when(is_boundary_slice(), carryover).otherwise(
            partial + zeroifnull(carryover)
        )


def scan_in_order(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    row_id: Sequence[str] = (),
    keys_only: DataFrame | None = None,
    **scans: Scan,
) -> DataFrame:
    """Add one column per scan, partitioned by `key` and sorted by `order`.

    The `order` columns must be non-null numbers or timestamps.

    Hot keys are detected by sampling. If `row_id` names columns that identify a row at its source,
    only the sampled rows are computed for this. Otherwise all rows are materialized first, unless
    `keys_only`, a cheaper source of every row's key, shows that there are no hot keys.
    """
    boundaries = None if keys_only is None else Cuts.choose(keys_only, key, [])
    if boundaries is None or boundaries.places:
        if not row_id:
            rows = materialize(rows)
        boundaries = Cuts.choose(rows, key, order, row_id)
    if not boundaries.places:
        partitioned = boundaries.shuffle(rows, *key) if boundaries.tasks > 1 else rows
        return partitioned.withColumns(_scan_within_slices(scans, key, order))

    # Rows on a boundary depend only on the summaries, so salt them to spread out large ties.
    shuffle_key = xxhash64(
        *key, SLICE_COLUMN, when(is_boundary_slice(), F.hash(*rows.columns))
    )
    shuffled = boundaries.shuffle(
        boundaries.number_slices(rows).withColumn("_group", shuffle_key), "_group"
    )
    # Spark reuses this exchange for the windows and the summaries only if neither branch pushes
    # its own filters or column pruning into it.
    sliced = with_columns_once(
        shuffled, **{name: col(name) for name in (*rows.columns, SLICE_COLUMN)}
    )

    # Joining on structs makes the join null-safe. `MAX_CUTS` bounds the broadcast size.
    carryover = broadcast(_compute_slice_carryover(sliced, scans, key, order))
    combined = {
        name: scan.combine(col(name), col("_carried")[name])
        for name, scan in scans.items()
    }
    return (
        sliced.withColumns(
            _scan_within_slices(scans, ["_group", *key, SLICE_COLUMN], order)
        )
        .join(carryover, struct(SLICE_COLUMN, *key) == col("_to"), "left")
        .withColumns(combined)
        .select(*rows.columns, *scans)
    )


def _scan_within_slices(
    scans: Mapping[str, Scan], partition_cols: Sequence[str], order: Sequence[str]
) -> dict[str, Column]:
    return {
        name: scan.in_slice(scan.window(partition_cols, order))
        for name, scan in scans.items()
    }


def _compute_slice_carryover(
    sliced: DataFrame,
    scans: Mapping[str, Scan],
    key: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Return one row per hot-key slice, with its join key (`_to`) and carryover (`_carried`)."""
    sort_key = struct(*order) if len(order) > 1 else col(order[0])
    summaries = (
        sliced.filter(col(SLICE_COLUMN) > 0)
        .groupBy(SLICE_COLUMN, *key)
        .agg(*(scan.summary(sort_key).alias(name) for name, scan in scans.items()))
    )
    carryover_cols = (
        scan.carried(col(name), scan.window(key, [SLICE_COLUMN])).alias(name)
        for name, scan in scans.items()
    )
    return summaries.select(
        struct(SLICE_COLUMN, *key).alias("_to"),
        struct(*carryover_cols).alias("_carried"),
    )
