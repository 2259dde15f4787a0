"""As-of joins that match rows by nearest time without generating all candidate pairs."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from scorewire.operators.rows import drop_nulls
from scorewire.operators.timeline import LastNonNull, scan_in_order


def asof_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    time_column: str,
    row_id: Sequence[str],
    direction: Literal["backward", "forward", "both"] = "backward",
) -> DataFrame:
    """Join each left row to the right row with the same key that is nearest in time.

    Both sides must have the columns `on`, `time_column` and `row_id`, which breaks timestamp ties.
    A match is a struct of the right row's time and other columns, or null if there is none:

    - "backward" adds `earlier`, the last right row at or before the left row's time;
    - "forward" adds `later`, the first right row at or after it;
    - "both" adds both columns, with right rows of equal time counting as earlier only.

    The two sides are unioned and scanned in time order, so the cost is that of a sort regardless
    of how many rows a key has on either side.
    """
    left_side, right_side = (0, 1) if direction == "forward" else (1, 0)
    match_columns = [name for name in right.columns if name not in (on, *row_id)]
    candidates = drop_nulls(right, on).select(
        on,
        time_column,
        *row_id,
        struct(*match_columns).alias("_match"),
        lit(right_side).alias("_side")
    )
    merged = left.withColumn("_side", lit(left_side)).unionByName(
        candidates, allowMissingColumns=True
    )
    scans = {}
    if direction != "forward":
        scans["earlier"] = LastNonNull(col("_match"))
    if direction != "backward":
        scans["later"] = LastNonNull(col("_match"), backwards=True)
    matched = scan_in_order(
        merged, [on], [time_column, "_side", *row_id], row_id, **scans
    )
    return matched.filter(col("_side") == left_side).drop("_side", "_match")
