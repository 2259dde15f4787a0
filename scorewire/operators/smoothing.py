"""Rolling and exponential moving averages that run in linear time, regardless of event density.

See `scan_in_order` for the meaning of `row_id`.
"""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    unix_micros,
    when,
)

from scorewire.functions.times import to_micros, period_index
from scorewire.operators.timeline import RunningTotal, scan_in_order

# After decaying by this many orders of magnitude, even the largest double is below 1e-20.
_UNDERFLOW_DECIMAL_EXPONENT = 330
_TERMS_PER_PASS = 8
_LOOKBACKS_PER_BLOCK = 4


def trailing_mean(
    df: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    duration: timedelta,
    count_col: str,
    mean_col: str,
    row_id: Sequence[str] = (),
) -> DataFrame:
    """Add the count and mean of each key's values over the window (time - duration, time].

    Spark re-aggregates a sliding frame for every row. Instead, time is bucketed into periods of
    length `duration`, so a row's window is a prefix of its own period plus a suffix of the previous
    one: two running sums in opposite directions. Nothing is subtracted, so a very large value
    leaves no floating-point error once it drops out of the window.
    """
    # Copy each row into the next period at the same offset. The copy sorts before that period's
    # original rows at the same offset, because it falls just outside their window.
    bucketed = df.withColumn("_own", explode(lit([1, 0]))).withColumns(
        {
            "_period": period_index(col(time_col), duration) + 1 - col("_own"),
            "_offset": 2 * pmod(unix_micros(time_col), lit(to_micros(duration)))
            + col("_own"),
        }
    )
    is_original = col("_offset") % 2
    sums = scan_in_order(
        bucketed.drop("_own"),
        [key, "_period"],
        ["_offset"],
        row_id,
        _head_rows=RunningTotal(is_original),
        _head_total=RunningTotal(is_original * col(value_col)),
        _tail_rows=RunningTotal(1 - is_original, backwards=True),
        _tail_total=RunningTotal((1 - is_original) * col(value_col), backwards=True),
    )
    window_count = col("_head_rows") + col("_tail_rows")
    return sums.filter(is_original == 1).select(
        *df.columns,
        window_count.alias(count_col),
        ((col("_head_total") + col("_tail_total")) / window_count).alias(mean_col),
    )


def exponential_mean(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value_col: str,
    alpha: float,
    output_col: str,
    row_id: Sequence[str] = (),
) -> DataFrame:
    """Add each key's exponential moving average (EMA) as `output_col`.

    The EMA starts at the key's first value and continues as alpha * value + (1 - alpha) * previous
    EMA. This recurrence expands to a sum of all earlier values with decaying weights, so it needs
    no row-by-row loop. Each pass sums lagged results of the previous pass, multiplying the number
    of rows covered, until the weights are negligible for any double. Long histories are processed
    in blocks that overlap by that lookback.
    """
    if not 0 < alpha < 1:
        raise ValueError("the weight must lie strictly between 0 and 1")
    decay = 1 - alpha
    lookback = math.ceil(_UNDERFLOW_DECIMAL_EXPONENT / -math.log10(decay))
    row_number = col("_row_no")
    primary_block, last_block = (
        floor((row_number + offset) / (_LOOKBACKS_PER_BLOCK * lookback))
        for offset in (0, lookback)
    )
    sums = (
        scan_in_order(df, [key], order, row_id, _row_no=RunningTotal(lit(1)))
        .withColumn(
            output_col,
            when(row_number == 1, col(value_col)).otherwise(alpha * col(value_col)),
        )
        .withColumn("_block", explode(sequence(primary_block, last_block)))
    )
    block_window = Window.partitionBy(key, "_block").orderBy(row_number)
    rows_covered = 1
    while rows_covered < lookback:
        lags = range(
            rows_covered, min(rows_covered * _TERMS_PER_PASS, lookback), rows_covered
        )
        lagged_terms = (
            decay**lag * F.lag(output_col, lag, 0.0).over(block_window) for lag in lags
        )
        sums = sums.withColumn(output_col, sum(lagged_terms, col(output_col)))
        rows_covered *= _TERMS_PER_PASS
    return sums.filter(col("_block") == primary_block).select(*df.columns, output_col)
