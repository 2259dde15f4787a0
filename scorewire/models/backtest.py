"""Helpers for backtesting models around a cutoff time.

Each customer has two views: a prediction view as of the cutoff and a training view as of one
horizon earlier. The training label window ends at the cutoff, so later messages cannot leak in.
"""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, unix_micros

from scorewire.functions.times import DAY, epoch_micros, to_micros

DEFAULT_CUTOFF = datetime(2024, 4, 15, tzinfo=timezone.utc)
HORIZON_DAYS = 14


def days_since_cutoff(cut: datetime) -> Column:
    """Return the fractional days from the cutoff to a message's arrival, negative if earlier."""
    return (unix_micros("msg_ts") - epoch_micros(cut)) / to_micros(DAY)


def with_backtest_views(df: DataFrame) -> DataFrame:
    """Emit each row once per view, with `as_of` as the view's offset in days from the cutoff."""
    return df.withColumn("as_of", explode(lit([-HORIZON_DAYS, 0])))


def is_training_view() -> Column:
    """Return whether a row belongs to the training view, the earlier of the two."""
    return col("as_of") < 0
