"""Performance settings read from the Spark session config. None of them affects job results."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer session setting with a default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# A key with more rows than this is split into slices if it would skew a sort.
LARGE_GROUP_ROWS = IntSetting("spark.scorewire.largeGroupRows", 50_000)

# Target number of rows to sort per task, which determines the task count of an ordered scan.
SORT_TASK_ROWS = IntSetting("spark.scorewire.sortTaskRows", 1_000_000)

# A lookup table is broadcast only if its measured size is at most this.
BROADCAST_BYTES = IntSetting("spark.scorewire.broadcastBytes", 64 * 2**20)

# On-disk bytes per core in each micro-batch when an archive is replayed as a stream.
REPLAY_BYTES_PER_CORE = IntSetting("spark.scorewire.replayBytesPerCore", 256 * 2**20)

# A merge into a stored table compacts parts below this size to avoid accumulating small files.
SMALL_PART_BYTES = IntSetting("spark.scorewire.smallPartBytes", 2**20)

# Up to this many search terms are inlined into the scan; longer lists use a join.
INLINE_TERMS = IntSetting("spark.scorewire.inlineTerms", 256)

SHUFFLE_PARTITIONS = IntSetting("spark.sql.shuffle.partitions", 200)

# Spark's default timestamp type, INT96, is deprecated, slow to write and has no statistics for
# data skipping.
PARQUET_DEFAULTS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


@contextmanager
def session_settings(
    spark: SparkSession, values: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def use_session_defaults(
    spark: SparkSession, values: Mapping[str, object]
) -> AbstractContextManager:
    """Like `session_settings`, but apply only the settings that are not already set."""
    missing_settings = {
        key: value for key, value in values.items() if spark.conf.get(key, None) is None
    }
    return session_settings(spark, missing_settings)
