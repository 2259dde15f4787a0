"""A Parquet archive of a topic's raw messages, partitioned by UTC day (`arrival_day=YYYY-MM-DD`).

Any Parquet reader can load a single partition or all of them. Staging directories sit next to the
partitions and are prefixed with an underscore. Only one writer is supported at a time, and each
writer completes any work that the previous one left unfinished.
"""

import math
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scorewire.functions.times import utc_date
from scorewire.settings import SHUFFLE_PARTITIONS, use_session_defaults
from scorewire.sources.folders import read_parquet
from scorewire.sources.topics import MESSAGE_SCHEMA, POSITION_COLUMNS
from scorewire.storage.files import Location
from scorewire.storage.outputs import BatchFolder, publish

TARGET_FILE_BYTES = 256 * 2**20

_DAY_COLUMN = "arrival_day"

# With fewer shuffle partitions, small days would share a partition and get split along with it.
# Spark coalesces the empty partitions.
_MIN_DAY_PARTITIONS = SHUFFLE_PARTITIONS.default

# Without this, Spark keeps a written batch's shuffle files until the next garbage collection.
_APPEND_DEFAULTS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def _list_day_partitions(parent: Location) -> list[str]:
    return [name for name in parent.names() if name.startswith(f"{_DAY_COLUMN}=")]


def _list_data_files(folder: Location) -> list[str]:
    return [name for name in folder.names() if name.endswith(".parquet")]


class DailyArchive:
    """Appends message batches exactly once per batch ID and compacts each day's small files."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = Location(spark, path)
        self._incoming, self._compacted, self._replaced = (
            self._root / name for name in ("_incoming", "_compacted", "_replaced")
        )
        self._own_days: set[str] = set()
        self._own_replaced: list[Location] = []

    def days(self) -> list[date]:
        partitions = {
            *_list_day_partitions(self._root),
            *_list_day_partitions(self._compacted),
        }
        return sorted(date.fromisoformat(name.partition("=")[2]) for name in partitions)

    def append(self, messages: DataFrame, batch_id: int) -> None:
        """Stage a batch, then move its files into place. A retry moves only the remaining files.

        Writes one file per day, unless Spark splits a day that exceeds the advisory partition size.
        """
        self._finish_compactions()
        num_partitions = max(
            SHUFFLE_PARTITIONS.of(messages.sparkSession), _MIN_DAY_PARTITIONS
        )
        dated_df = messages.withColumn(_DAY_COLUMN, utc_date(col("msg_ts")))
        rebalanced_df = dated_df.hint("rebalance", num_partitions, _DAY_COLUMN)
        with use_session_defaults(messages.sparkSession, _APPEND_DEFAULTS):
            BatchFolder(self._spark, self._incoming.path).append(
                rebalanced_df, batch_id, [_DAY_COLUMN]
            )
        batch_dir = self._incoming / f"batch={batch_id}"
        for partition in _list_day_partitions(batch_dir):
            if not (self._root / partition).exists():
                (batch_dir / partition).move_to(self._root / partition)
                self._own_days.add(partition)
            for filename in _list_data_files(batch_dir / partition):
                (batch_dir / partition / filename).move_to(
                    self._root / partition / filename
                )

    def compact(self, day: date, file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Rewrite a day's partition as files of about `file_bytes`, if that reduces the file count.

        The partition is swapped in with two renames and is not visible to readers between them.
        """
        self._finish_compactions()
        partition = f"{_DAY_COLUMN}={day}"
        partition_dir = self._root / partition
        num_files = math.ceil(partition_dir.size() / file_bytes)
        if len(_list_data_files(partition_dir)) > num_files:
            messages = read_parquet(self._spark, partition_dir.path, MESSAGE_SCHEMA)
            if num_files == 1:
                compacted_df = messages.coalesce(1)
            else:
                compacted_df = messages.repartitionByRange(num_files, *POSITION_COLUMNS)
            publish(
                compacted_df.sortWithinPartitions(*POSITION_COLUMNS),
                self._compacted,
                partition,
            )
            self._finish_compactions()

    def replaced_paths(self) -> list[str]:
        """Return the directories superseded by compaction, which are safe to delete."""
        return [(self._replaced / name).path for name in self._replaced.names()]

    def remove_replaced(self) -> None:
        """Delete the `replaced_paths` that this instance wrote."""
        while self._own_replaced:
            self._own_replaced.pop().remove()

    def _finish_compactions(self) -> None:
        for partition in _list_day_partitions(self._compacted):
            if (self._root / partition).exists():
                self._replaced.make_folder()
                replaced_dir = self._replaced / f"{partition}-{uuid.uuid4().hex}"
                (self._root / partition).move_to(replaced_dir)
                if partition in self._own_days:
                    self._own_replaced.append(replaced_dir)
            (self._compacted / partition).move_to(self._root / partition)
