"""Track which messages of a topic a job has read, using per-partition high-water marks."""

import json
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    from_json,
    inline,
    lit,
    timestamp_micros,
    unix_micros,
)

# The end of the year 9999, in epoch microseconds.
_MAX_ARRIVAL_MICROS = 253_402_300_799_999_999

# Cap the number of data-skipping predicates, since each is evaluated for every scanned message.
_MAX_SKIP_CONDITIONS = 16

_HIGH_WATER_MARKS_SCHEMA = (
    "array<struct<_partition: bigint, _offset: bigint, _arrival_micros: bigint>>"
)


class _HighWaterMark(NamedTuple):
    """Marks a partition's messages as read if they are at or below both offset and arrival time."""

    partition: int
    offset: int
    arrival_micros: int


@dataclass(frozen=True)
class Progress:
    """The read progress of each partition of a topic.

    Holds one high-water mark per partition, or several if arrival times do not increase with
    offsets. A new message must have a higher offset or a later arrival time than those before it.
    """

    marks: tuple[_HighWaterMark, ...] = ()

    @classmethod
    def from_notes(cls, marks: Iterable[Sequence[int]]) -> "Progress":
        """Deserialize the output of `to_notes`, dropping marks that another mark already covers."""
        retained_marks: list[_HighWaterMark] = []
        for mark in sorted(map(_HighWaterMark._make, marks), reverse=True):
            in_same_partition = (
                retained_marks and retained_marks[-1].partition == mark.partition
            )
            if (
                not in_same_partition
                or retained_marks[-1].arrival_micros < mark.arrival_micros
            ):
                retained_marks.append(mark)
        return cls(tuple(retained_marks))

    @classmethod
    def through_offsets_of(cls, messages: DataFrame) -> "Progress":
        """Build progress up to each partition's max offset in `messages`, ignoring arrival time."""
        max_offsets = messages.groupBy("msg_partition").agg(
            F.max("msg_offset"), lit(_MAX_ARRIVAL_MICROS)
        )
        return cls.from_notes(max_offsets.collect())

    def to_notes(self) -> list[list[int]]:
        return [list(mark) for mark in self.marks]

    def advance(self, messages: DataFrame) -> tuple["Progress", DataFrame]:
        """Return the updated progress and the new messages, given all messages up to some cutoff.

        New messages are identified by partition, offset and arrival time alone. Their contents are
        then read only from the files that overlap their time range.
        """
        unread = self.unread_among(messages)
        arrival_micros = unix_micros("msg_ts")
        partition_stats = (
            unread.groupBy("msg_partition")
            .agg(
                F.max("msg_offset"),
                F.max(arrival_micros),
                F.min(arrival_micros).alias("earliest"),
            )
            .collect()
        )
        new_progress = Progress.from_notes(
            [*self.marks, *(row[:3] for row in partition_stats)]
        )
        earliest_micros = min(
            (row.earliest for row in partition_stats), default=_MAX_ARRIVAL_MICROS
        )
        unread_in_range = unread.filter(
            col("msg_ts") >= timestamp_micros(lit(earliest_micros))
        )
        return new_progress, new_progress.read_among(unread_in_range)

    def read_among(self, messages: DataFrame) -> DataFrame:
        """Return the messages that have already been read."""
        return self._join_marks(messages, "left_semi")

    def unread_among(self, messages: DataFrame) -> DataFrame:
        """Return the messages that have not been read yet, from a batch or a stream."""
        return self._join_marks(messages.filter(~self._surely_read()), "left_anti")

    def _join_marks(self, messages: DataFrame, how: str) -> DataFrame:
        """Join messages to marks by partition, so cost does not grow with the partition count."""
        mark_records = [
            {f"_{name}": value for name, value in mark._asdict().items()}
            for mark in self.marks
        ]
        single_row_df = messages.sparkSession.range(1, numPartitions=1)
        marks_df = single_row_df.select(
            inline(from_json(lit(json.dumps(mark_records)), _HIGH_WATER_MARKS_SCHEMA))
        )
        is_covered = (
            (col("msg_partition") == col("_partition"))
            & (col("msg_offset") <= col("_offset"))
            & (unix_micros("msg_ts") <= col("_arrival_micros"))
        )
        return messages.join(broadcast(marks_df), is_covered, how)

    def _surely_read(self) -> Column:
        """Build a predicate for Parquet data skipping that matches only already-read messages.

        With many marks, adjacent partitions share their minimum offset and arrival time.
        """
        conditions = []
        chunk_size = max(math.ceil(len(self.marks) / _MAX_SKIP_CONDITIONS), 1)
        for start in range(0, len(self.marks), chunk_size):
            partitions, offsets, arrival_times = zip(
                *self.marks[start : start + chunk_size]
            )
            min_partition = min(partitions)
            max_partition = max(partitions)
            if len(set(partitions)) == max_partition - min_partition + 1:
                conditions.append(
                    f"msg_partition BETWEEN {min_partition}L AND {max_partition}L AND msg_offset <= {min(offsets)}L "
                    f"AND msg_ts <= timestamp_micros({min(arrival_times)}L)"
                )
        return expr(" OR ".join(conditions) or "false")
