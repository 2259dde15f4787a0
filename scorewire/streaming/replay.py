"""Replay archived tables through streaming jobs, for backfills and test runs."""

import math
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from scorewire.settings import REPLAY_BYTES_PER_CORE
from scorewire.sources.archive import ArchivedTable
from scorewire.sources.topics import ARRIVAL_ORDER, TopicFolder
from scorewire.storage.outputs import create_empty_df
from scorewire.storage.scratch import create_scratch_folder, write_scratch
from scorewire.streaming.run import RunOptions
from scorewire.streaming.sinks import FolderSink

# Size on disk. State is several times larger, and small state stores are faster.
_BYTES_PER_PARTITION = 8 * 2**20
_MAX_PARTITIONS_PER_CORE = 16


class Replay:
    """A single replay of archived tables through a job, with a scratch checkpoint and output.

    By default, archive files are read in place, one micro-batch at a time. Jobs that evict old
    state need `in_arrival_order` instead. An archive larger than one micro-batch is then split
    into time periods, and the job is resumed once per period.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        *tables: ArchivedTable,
        in_arrival_order: bool = False,
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._tables = tables
        self._work = create_scratch_folder(spark)
        total_bytes = sum(table.size(spark, data_dir) for table in tables)
        self._cores = cores = spark.sparkContext.defaultParallelism
        self.batch_bytes = REPLAY_BYTES_PER_CORE.of(spark) * cores
        self._batches = max(math.ceil(total_bytes / self.batch_bytes), 1)
        self._in_arrival_order = in_arrival_order
        self.output = FolderSink(self.path("output"))
        partitions_per_core = min(
            total_bytes // (cores * _BYTES_PER_PARTITION), _MAX_PARTITIONS_PER_CORE
        )
        self.run = RunOptions(
            self.path("checkpoint"),
            until_end=True,
            partitions=cores * max(partitions_per_core, 1),
            max_skew=timedelta(0),
        )

    def path(self, name: str) -> str:
        """Return the path of `name` in this replay's scratch folder."""
        return (self._work / name).path

    def through(
        self, start_query: Callable[..., StreamingQuery], output: object, **options
    ) -> None:
        """Run `start_query(spark, *topics, output, run, **options)` to completion for each period."""
        for topics in self.periods():
            start_query(
                self._spark, *topics, output, self.run, **options
            ).awaitTermination()

    def periods(self) -> Iterator[list[TopicFolder]]:
        """Make the data available one period at a time, yielding the topic folders after each."""
        if self._in_arrival_order and self._batches > 1:
            # Files within a period are read in arbitrary order, so it must be a single micro-batch.
            period = floor(spark_partition_id() / self._cores)
            yield from self._deliver(self._batches, period, max_batch_bytes=None)
        else:
            paths = (table.path(self._data_dir) for table in self._tables)
            yield [TopicFolder(path, self.batch_bytes) for path in paths]

    def periods_between(
        self, boundaries: Sequence[datetime]
    ) -> Iterator[list[TopicFolder]]:
        """Like `periods`, but split at the given arrival times, which are exclusive upper bounds."""
        period = sum(
            ((col("msg_ts") >= boundary).cast("int") for boundary in boundaries), lit(0)
        )
        return self._deliver(len(boundaries) + 1, period, self.batch_bytes)

    def _deliver(
        self, num_periods: int, period: Column, max_batch_bytes: int | None
    ) -> Iterator[list[TopicFolder]]:
        scratch_dir = create_scratch_folder(self._spark)
        staging_dir = scratch_dir / "held"
        input_dir = scratch_dir / "delivered"
        write_scratch(
            self._in_ranges().withColumn("period", period),
            staging_dir,
            ["table", "period"],
        )
        for period_id in range(num_periods):
            for table in self._tables:
                source = staging_dir / f"table={table.name}" / f"period={period_id}"
                target = input_dir / table.name / f"period-{period_id}"
                (input_dir / table.name).make_folder()
                if source.exists():
                    source.move_to(target)
                else:
                    write_scratch(create_empty_df(self._spark, table.schema), target)
            globs = ((input_dir / table.name / "*").path for table in self._tables)
            yield [TopicFolder(glob, max_batch_bytes) for glob in globs]
        scratch_dir.remove()

    def _in_ranges(self) -> DataFrame:
        """Union the required columns of all tables, and range-partition them by arrival order.

        There is one partition per core and micro-batch. Each task therefore writes to only one or
        two periods, so the file count scales with the size of the archive.
        """
        topic_dfs = (
            table.read(self._spark, self._data_dir).select(
                *ARRIVAL_ORDER, "msg_value", lit(table.name).alias("table")
            )
            for table in self._tables
        )
        num_partitions = self._batches * self._cores
        return reduce(DataFrame.union, topic_dfs).repartitionByRange(
            num_partitions, *ARRIVAL_ORDER
        )
