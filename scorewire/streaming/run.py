"""Helpers for starting streaming queries: checkpoints, triggers and state store settings."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from scorewire.functions.times import interval
from scorewire.settings import (
    PARQUET_DEFAULTS,
    SHUFFLE_PARTITIONS,
    use_session_defaults,
    session_settings,
)
from scorewire.storage.outputs import VersionedTable
from scorewire.storage.scratch import scratch_scope
from scorewire.streaming.sinks import Sink

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

# Streaming defaults, which the session config overrides. No job here emits rows when the watermark
# advances, so state eviction can wait for the next micro-batch with data.
STREAM_DEFAULTS = {
    **PARQUET_DEFAULTS,
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# Use RocksDB unless the session configures a state store, so that state can exceed the heap. State
# format version 3 stores each join partition in one database instead of four.
STATE_DEFAULTS = {
    STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# Spark also drops rows exactly at the watermark, so add a small margin to the delay.
_WATERMARK_MARGIN = timedelta(seconds=1)


@dataclass(frozen=True)
class RunOptions:
    """Runtime options for a streaming query.

    checkpoint: the job's dedicated checkpoint directory on shared storage. Reuse it to resume.
    until_end: process the input available at startup and stop, instead of running continuously.
    interval: the trigger interval, such as "1 minute". By default micro-batches run back to back.
    partitions: the number of shuffle and state partitions. Spark fixes the latter on the first run.
    max_skew: the maximum arrival-time lag between the partitions of a topic as they are read. Jobs
        that evict state or detect inactivity wait this much longer.
    late_folder: where watermarked jobs write messages that lag by more than `max_skew`. Defaults
        to a directory under the checkpoint.
    """

    checkpoint: str
    until_end: bool = False
    interval: str | None = None
    partitions: int | None = None
    max_skew: timedelta = timedelta(hours=1)
    late_folder: str | None = None

    def state_path(self, name: str) -> str:
        """Return the path under the checkpoint for job-managed state that persists across batches."""
        return f"{self.checkpoint.rstrip('/')}/carried/{name}"

    def late_path(self, topic: str) -> str:
        """Return the directory for a topic's messages that were dropped as late."""
        return f"{(self.late_folder or self.state_path('late')).rstrip('/')}/{topic}.parquet"

    def watermark_delay(self, max_out_of_orderness: timedelta = timedelta(0)) -> str:
        """Return the watermark delay for a column at most `max_out_of_orderness` out of arrival order."""
        return interval(max_out_of_orderness + self.max_skew + _WATERMARK_MARGIN)


def _start_query(
    stream_df: DataFrame,
    run: RunOptions,
    output_mode: str,
    start_writer: Callable[[DataStreamWriter], StreamingQuery],
) -> StreamingQuery:
    spark = stream_df.sparkSession
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", run.checkpoint
    )
    if run.until_end:
        writer = writer.trigger(availableNow=True)
    elif run.interval:
        writer = writer.trigger(processingTime=run.interval)
    overrides = {SHUFFLE_PARTITIONS.key: run.partitions} if run.partitions else {}
    defaults = STREAM_DEFAULTS | (
        {} if spark.conf.get(STATE_STORE_PROVIDER_KEY, None) else STATE_DEFAULTS
    )
    # A query copies the session config on start, so the caller's config can be restored afterwards.
    with use_session_defaults(spark, defaults), session_settings(spark, overrides):
        return start_writer(writer)


def start_appending(
    stream_df: DataFrame, sink: Sink, run: RunOptions
) -> StreamingQuery:
    """Append a stream's rows to a sink."""
    return _start_query(sink.prepare(stream_df), run, "append", sink.start)


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    run: RunOptions,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch and its ID. The last batch is retried after a failure."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    return _start_query(
        stream_df,
        run,
        output_mode,
        lambda writer: writer.foreachBatch(process_with_cleanup).start(),
    )


def start_appending_batches(
    stream_df: DataFrame,
    transform: Callable[[DataFrame, int], DataFrame],
    sink: Sink,
    run: RunOptions,
) -> StreamingQuery:
    """Apply `transform` to each micro-batch and its ID, and append the result to a sink."""
    return start_foreach_batch(
        stream_df,
        lambda df, batch_id: sink.append(transform(df, batch_id), batch_id),
        run,
    )


def start_merging(
    stream_df: DataFrame, table: VersionedTable, run: RunOptions
) -> StreamingQuery:
    """Merge each micro-batch into a table idempotently, using the batch ID as the table version."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.version() == batch_id:
            # Already merged, but Spark only commits streaming state when the batch is evaluated.
            batch_df.write.save(format="noop", mode="append")
        else:
            table.merge(batch_df, batch_id)

    return start_foreach_batch(stream_df, merge_batch, run)
