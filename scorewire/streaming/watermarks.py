"""Watermarking and late-data handling for stateful streams."""

import json
import logging
from collections.abc import Callable, Mapping
from datetime import timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from scorewire.functions.times import add_duration
from scorewire.records.risk import (
    MAX_EARLINESS,
    MAX_LATENESS,
    is_on_time,
    is_valid_reading,
    parse_on_time_readings,
    with_reading_columns,
)
from scorewire.sources.topics import POSITION_COLUMNS
from scorewire.storage.files import Location
from scorewire.storage.outputs import BatchFolder
from scorewire.storage.scratch import materialize
from scorewire.streaming.run import RunOptions, start_foreach_batch
from scorewire.streaming.sinks import Sink

_LOG = logging.getLogger(__name__)


class EventTime(NamedTuple):
    """The event time that a watermark is defined on, which trails arrival time by at most `lag`.

    `behind` selects the messages that a given watermark drops as late.
    """

    lag: timedelta
    behind: Callable[[DataFrame, Column], DataFrame]


def _filter_late_readings(messages: DataFrame, watermark: Column) -> DataFrame:
    parsed_df = with_reading_columns(messages, col("msg_value"))
    is_dropped = is_valid_reading() & is_on_time() & (col("risk_time") <= watermark)
    return parsed_df.filter(is_dropped).select(*messages.columns)


ARRIVAL_EVENT_TIME = EventTime(
    timedelta(0),
    lambda messages, watermark: messages.filter(col("msg_ts") <= watermark),
)
READING_EVENT_TIME = EventTime(MAX_LATENESS, _filter_late_readings)


def parse_watermarked_readings(messages: DataFrame, run: RunOptions) -> DataFrame:
    """Parse on-time readings and add a `risk_time` watermark with enough delay to keep them all.

    Whether a reading is on time depends on its own arrival time, not on its micro-batch. The delay
    covers the worst case: the maximum event time seen is early, the next reading is late, and its
    partition lags behind the others.
    """
    delay = run.watermark_delay(MAX_EARLINESS + MAX_LATENESS)
    return parse_on_time_readings(messages).withWatermark("risk_time", delay)


def start_with_late_data_capture(
    results_df: DataFrame,
    source_streams: Mapping[str, DataFrame],
    sink: Sink,
    run: RunOptions,
    event_time: EventTime = ARRIVAL_EVENT_TIME,
    postprocess: Callable[
        [DataFrame, DataFrame], DataFrame
    ] = lambda df, positions_df: df,
    output_mode: str = "append",
) -> StreamingQuery:
    """Append the results of a watermarked stream and capture the messages it drops as late.

    Spark drops late rows silently, so the raw `source_streams` are unioned with the results,
    bypassing the stateful operator. Messages behind the watermark are logged and appended to
    `run.late_path`. `postprocess` receives each batch's results and the partitions and offsets of
    all its messages.
    """
    passthrough_dfs = (
        messages.select(lit(name).alias("source"), struct("*").alias("message"))
        for name, messages in source_streams.items()
    )
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        passthrough_dfs,
        results_df.select(struct("*").alias("result")),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        watermark = _read_late_row_watermark(spark, run, batch_id)
        may_be_late = col("message.msg_ts") <= add_duration(watermark, event_time.lag)
        position_cols = (f"message.{name}" for name in POSITION_COLUMNS)
        late_candidate = when(may_be_late, col("message")).alias("suspect")
        batch_df = materialize(
            batch_df.select("result", "source", *position_cols, late_candidate)
        )
        for name in source_streams:
            candidates_df = batch_df.filter(
                (col("source") == name) & isnotnull("suspect")
            )
            late_df = event_time.behind(candidates_df.select("suspect.*"), watermark)
            if not late_df.isEmpty():
                late_count = (
                    BatchFolder(spark, run.late_path(name))
                    .append(late_df, batch_id)
                    .count()
                )
                _LOG.warning(
                    "%d messages came too late; see %s", late_count, run.late_path(name)
                )
        output_df = batch_df.filter(isnull("source")).select("result.*")
        sink.append(
            postprocess(
                output_df,
                batch_df.filter(isnotnull("source")).select(*POSITION_COLUMNS),
            ),
            batch_id,
        )

    return start_foreach_batch(combined_df, process_batch, run, output_mode)


def _read_late_row_watermark(
    spark: SparkSession, run: RunOptions, batch_id: int
) -> Column:
    """Read the previous batch's watermark from the checkpoint, as Spark uses it to drop late rows."""
    if batch_id == 0:
        return timestamp_millis(lit(0))
    offset_log_entry = (
        Location(spark, run.checkpoint) / "offsets" / str(batch_id - 1)
    ).read_text()
    return timestamp_millis(
        lit(json.loads(offset_log_entry.splitlines()[1])["batchWatermarkMs"])
    )
